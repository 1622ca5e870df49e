"""Postings that were taken down early: no crawl has seen them for some time,
although they should still be open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillscope.functions.deadlines import deadline_date
from skillscope.schema import ALWAYS_OPEN_TEXT
from skillscope.sources.versioned import VersionedTable
from skillscope.streaming.postings import postings_stream

SEEN_COLUMNS = ["posting_id", "crawled_at", "company_name", "job_posting_date"]
REPORT = ["company_name", "job_posting_date", "missing_at"]
SEEN_SCHEMA = "posting_id long, crawled_at timestamp_ntz, company_name string, job_posting_date string"
REPORTS_SCHEMA = "posting_id long, company_name string, job_posting_date string, missing_at timestamp_ntz, withdrawn boolean, version long"


def newest(rows: DataFrame, order: str) -> DataFrame:
    """The row of every posting that is last by ``order``. Few postings have more
    than one row, so the rows are dealt by posting first and sorted only once."""
    last_first = Window.partitionBy("posting_id").orderBy(F.desc(order))
    placed = rows.repartition("posting_id").withColumn("_place", F.row_number().over(last_first))
    return placed.where("_place = 1").drop("_place")


class VanishedPostings:
    """Two logs under one folder. ``seen`` has the crawl records of every
    micro-batch, and after every ``compact_every`` only the newest of each posting.
    ``reports`` has what a micro-batch reports, corrects or withdraws; the last row
    about a posting holds."""

    def __init__(self, spark: SparkSession, location: str, days: int = 30, compact_every: int = 20):
        self.spark = spark
        self.missing_at = F.col("crawled_at") + F.make_dt_interval(F.lit(days))
        self.compact_every = compact_every
        self.seen = VersionedTable(spark, f"{location}/seen")
        self.reports = VersionedTable(spark, f"{location}/reports")

    def _log(self, table: VersionedTable, schema: str, before: int | None = None) -> DataFrame:
        rows = table.read_union(before)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch. Besides the postings in it, only those can change
        that came due because it moved the newest crawl time forward."""
        version = batch_id + 1
        compact = version % self.compact_every == 0
        earlier = self._log(self.seen, SEEN_SCHEMA, version)
        records = batch.where("posting_id is not null and crawled_at is not null").select(*SEEN_COLUMNS)
        self.seen.commit(newest(earlier.unionByName(records), "crawled_at") if compact else records, version, base=compact)
        if not compact:
            records = self.seen.read_version(version)

        before, arrived = (rows.agg(F.max("crawled_at")).first()[0] for rows in (earlier, records))
        now = max((at for at in (before, arrived) if at is not None), default=None)
        came_due = (self.missing_at <= F.lit(now)) & (self.missing_at > F.lit(before))
        touched = records.select("posting_id").unionByName(earlier.where(came_due).select("posting_id")).hint("shuffle_hash")
        known = earlier.join(touched, "posting_id", "left_semi")
        latest = newest(known.unionByName(records), "crawled_at").withColumn("missing_at", self.missing_at)
        still_open = (F.col("job_posting_date") == ALWAYS_OPEN_TEXT) | (deadline_date("job_posting_date") >= F.to_date("missing_at"))
        vanished = F.coalesce((F.col("missing_at") <= F.lit(now)) & still_open, F.lit(False))
        found = latest.select("posting_id", F.struct(*REPORT).alias("row"), vanished.alias("vanished"))

        reports = self._log(self.reports, REPORTS_SCHEMA, version)
        standing = newest(reports.join(touched, "posting_id", "left_semi"), "version").where("not withdrawn")
        standing = standing.select("posting_id", F.struct(*REPORT).alias("reported"))
        news = found.join(standing, "posting_id", "left").where(
            F.when(F.col("vanished"), ~F.col("row").eqNullSafe(F.col("reported"))).otherwise(F.col("reported").isNotNull())
        )
        rows = news.select("posting_id", "row.*", (~F.col("vanished")).alias("withdrawn"), F.lit(version).cast("long").alias("version"))
        self.reports.commit(newest(reports.unionByName(rows), "version") if compact else rows, version, base=compact)

    def current_reports(self) -> DataFrame:
        """The reports that hold now: ``posting_id, company_name, job_posting_date, missing_at``."""
        return newest(self._log(self.reports, REPORTS_SCHEMA), "version").where("not withdrawn").select("posting_id", *REPORT)


def run_vanished_stream(
    spark: SparkSession, source: str, location: str, checkpoint: str, days: int = 30, files_per_batch: int | None = None
) -> VanishedPostings:
    """Process every postings file available under ``source`` and return the
    reports of postings that no crawl has seen for ``days`` days. A posting's
    newest record counts, in whatever order the records arrive. After a stop the
    stream goes on where it ended and reports nothing twice."""
    state = VanishedPostings(spark, location, days)
    query = (
        postings_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
