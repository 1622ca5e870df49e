"""Streaming jobs over postings files: the current-postings table, the skill
leaderboard and the daily count of new postings.

Records arrive in any order and late. The current table keeps, per
``posting_id``, the record with the greatest ``crawled_at`` seen so far, so a
late older record never replaces a newer one and no record is dropped for
lateness. It is stored as an append-only log of changes: each micro-batch looks
up the stored versions of its own posting ids only (a semi-join on the log) and
appends the records that become current and those that they replace; readers
leave out the replaced ones.

The leaderboard and the daily counts follow from the changes as written:
each micro-batch appends what its changes add and subtract, and readers sum it
up. Mentions are appended one by one, as few of a micro-batch have both skill and
company in common. Every ``compact_every`` micro-batches the logs are summed up
into base versions, from which later reads start, so they stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.operators.mentions import is_skill
from skillscope.operators.ranking import rank_rows
from skillscope.schema import POSTINGS_COLUMNS, POSTINGS_SCHEMA
from skillscope.sources.versioned import VersionedTable

MENTION_STATE_SCHEMA = T.StructType(
    [
        T.StructField("skill", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("mentions", T.LongType()),
    ]
)
DAY_STATE_SCHEMA = T.StructType(
    [T.StructField("posted_on", T.DateType()), T.StructField("posting_count", T.LongType())]
)
#: What the leaderboard and the daily counts need to know of a replaced record.
COUNTED_COLUMNS = ["posting_id", "crawled_at", "company_name", "skill_stacks", "posted_on"]
CHANGES_SCHEMA = T.StructType([*POSTINGS_SCHEMA.fields, T.StructField("change", T.LongType())])


def postings_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Postings files of a folder (and its subfolders) as a stream, with the
    declared schema."""
    reader = spark.readStream.schema(POSTINGS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: T.StructType) -> DataFrame:
    """``df``, or no rows. The limit tells the planner that there are none, so it
    leaves out joins with them."""
    return df if df is not None else spark.createDataFrame([], schema).limit(0)


def logged_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """What a micro-batch changes in the current table: the batch records that
    become current (newest per id in the batch, and newer than the stored record)
    with ``change`` 1, and with -1 the ``COUNTED_COLUMNS`` of the stored records that
    they replace.

    ``stored`` may hold several versions of a posting. Only those of postings in
    the batch are sorted, together with the batch and in one pass."""
    ids = batch.select("posting_id").hint("shuffle_hash")
    known = stored.select(*COUNTED_COLUMNS).join(ids, "posting_id", "left_semi").withColumn("_stored", F.lit(1))
    incoming = batch.select(*POSTINGS_COLUMNS, F.lit(0).alias("_stored"))
    records = incoming.unionByName(known, allowMissingColumns=True).repartition("posting_id")
    # A stored record comes before a batch record of the same time, which is its copy.
    newest_first = Window.partitionBy("posting_id").orderBy(F.desc_nulls_last("crawled_at"), F.desc("_stored"))
    newer = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = records.withColumns({"_place": F.row_number().over(newest_first), "_versions": F.sum("_stored").over(newer)})
    current = (F.col("_place") == 1) & (F.col("_stored") == 0)
    replaced = (F.col("_place") > 1) & (F.col("_stored") == 1) & (F.col("_versions") == 1)
    return placed.where(current | replaced).select(*POSTINGS_COLUMNS, F.when(current, 1).otherwise(-1).cast("long").alias("change"))


class PostingsStreamState:
    """Tables maintained by the postings stream under one folder."""

    def __init__(self, spark: SparkSession, location: str, compact_every: int = 20):
        self.spark = spark
        self.compact_every = compact_every
        # Micro-batch n has version 2 n; the current table after it, if it is stored, 2 n + 1.
        self.changes = VersionedTable(spark, f"{location}/current_changes")
        self.mentions = VersionedTable(spark, f"{location}/skill_company_mentions")
        self.days = VersionedTable(spark, f"{location}/daily_new_postings")

    def _log(self, before: int | None = None) -> DataFrame:
        return _or_empty(self.spark, self.changes.read_union(before, CHANGES_SCHEMA), CHANGES_SCHEMA)

    def current_table(self, before: int | None = None) -> DataFrame:
        """The current-postings table: logged versions that none has replaced."""
        log = self._log(before)
        replaced = log.where("change = -1").select("posting_id", F.col("crawled_at").alias("_at")).hint("shuffle_hash")
        same = (log["posting_id"] == replaced["posting_id"]) & log["crawled_at"].eqNullSafe(replaced["_at"])
        return log.where("change = 1").join(replaced, same, "left_anti").select(*POSTINGS_COLUMNS)

    def leaderboard(self) -> DataFrame:
        """Skills ranked by how often current postings list them."""
        return leaderboard_from_state(summed(_or_empty(self.spark, self.mentions.read_union(schema=MENTION_STATE_SCHEMA), MENTION_STATE_SCHEMA)))

    def daily_postings(self) -> DataFrame:
        """Current postings per posting day."""
        return summed(_or_empty(self.spark, self.days.read_union(schema=DAY_STATE_SCHEMA), DAY_STATE_SCHEMA))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        compact = version % self.compact_every == 0
        batch = batch.select(*POSTINGS_COLUMNS).where(F.col("posting_id").isNotNull())
        self.changes.commit(logged_changes(self._log(2 * version).where("change = 1"), batch), 2 * version)

        changes = self.changes.read_version(2 * version, CHANGES_SCHEMA)
        # Blank names are left out after the explode: filtering the arrays takes twice as long.
        listed = changes.select(F.explode("skill_stacks").alias("skill"), "company_name", F.col("change").alias("mentions")).where(is_skill(F.col("skill")))
        posted = changes.where(F.col("posted_on").isNotNull()).select("posted_on", F.col("change").alias("posting_count"))
        for table, delta, schema in ((self.mentions, listed, MENTION_STATE_SCHEMA), (self.days, summed(posted), DAY_STATE_SCHEMA)):
            earlier = table.read_union(version, schema) if compact else None
            table.commit(summed(earlier.unionByName(delta)) if earlier is not None else delta, version, base=compact)
        if compact:
            self.changes.commit(self.current_table(2 * version + 1).withColumn("change", F.lit(1).cast("long")), 2 * version + 1, base=True)


def summed(counts: DataFrame) -> DataFrame:
    """Counts, which are the last column, added up per combination of the
    others, without those that come to zero."""
    *keys, count = counts.columns
    return counts.groupBy(*keys).agg(F.sum(count).alias(count)).where(F.col(count) != 0)


def leaderboard_from_state(state: DataFrame) -> DataFrame:
    """Leaderboard from per-(skill, company) mention counts."""
    stats = state.groupBy("skill").agg(
        F.sum("mentions").cast("long").alias("skill_count"),
        F.count("company_name").alias("company_count"),
    )
    return rank_rows(stats, F.desc("skill_count"), F.asc("skill")).select(
        "rank", "skill", "skill_count", "company_count"
    )


def run_postings_stream(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = 20,
) -> PostingsStreamState:
    """Process every postings file available under ``source`` (an
    available-now trigger: the query stops when it has caught up; run it on a
    schedule or switch the trigger for a continuously running job) and
    return the maintained tables."""
    state = PostingsStreamState(spark, location, compact_every)
    query = (
        postings_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(state.apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
