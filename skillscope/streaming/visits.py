"""Visits to profiles, kept up to date while profile views stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillscope.operators.visits import profile_view_sessions
from skillscope.schema import PROFILE_VIEWS_SCHEMA
from skillscope.sources.versioned import VersionedTable


def add_views(views: VersionedTable, visits: VersionedTable, batch: DataFrame, version: int, pause: str, compact: bool) -> None:
    """Log a micro-batch's views and write the visits anew, for which only the
    views of people who are in the micro-batch are read as visits again."""
    batch = batch.where("viewer_id is not null")
    earlier = views.read_union(version, PROFILE_VIEWS_SCHEMA) if compact else None
    views.commit(batch if earlier is None else earlier.unionByName(batch).dropDuplicates(["view_id"]), version, base=compact)
    viewers = batch.select("viewer_id").hint("shuffle_hash")
    theirs = views.read_union(version + 1, PROFILE_VIEWS_SCHEMA).join(viewers, "viewer_id", "left_semi")
    updated = profile_view_sessions(theirs, pause)
    before = visits.read_before(version)
    visits.commit(updated if before is None else before.join(viewers, "viewer_id", "left_anti").unionByName(updated), version)


def run_visit_stream(
    spark: SparkSession,
    source: str,
    location: str,
    checkpoint: str,
    pause: str = "30 minutes",
    files_per_batch: int | None = None,
    compact_every: int = 20,
) -> VersionedTable:
    """Process every file of profile views available under ``source`` and return
    the table of visits, which has one version for each micro-batch.

    The views are logged in a table beside the visits, not held in memory, and
    every ``compact_every`` micro-batches the log is written anew without repeats.
    A view counts however late it comes. A run that
    starts again after a stop goes on where it ended, and a micro-batch that was
    committed before the stop isn't written again.
    """
    visits, views = VersionedTable(spark, location), VersionedTable(spark, f"{location}/views")

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        add_views(views, visits, batch, version, pause, version % compact_every == 0)

    reader = spark.readStream.schema(PROFILE_VIEWS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return visits
