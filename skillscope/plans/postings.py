"""Jobs that write postings tables: load and conform raw files, keep the
current-postings table and the version history up to date, and publish the
leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.operators import current as versions
from skillscope.operators.deadlines import with_deadline
from skillscope.operators.leaderboard import skill_leaderboard
from skillscope.schema import POSTINGS_COLUMNS, POSTINGS_SCHEMA
from skillscope.sources.tables import read_postings, read_postings_json
from skillscope.sources.versioned import VersionedTable, read_or_empty


def conform_postings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw crawl records into conformed rows and quarantined rows.

    Conformed: rows with both ``posting_id`` and ``crawled_at``, exact repeats
    once (rows equal in those two keys are copies, so the de-duplication is
    keyed on them), values unchanged, plus ``deadline`` and
    ``deadline_kind``. Quarantined: every other row with a ``reason``.
    """
    has_keys = F.col("posting_id").isNotNull() & F.col("crawled_at").isNotNull()
    good = with_deadline(raw.where(has_keys).dropDuplicates(["posting_id", "crawled_at"]))
    reason = (
        F.when(F.col("posting_id").isNull() & F.col("crawled_at").isNull(), F.lit("posting_id_and_crawled_at_null"))
        .when(F.col("posting_id").isNull(), F.lit("posting_id_null"))
        .otherwise(F.lit("crawled_at_null"))
    )
    bad = raw.where(~has_keys).withColumn("reason", reason)
    return good.select(*POSTINGS_COLUMNS, "deadline", "deadline_kind"), bad


def load_postings(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    format: str = "parquet",
    version: int = 1,
    **options: str,
) -> DataFrame:
    """Read raw postings files with the declared schema, write the conformed
    table and the quarantine as ``version`` of their tables, and return the
    conformed table as stored. Re-running with the same version after a stop
    leaves the committed tables as they are; a new version rewrites them
    from the source."""
    raw = read_postings(spark, source, format, **options)
    good, bad = conform_postings(versions.dealt_by_posting(raw, small=False))
    conformed = VersionedTable(spark, target)
    quarantined = VersionedTable(spark, quarantine)
    quarantined.commit(bad, version)
    conformed.commit(good, version)
    return conformed.read()


def merge_postings(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    version: int,
) -> DataFrame:
    """Upsert a crawl batch into the stored current-postings table at
    ``target`` and commit the result as ``version``. A version that is
    already committed is not applied again, so a restart after a stop applies
    the batch exactly once; re-applying a batch under a new version changes
    no row either, because only newer records replace stored ones."""
    table = VersionedTable(spark, target)
    if not table.has_version(version):
        stored = read_or_empty(table, POSTINGS_SCHEMA)
        table.commit(versions.merge_current(stored, batch), version)
    return table.read(POSTINGS_SCHEMA)


HISTORY_COLUMNS = ["posting_id", "version", "job_posting_date", "skill_stacks", "valid_from", "valid_to", "is_current"]


def merge_history(spark: SparkSession, target: str, batch: DataFrame, version: int) -> DataFrame:
    """Merge new crawl records into the stored history at ``target``,
    closing each touched posting's previous current row, and commit it as
    ``version`` (once)."""
    table = VersionedTable(spark, target)
    if not table.has_version(version):
        stored = table.read()
        merged = versions.posting_history(batch) if stored is None else versions.merge_history(stored, batch)
        table.commit(merged.select(*HISTORY_COLUMNS), version)
    return table.read()


def publish_leaderboard(spark: SparkSession, current: DataFrame, target: str, version: int | None = None) -> DataFrame:
    """Compute the leaderboard of the current postings and commit it."""
    table = VersionedTable(spark, target)
    table.commit(skill_leaderboard(current), version)
    return table.read()


def publish_current(spark: SparkSession, postings: DataFrame, target: str, version: int | None = None) -> DataFrame:
    """Reduce crawl records to current postings and commit the table."""
    table = VersionedTable(spark, target)
    table.commit(versions.current_postings(postings), version)
    return table.read(POSTINGS_SCHEMA)


def import_postings_json(spark: SparkSession, path: str, location: str, malformed_location: str, version: int) -> DataFrame:
    """Import a JSON-lines export: commit its postings, and beside them the
    lines that are not valid JSON, so that they can be counted and repaired.
    Returns the stored postings."""
    postings, malformed = VersionedTable(spark, location), VersionedTable(spark, malformed_location)
    if not postings.has_version(version):
        good, bad = read_postings_json(spark, path)
        malformed.commit(bad, version)
        postings.commit(good, version)
    return postings.read_version(version)
