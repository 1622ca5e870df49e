"""Crawl records to postings: the current version of each posting and the
version history.

A crawler delivers a posting many times: exact repeats, and re-crawls with a
newer ``crawled_at`` that may change the closing date or the skills. Every
analytic query works on the *current* postings: per ``posting_id`` the record
with the greatest ``crawled_at``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.schema import POSTINGS_COLUMNS

#: Crawl records that a task sorts, on average, at most.
TASK_RECORDS = 500_000


def dealt_by_posting(records: DataFrame, small: bool = True) -> DataFrame:
    """Crawl records with all of a posting in one partition. A large table gets
    more partitions than usual, so a task's memory does not grow with it. With
    ``small`` false, a table that needs no more than usual stays as it is. The
    records are counted first, which for Parquet files reads no column."""
    tasks = math.ceil(records.count() / TASK_RECORDS)
    if tasks > int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return records.repartition(tasks, "posting_id")
    return records.repartition("posting_id") if small else records


def current_postings(postings: DataFrame) -> DataFrame:
    """Newest record per non-null ``posting_id``.

    Rows equal in ``posting_id`` and ``crawled_at`` are copies, so the winner is
    unique; rows with null ``crawled_at`` lose to any row with a value. Planned
    as ``row_number() = 1`` per id, which Spark runs as a partial group limit
    before the shuffle on ``posting_id`` (each id's rows meet in one task, and
    an id has only a handful of records), so the exchange carries little more
    than one row per id and map task.
    """
    w = Window.partitionBy("posting_id").orderBy(F.col("crawled_at").desc_nulls_last())
    return (
        postings.where(F.col("posting_id").isNotNull())
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .select(*POSTINGS_COLUMNS)
    )


def posting_history(postings: DataFrame) -> DataFrame:
    """Version history: one row per distinct ``(posting_id, crawled_at)`` with
    the period during which it was current.

    ``valid_to`` is the next greater ``crawled_at`` of the posting (null for the
    newest) and ``version`` counts 1.. by ``crawled_at``. Exact repeats count
    once. Records are dealt by posting once, for both the search for repeats and
    the periods.
    """
    keyed = postings.where(F.col("posting_id").isNotNull() & F.col("crawled_at").isNotNull()).repartition("posting_id")
    distinct = keyed.dropDuplicates(["posting_id", "crawled_at"])
    w = Window.partitionBy("posting_id").orderBy("crawled_at")
    return distinct.select(
        "posting_id",
        F.row_number().over(w).cast("long").alias("version"),
        "job_posting_date",
        "skill_stacks",
        F.col("crawled_at").alias("valid_from"),
        F.lead("crawled_at").over(w).alias("valid_to"),
        F.lead("crawled_at").over(w).isNull().alias("is_current"),
    )


def merge_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new crawl records into a stored history: records already present
    (same ``posting_id`` and ``crawled_at``) are ignored, and every posting the
    batch touches has its versions renumbered and its previous current row
    closed. Postings the batch does not touch come out as they were.

    Stored and new records are dealt by posting once and sorted once, stored
    ones first among equals, which finds repeats and periods alike."""
    columns = ["posting_id", "job_posting_date", "skill_stacks", "valid_from"]
    incoming = batch.withColumn("valid_from", F.col("crawled_at")).where("posting_id is not null and valid_from is not null")
    records = history.select(*columns, F.lit(0).alias("_new")).unionByName(incoming.select(*columns, F.lit(1).alias("_new")))
    w = Window.partitionBy("posting_id").orderBy("valid_from", "_new")
    repeated = F.coalesce(F.lag("valid_from").over(w) == F.col("valid_from"), F.lit(False))
    return records.withColumn("_repeated", repeated).where("not _repeated").select(
        "posting_id",
        F.row_number().over(w).cast("long").alias("version"),
        "job_posting_date",
        "skill_stacks",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.lead("valid_from").over(w).isNull().alias("is_current"),
    )


def merge_current(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a crawl batch into a current-postings table.

    A batch row replaces the target row of its ``posting_id`` only when its
    ``crawled_at`` is greater; ids new to the target are inserted with their
    newest batch row; no target row is deleted. Re-applying the same batch
    changes nothing. Written as a union followed by the newest-per-id
    reduction, which is one shuffle on ``posting_id``.
    """
    return current_postings(target.select(*POSTINGS_COLUMNS).unionByName(batch.select(*POSTINGS_COLUMNS)))
