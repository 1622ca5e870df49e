"""Ranks over aggregated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, *order: Column, partition_by: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Add a gapless 1.. ``rank`` (``row_number``) in the given total order,
    within each ``partition_by`` group or over the whole frame.

    A whole-frame rank runs in a single task, so it is applied only to
    aggregated tables with one row per skill (or per other small key), never
    to postings or mentions.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def top_rows_per_group(df: DataFrame, partition_by: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given total order, numbered
    1..k. ``row_number() <= k`` is planned as a group limit that also runs
    before the shuffle, so at most ``k`` rows per group and map task cross
    the network."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).withColumn(name, F.col(name).cast("long"))


def rank_rows_split(
    df: DataFrame,
    group: str,
    order: list[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Gapless 1.. rank within each ``group`` in the given total order, for
    groups too large for one task (a skill held by a third of all postings).

    The rows are range-partitioned and sorted on (group, order) across the
    cluster, numbered with ``monotonically_increasing_id`` (consecutive
    inside a partition) and checkpointed, so every later read sees the same
    numbers. Each group's rows per range partition are then counted, the
    counts are summed up to each partition (a table of at most groups plus
    partitions rows), and a row's rank is the rows of its group in earlier
    partitions plus its place inside its own partition. A hot group is thus
    spread over many range partitions instead of one window task.
    """
    from skillscope.sources.versioned import work_dir

    spark = df.sparkSession
    work_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.repartitionByRange(parts, F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    numbered = keyed.withColumn("_pos", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftrightunsigned("_pos", 33)
    ).checkpoint()
    per_part = numbered.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # The offsets are few, so they are sent to the rows, which stay where they are.
    ranked = numbered.join(F.broadcast(offsets.select(group, "_part", "_first", "_before")), [group, "_part"])
    return ranked.withColumn(
        name, (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    ).drop("_pos", "_part", "_first", "_before")
