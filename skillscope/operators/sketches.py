"""One-pass summaries with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.mentions import skill_mentions


def approx_top_skills(current: DataFrame, k: int = 100, max_items_tracked: int = 10000) -> DataFrame:
    """The ``k`` most-listed skills with estimated mention counts, from a
    frequent-items sketch of fixed size (``max_items_tracked`` counters per
    task, merged across tasks). The estimate error is a small fraction of all
    mentions, independent of how many distinct skills exist."""
    mentions = skill_mentions(current).select("skill")
    top = mentions.agg(
        F.expr(f"approx_top_k(skill, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("skill"), F.col("t.count").cast("long").alias("count_estimate")
    )
