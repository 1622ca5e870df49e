"""The skill detail page for every skill, as one table.

One row per skill of the leaderboard: its counts, global rank and medal, the
always-open count, and three ordered arrays (empty, never null): the ``k``
related skills, the closing-date series around ``as_of`` and the
companions. Each array is collected per skill from a result that is already
bounded per skill (k related skills, one row per day of the window, n
companions), so no group grows with the number of postings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.functions.ranking import medal
from skillscope.operators.affinity import companion_skills, related_skills
from skillscope.operators.deadlines import always_open_counts, deadline_histogram
from skillscope.operators.leaderboard import skill_leaderboard
from skillscope.sources.versioned import VersionedTable, work_dir


def detail_input(current: DataFrame) -> DataFrame:
    """The columns the detail table needs, reduced to current postings once
    and checkpointed into the session's checkpoint folder. Its five parts
    then read this narrow table instead of each reducing the crawl records
    with its own shuffle."""
    work_dir(current.sparkSession)
    return current.select("posting_id", "company_name", "skill_stacks", "job_posting_date").checkpoint()


def _ordered(df: DataFrame, order: str, fields: list[str], name: str) -> DataFrame:
    return df.groupBy("skill").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *fields))),
            lambda x: x.dropFields("_o"),
        ).alias(name)
    )


def _or_empty(column: str, dtype: str):
    return F.coalesce(F.col(column), F.array().cast(dtype))


def skill_profile(
    current: DataFrame,
    as_of: dt.datetime | str,
    k: int = 5,
    n: int = 12,
    back: int = 60,
    ahead: int = 30,
) -> DataFrame:
    """Columns: ``rank, skill, skill_count, company_count, medal,
    always_open_count, related, deadlines, companions``."""
    board = skill_leaderboard(current)
    related = _ordered(
        related_skills(current, k=k), "rank", ["rank", "related_skill", "mention_count", "pct"], "related"
    )
    dates = _ordered(deadline_histogram(current, as_of, back=back, ahead=ahead), "deadline", ["deadline", "posting_count"], "deadlines")
    companions = _ordered(companion_skills(current, n=n), "position", ["position", "companion", "display_name"], "companions")
    joined = (
        board.join(always_open_counts(current), "skill", "left")
        .join(related, "skill", "left")
        .join(dates, "skill", "left")
        .join(companions, "skill", "left")
    )
    return joined.select(
        "rank",
        "skill",
        "skill_count",
        "company_count",
        medal("rank").alias("medal"),
        F.coalesce("always_open_count", F.lit(0)).cast("long").alias("always_open_count"),
        _or_empty("related", "array<struct<rank:bigint,related_skill:string,mention_count:bigint,pct:double>>").alias("related"),
        _or_empty("deadlines", "array<struct<deadline:date,posting_count:bigint>>").alias("deadlines"),
        _or_empty("companions", "array<struct<position:bigint,companion:string,display_name:string>>").alias("companions"),
    )


def publish_skill_profile(
    spark: SparkSession, current: DataFrame, as_of: dt.datetime | str, target: str, version: int | None = None
) -> DataFrame:
    """Compute the detail table and commit it as a version of ``target``."""
    table = VersionedTable(spark, target)
    table.commit(skill_profile(detail_input(current), as_of), version)
    return table.read()
