"""Closing dates: parsing, per-skill histograms, always-open counts and
market-wide reports.

Closing dates are parsed and window-filtered on postings *before* skills are
unnested, so the explode only sees postings that can contribute.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.functions.deadlines import (
    ALWAYS_OPEN,
    DATED,
    DEADLINE_KINDS,
    deadline_date,
    deadline_kind,
    midnight_within,
)
from skillscope.operators.mentions import restrict, skill_set
from skillscope.schema import ALWAYS_OPEN_TEXT


def with_deadline(df: DataFrame, text: str = "job_posting_date") -> DataFrame:
    """Add ``deadline`` (date or null) and ``deadline_kind``."""
    return df.withColumn("deadline", deadline_date(text)).withColumn("deadline_kind", deadline_kind(text))


def parse_deadlines(current: DataFrame) -> DataFrame:
    """Per posting: the closing-date text unchanged, its parsed ``deadline``
    and its ``deadline_kind``."""
    return with_deadline(current.select("posting_id", "job_posting_date")).select(
        "posting_id", "job_posting_date", "deadline", "deadline_kind"
    )


def deadline_histogram(
    current: DataFrame,
    as_of: dt.datetime | str,
    skills: Iterable[str] | None = None,
    back: int = 60,
    ahead: int = 30,
) -> DataFrame:
    """Per skill and closing day, postings of its cohort closing that day, for
    days whose midnight lies in [as_of - back days, as_of + ahead days]. Empty
    days are omitted."""
    dated = current.select("skill_stacks", deadline_date("job_posting_date").alias("deadline")).where(
        midnight_within("deadline", as_of, back, ahead)
    )
    exploded = restrict(dated.select(F.explode(skill_set("skill_stacks")).alias("skill"), "deadline"), skills)
    return exploded.groupBy("skill", "deadline").agg(F.count("*").alias("posting_count"))


def always_open_counts(current: DataFrame, skills: Iterable[str] | None = None) -> DataFrame:
    """Per skill, cohort postings whose closing text is exactly always-open;
    every skill gets a row, 0 included. No date window applies."""
    exploded = current.select(
        F.explode(skill_set("skill_stacks")).alias("skill"),
        (F.col("job_posting_date") == F.lit(ALWAYS_OPEN_TEXT)).alias("always_open"),
    )
    exploded = restrict(exploded, skills)
    return exploded.groupBy("skill").agg(F.count_if(F.coalesce("always_open", F.lit(False))).cast("long").alias("always_open_count"))


def recently_closed(current: DataFrame, as_of: dt.datetime | str, days: int = 90) -> DataFrame:
    """Market-wide postings per closing day whose midnight lies in
    [as_of - days, as_of], plus one always-open row (null date) that is
    present even when its count is 0."""
    parsed = current.select("job_posting_date", deadline_date("job_posting_date").alias("deadline"))
    closed = (
        parsed.where(midnight_within("deadline", as_of, days, 0))
        .groupBy("deadline")
        .agg(F.count("*").alias("posting_count"))
        .select(F.lit(DATED).alias("deadline_kind"), "deadline", "posting_count")
    )
    always_open = current.agg(
        F.count_if(F.col("job_posting_date") == F.lit(ALWAYS_OPEN_TEXT)).cast("long").alias("posting_count")
    ).select(F.lit(ALWAYS_OPEN).alias("deadline_kind"), F.lit(None).cast("date").alias("deadline"), "posting_count")
    return closed.unionByName(always_open)


def deadline_counts(current: DataFrame) -> DataFrame:
    """Postings per closing date over the whole table; always-open, missing
    and invalid texts each get one row with a null date."""
    return (
        with_deadline(current.select("job_posting_date"))
        .groupBy("deadline_kind", "deadline")
        .agg(F.count("*").alias("posting_count"))
    )


def closing_date_report(current: DataFrame) -> DataFrame:
    """:func:`deadline_counts` in reading order: the always-open row, then the
    closing dates from newest to oldest, then missing and invalid texts."""
    return deadline_counts(current).orderBy(
        F.desc(F.col("deadline_kind") == ALWAYS_OPEN), F.desc_nulls_last("deadline"), F.desc("deadline_kind")
    )


def deadline_kind_counts(current: DataFrame) -> DataFrame:
    """Exactly four rows: postings per closing-date kind, 0 when none. One
    global aggregation (partial per task), unpivoted into rows."""
    kind = deadline_kind("job_posting_date")
    totals = current.agg(*[F.count_if(kind == F.lit(k)).cast("long").alias(k) for k in DEADLINE_KINDS])
    return totals.unpivot([], list(DEADLINE_KINDS), "deadline_kind", "posting_count")
