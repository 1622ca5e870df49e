"""Demand over time: open postings, snapshots, monthly shares and stack
lengths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.deadlines import deadline_date, is_open_on
from skillscope.functions.ranking import percent
from skillscope.operators.mentions import listed_skills, skill_set
from skillscope.schema import ALWAYS_OPEN_TEXT


def _date(value: dt.date | str) -> F.Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def demand_change(current: DataFrame, as_of: dt.date | str, days: int = 60) -> DataFrame:
    """Per skill: cohort postings open on ``as_of`` and ``days`` earlier, the
    difference and its percentage of the earlier count (one decimal, null when
    the earlier count is 0)."""
    now = _date(as_of)
    before = F.date_sub(now, days)
    # Each closing date is parsed once per posting, before its skills become rows.
    flags = current.select(
        skill_set("skill_stacks").alias("skills"),
        is_open_on(now, "posted_on", "job_posting_date").alias("open_now"),
        is_open_on(before, "posted_on", "job_posting_date").alias("open_before"),
    ).select(F.explode("skills").alias("skill"), "open_now", "open_before")
    counts = flags.groupBy("skill").agg(
        F.count_if("open_now").cast("long").alias("open_now"),
        F.count_if("open_before").cast("long").alias("open_before"),
    )
    change = F.col("open_now") - F.col("open_before")
    return counts.select(
        "skill",
        "open_now",
        "open_before",
        change.alias("change"),
        F.when(F.col("open_before") != 0, percent(change, "open_before", 1)).alias("pct_change"),
    )


def leaderboard_change(postings: DataFrame, cut: dt.datetime | str) -> DataFrame:
    """Compare the leaderboard of all crawl records with the one of records
    crawled before ``cut``: current and previous rank, and current counts with
    their change. A side where the skill is absent counts 0 with a null
    rank.

    Both snapshots come from one pass: one shuffle on ``posting_id`` numbers
    each posting's records overall and among those before the cut, so the
    current and the earlier version of every posting are picked together.
    Mentions are then reduced per (skill, company, location) before the
    distinct counts of both sides are taken.
    """
    cut_ts = F.lit(cut.isoformat(sep=" ") if isinstance(cut, dt.datetime) else cut).cast("timestamp_ntz")
    keyed = postings.where(F.col("posting_id").isNotNull()).withColumn(
        "_before", F.coalesce(F.col("crawled_at") < cut_ts, F.lit(False))
    )
    newest = Window.partitionBy("posting_id").orderBy(F.col("crawled_at").desc_nulls_last())
    newest_on_side = Window.partitionBy("posting_id", "_before").orderBy(F.col("crawled_at").desc_nulls_last())
    flagged = keyed.select(
        "company_name",
        "location",
        "skill_stacks",
        (F.row_number().over(newest) == 1).alias("_now"),
        (F.col("_before") & (F.row_number().over(newest_on_side) == 1)).alias("_earlier"),
    ).where(F.col("_now") | F.col("_earlier"))
    per_place = (
        flagged.select("company_name", "location", "_now", "_earlier", F.explode(listed_skills("skill_stacks")).alias("skill"))
        .groupBy("skill", "company_name", "location")
        .agg(
            F.count_if("_now").alias("_n_now"),
            F.count_if("_earlier").alias("_n_before"),
        )
    )
    now_side, before_side = F.col("_n_now") > 0, F.col("_n_before") > 0
    stats = per_place.groupBy("skill").agg(
        F.sum("_n_now").cast("long").alias("skill_count"),
        F.count_distinct(F.when(now_side, F.col("company_name"))).alias("company_count"),
        F.count_distinct(F.when(now_side, F.col("location"))).alias("location_count"),
        F.sum("_n_before").cast("long").alias("prev_skill_count"),
        F.count_distinct(F.when(before_side, F.col("company_name"))).alias("prev_company_count"),
        F.count_distinct(F.when(before_side, F.col("location"))).alias("prev_location_count"),
    )
    # Absent skills count 0 and sort after every present one, so a row number
    # over all skills is the rank of the present ones.
    rank_now = F.row_number().over(Window.orderBy(F.desc("skill_count"), F.asc("skill")))
    rank_before = F.row_number().over(Window.orderBy(F.desc("prev_skill_count"), F.asc("skill")))
    out = [
        F.col("skill"),
        F.when(F.col("skill_count") > 0, rank_now).cast("long").alias("rank"),
        F.when(F.col("prev_skill_count") > 0, rank_before).cast("long").alias("previous_rank"),
    ]
    for measure in ("skill_count", "company_count", "location_count"):
        out += [F.col(measure), (F.col(measure) - F.col(f"prev_{measure}")).alias(f"{measure}_change")]
    return stats.select(*out)


def skill_monthly_trend(current: DataFrame) -> DataFrame:
    """Per skill and month of posting: distinct postings listing it, all
    postings of that month, and the skill's share of them.

    Each posting also emits one null marker, so the month totals come out of
    the same aggregation as the per-skill counts; a window per month (one row
    per skill of that month) attaches them. One scan, no join."""
    dated = current.where(F.col("posted_on").isNotNull()).select(
        F.trunc("posted_on", "month").cast("date").alias("month"),
        F.explode(
            F.concat(
                F.array(F.lit(None).cast("string")),
                F.coalesce(skill_set("skill_stacks"), F.array().cast("array<string>")),
            )
        ).alias("skill"),
    )
    counts = dated.groupBy("skill", "month").agg(F.count("*").alias("posting_count"))
    per_month = Window.partitionBy("month")
    with_totals = counts.withColumn(
        "month_postings", F.max(F.when(F.col("skill").isNull(), F.col("posting_count"))).over(per_month)
    ).where(F.col("skill").isNotNull())
    return with_totals.select(
        "skill",
        "month",
        "posting_count",
        "month_postings",
        percent("posting_count", "month_postings").alias("pct"),
    )


def open_postings_daily(current: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Open postings on every day from ``start`` to ``end`` inclusive.

    A sweep instead of a days x postings product: each posting adds +1 on
    the first day of the range it is open and -1 on the day after its last,
    the +1/-1 events are summed per day (partial per task), and a running sum
    over the calendar gives the count. The calendar holds one row per day of
    the range, independent of the data size.
    """
    lo, hi = _date(start), _date(end)
    closes = deadline_date("job_posting_date")
    always = F.col("job_posting_date") == F.lit(ALWAYS_OPEN_TEXT)
    spans = current.where(F.col("posted_on").isNotNull()).select(
        F.greatest(F.col("posted_on"), lo).alias("first_day"),
        F.when(always, hi).when(closes.isNotNull(), F.least(closes, hi)).alias("last_day"),
    ).where(
        F.col("first_day").isNotNull()
        & F.col("last_day").isNotNull()
        & (F.col("first_day") <= F.col("last_day"))
    )
    events = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("first_day").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("e")
    ).select("e.day", "e.delta")
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"))
    calendar = current.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(per_day, "day", "left")
        .select("day", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("open_count"))
    )


def stack_length_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and the 99th percentile of the number of skills a posting
    lists (repeats counted, 0 for null or empty stacks), per month of posting
    and over all postings (the row with a null month). Approximate
    percentiles with rank error about 1/accuracy of the group size; the
    group sizes are exact."""
    lengths = current.select(
        F.trunc("posted_on", "month").cast("date").alias("month"),
        F.size(F.coalesce(listed_skills("skill_stacks"), F.array().cast("array<string>"))).alias("n"),
    )
    quantiles = F.percentile_approx("n", [0.25, 0.5, 0.75, 0.99], accuracy)
    # One rollup: the per-month groups and the grand total in one pass. The
    # postings without a posting day form a month group of their own, which
    # is dropped; the grand total (grouping level 1) keeps them.
    rolled = lengths.rollup("month").agg(
        F.count("*").alias("postings"), quantiles.alias("q"), F.grouping("month").alias("_total")
    )
    kept = rolled.where((F.col("_total") == 1) | F.col("month").isNotNull())
    return kept.select(
        F.when(F.col("_total") == 0, F.col("month")).alias("month"),
        "postings",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )
