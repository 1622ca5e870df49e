"""What repeated crawls tell: the health of the feed day by day, and which
skills employers find hard to fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.deadlines import INVALID, deadline_date, deadline_kind
from skillscope.operators.current import dealt_by_posting
from skillscope.operators.mentions import listed_skills, skill_set
from skillscope.schema import ALWAYS_OPEN_TEXT


def crawl_quality(postings: DataFrame) -> DataFrame:
    """One row for every day from the first to the last crawl, with zeros on
    days without records: ``record_count``; ``repeat_count``, records delivered
    again unchanged; ``new_count``, first records of a posting;
    ``recrawl_count``, later ones; and how many of the new and re-crawled
    records have no company, no skill or an unreadable closing date.

    Records are dealt by posting once, which serves both the search for repeats
    and that for first records. Days are filled in from the daily counts."""
    has_skill = F.coalesce(F.size(listed_skills("skill_stacks")) > 0, F.lit(False))
    records = dealt_by_posting(postings.select(
        "posting_id",
        "crawled_at",
        (F.col("company_name").isNull() | (F.col("company_name") == "")).alias("no_company"),
        (F.col("skill_stacks").isNull() | ~has_skill).alias("no_skill"),
        (deadline_kind("job_posting_date") == INVALID).alias("bad_deadline"),
    ))
    flags = ("no_company", "no_skill", "bad_deadline")
    distinct = records.groupBy("posting_id", "crawled_at").agg(F.count("*").alias("copies"), *[F.max(f).alias(f) for f in flags])
    first = F.min("crawled_at").over(Window.partitionBy("posting_id")) == F.col("crawled_at")
    daily = (
        distinct.withColumn("is_new", first)
        .groupBy(F.to_date("crawled_at").alias("from_day"))
        .agg(
            F.sum("copies").alias("record_count"),
            F.sum(F.col("copies") - 1).alias("repeat_count"),
            F.count_if("is_new").alias("new_count"),
            F.count_if(~F.col("is_new")).alias("recrawl_count"),
            *[F.count_if(f).alias(f"{f}_count") for f in flags],
        )
    )
    # One row per day with records: few enough for one task at any size of the feed.
    until = F.coalesce(F.date_sub(F.lead("from_day").over(Window.orderBy("from_day")), 1), F.col("from_day"))
    filled = daily.withColumn("until", until).withColumn("day", F.explode(F.sequence("from_day", "until")))
    counts = [c for c in daily.columns if c != "from_day"]
    return filled.select("day", *[F.when(F.col("day") == F.col("from_day"), F.col(c)).otherwise(0).alias(c) for c in counts])


def hard_to_fill_skills(postings: DataFrame) -> DataFrame:
    """Per skill, how often employers prolong its postings: the closing date of
    a posting's newest record is later than that of its first one, or it no
    longer closes at all. Only postings whose first record has a date count,
    under the skills that they list now.

    Columns: ``skill, posting_count, prolonged_count, prolonged_share,
    mean_extra_days`` (over prolonged postings that still have a date)."""
    ends = postings.groupBy("posting_id").agg(
        F.min_by("job_posting_date", "crawled_at").alias("first_text"),
        F.max_by(F.struct("job_posting_date", "skill_stacks"), "crawled_at").alias("now"),
    )
    dated = ends.select(
        deadline_date("first_text").alias("first_date"),
        deadline_date("now.job_posting_date").alias("last_date"),
        F.coalesce(F.col("now.job_posting_date") == ALWAYS_OPEN_TEXT, F.lit(False)).alias("always_open"),
        F.explode(skill_set(F.col("now.skill_stacks"))).alias("skill"),
    ).where("first_date is not null")
    prolonged = F.col("always_open") | F.coalesce(F.col("last_date") > F.col("first_date"), F.lit(False))
    return (
        dated.groupBy("skill")
        .agg(
            F.count("*").alias("posting_count"),
            F.count_if(prolonged).alias("prolonged_count"),
            F.avg(F.when(prolonged, F.date_diff("last_date", "first_date"))).alias("mean_extra_days"),
        )
        .select("skill", "posting_count", "prolonged_count", (F.col("prolonged_count") / F.col("posting_count")).alias("prolonged_share"), "mean_extra_days")
    )
