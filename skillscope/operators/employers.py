"""Employers compared by what their current postings ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.functions.deadlines import deadline_date
from skillscope.operators.mentions import skill_set
from skillscope.schema import ALWAYS_OPEN_TEXT


def company_profiles(current: DataFrame) -> DataFrame:
    """Per company, its skill mix and closing-date habits: ``posting_count``;
    ``skills``, all skills it lists, the most listed first; ``skill_shares``,
    the share of its postings that list each; ``always_open_share`` and
    ``dated_share``; and ``median_days_open``, from posting day to closing date.
    Postings without a company are left out.

    Every posting adds a row with a null skill that carries its own figures, so
    postings and skills are counted by one aggregation, in which even a company
    with very many postings is spread over its skills."""
    closes = deadline_date("job_posting_date")
    rows = (
        current.where(F.col("company_name").isNotNull())
        .select(
            "company_name",
            (F.col("job_posting_date") == ALWAYS_OPEN_TEXT).alias("always_open"),
            closes.isNotNull().alias("dated"),
            F.date_diff(closes, "posted_on").alias("days"),
            F.concat(F.array(F.lit(None).cast("string")), F.coalesce(skill_set("skill_stacks"), F.array().cast("array<string>"))).alias("skills"),
        )
        .withColumn("skill", F.explode("skills"))
    )
    own = F.col("skill").isNull()
    counts = rows.groupBy("company_name", "skill").agg(
        F.count("*").alias("n"),
        F.count_if(own & F.col("always_open")).alias("always_open"),
        F.count_if(own & F.col("dated")).alias("dated"),
        F.median(F.when(own, F.col("days"))).alias("days"),
    )
    mix = F.array_sort(F.collect_list(F.when(~own, F.struct((-F.col("n")).alias("n"), "skill"))))
    companies = counts.groupBy("company_name").agg(
        mix.alias("mix"), *[F.max(F.when(own, F.col(c))).alias(c) for c in ("n", "always_open", "dated", "days")]
    )
    return companies.select(
        "company_name",
        F.col("n").alias("posting_count"),
        F.col("mix.skill").alias("skills"),
        F.transform("mix", lambda x: -x["n"] / F.col("n")).alias("skill_shares"),
        (F.col("always_open") / F.col("n")).alias("always_open_share"),
        (F.col("dated") / F.col("n")).alias("dated_share"),
        F.col("days").alias("median_days_open"),
    )
