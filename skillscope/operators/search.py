"""Searches over current postings: titles, title patterns and a combined
company / title / skill search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.functions.text import contains_ci, like_ci
from skillscope.operators.mentions import is_skill


def search_titles(current: DataFrame, term: str) -> DataFrame:
    """Postings whose title contains ``term`` ignoring case (literal; null
    titles never match)."""
    return current.where(contains_ci("job_title", term)).select("posting_id", "company_name", "job_title")


def count_titles(current: DataFrame, term: str) -> DataFrame:
    """One row: the number of postings whose title contains ``term``."""
    return current.agg(F.count_if(contains_ci("job_title", term)).cast("long").alias("posting_count"))


def like_titles(current: DataFrame, pattern: str) -> DataFrame:
    """Postings whose upper-cased title matches the upper-cased SQL ``LIKE``
    pattern."""
    return current.where(like_ci("job_title", pattern)).select("posting_id", "job_title")


def search_postings(current: DataFrame, term: str) -> DataFrame:
    """Postings matching ``term`` in the company name, the title or any skill,
    with one flag per field."""
    flags = current.select(
        "posting_id",
        F.coalesce(contains_ci("company_name", term), F.lit(False)).alias("by_company"),
        F.coalesce(contains_ci("job_title", term), F.lit(False)).alias("by_title"),
        F.coalesce(
            F.exists("skill_stacks", lambda x: is_skill(x) & contains_ci(x, term)), F.lit(False)
        ).alias("by_skill"),
    )
    return flags.where(F.col("by_company") | F.col("by_title") | F.col("by_skill"))
