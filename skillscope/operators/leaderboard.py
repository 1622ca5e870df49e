"""The skill leaderboard and the queries built on it: top skills, search,
lookup, categories, per-company demand, locations and approximate counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.functions.ranking import medal
from skillscope.functions.text import contains_ci, display_name, fold_name
from skillscope.operators.mentions import restrict, skill_mentions, skill_set
from skillscope.operators.ranking import rank_rows



def leaderboard_order() -> tuple:
    """Mentions descending, then name ascending by code points."""
    return (F.desc("skill_count"), F.asc("skill"))


def skill_stats(current: DataFrame) -> DataFrame:
    """Per skill: ``skill_count`` (mentions, repeats counted) and
    ``company_count`` (distinct non-null company names among its mentions,
    compared exactly). One aggregation over one scan; the distinct count is
    planned as a partial aggregation on (skill, company) first, so a skill
    held by a third of all postings is pre-combined in every map task."""
    return skill_mentions(current).groupBy("skill").agg(
        F.count("*").alias("skill_count"),
        F.count_distinct("company_name").alias("company_count"),
    )


def skill_leaderboard(current: DataFrame) -> DataFrame:
    """Every skill ranked by mentions, then name by code points: ``rank``,
    ``skill``, ``skill_count``, ``company_count``."""
    return rank_rows(skill_stats(current), *leaderboard_order()).select(
        "rank", "skill", "skill_count", "company_count"
    )


def top_skills(current: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows of the leaderboard with display names and medals.
    The sort and limit run as a distributed top-k (each task keeps its best
    ``n``), and only those ``n`` rows are ranked."""
    head = skill_stats(current).orderBy(*leaderboard_order()).limit(n)
    return rank_rows(head, *leaderboard_order()).select(
        "rank",
        "skill",
        display_name("skill").alias("display_name"),
        "skill_count",
        "company_count",
        medal("rank").alias("medal"),
    )


def search_skills(current: DataFrame, term: str) -> DataFrame:
    """Skills whose name contains ``term`` ignoring case, ranked among the
    matches. The match is applied to mentions before aggregating, so only
    matching skills are counted."""
    matching = skill_mentions(current).where(contains_ci("skill", term))
    stats = matching.groupBy("skill").agg(
        F.count("*").alias("skill_count"),
        F.count_distinct("company_name").alias("company_count"),
    )
    return rank_rows(stats, *leaderboard_order()).select(
        "rank",
        "skill",
        display_name("skill").alias("display_name"),
        "skill_count",
        "company_count",
    )


def skill_summary(current: DataFrame, skills: Iterable[str]) -> DataFrame:
    """Leaderboard rows of the given skills (exact names), with their global
    rank and medal. Unknown names give no row."""
    board = skill_leaderboard(current)
    return restrict(board, skills).select(
        "skill", "rank", "skill_count", "company_count", medal("rank").alias("medal")
    )


def categorized_leaderboard(current: DataFrame, categories: DataFrame) -> DataFrame:
    """The leaderboard with each skill's curated category (exact match), null
    when the skill has none. Categories of skills never posted are dropped."""
    labels = categories.select("skill", "category")
    return (
        skill_leaderboard(current)
        .join(labels, "skill", "left")
        .select("rank", "skill", "skill_count", "company_count", "category")
    )


def category_demand(current: DataFrame, categories: DataFrame) -> DataFrame:
    """Per curated category: distinct skills, mentions and distinct postings;
    uncategorised mentions are grouped under a null category.

    Each posting's skills are counted per category before postings are
    counted, and skills come from the far smaller per-skill table, so no row
    is multiplied for a distinct count."""
    labels = categories.select("skill", "category")
    mentions = skill_mentions(current)
    postings = (
        mentions.select("posting_id", "skill")
        .join(labels, "skill", "left")
        .groupBy("category", "posting_id")
        .agg(F.count("*").alias("mentions"))
        .groupBy("category")
        .agg(F.sum("mentions").alias("mention_count"), F.count("*").alias("posting_count"))
    )
    skills = mentions.select("skill").distinct().join(labels, "skill", "left").groupBy("category").agg(F.count("*").alias("skill_count"))
    return postings.join(skills, postings["category"].eqNullSafe(skills["category"])).select(
        postings["category"], "skill_count", "mention_count", "posting_count"
    )


def company_skill_demand(current: DataFrame) -> DataFrame:
    """Per company (exact name, non-null) and skill: mentions, distinct
    postings, and the skill's rank within the company by mentions."""
    per_pair = (
        skill_mentions(current)
        .where(F.col("company_name").isNotNull())
        .groupBy("company_name", "skill")
        .agg(
            F.count("*").alias("mention_count"),
            F.count_distinct("posting_id").alias("posting_count"),
        )
    )
    return rank_rows(
        per_pair, F.desc("mention_count"), F.asc("skill"), partition_by=["company_name"]
    ).select("company_name", "skill", "mention_count", "posting_count", "rank")


def skill_location_counts(current: DataFrame) -> DataFrame:
    """Per skill, distinct non-null locations among postings listing it."""
    located = current.select("location", F.explode(skill_set("skill_stacks")).alias("skill"))
    return located.groupBy("skill").agg(F.count_distinct("location").alias("location_count"))


def approx_company_counts(current: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact mentions and a HyperLogLog++ estimate of distinct companies per
    skill. The sketch is a fixed-size aggregation buffer, so no
    (skill, company) shuffle is needed."""
    return skill_mentions(current).groupBy("skill").agg(
        F.count("*").alias("skill_count"),
        F.approx_count_distinct("company_name", rsd=relative_error).alias("company_count_approx"),
    )



def skill_name_variants(current: DataFrame) -> DataFrame:
    """Skill names distinct as stored but equal after folding (NFKC, lower
    case, blanks trimmed): ``folded``, the sorted ``variants`` and their
    mentions. Mentions are first reduced to one row per distinct name, so the
    Python folding runs once per name, not once per mention."""
    names = skill_mentions(current).groupBy("skill").agg(F.count("*").alias("mentions"))
    folded = names.withColumn("folded", fold_name("skill"))
    return (
        folded.groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("skill")).alias("variants"),
            F.sum("mentions").cast("long").alias("mention_count"),
        )
        .where(F.size("variants") >= 2)
    )
