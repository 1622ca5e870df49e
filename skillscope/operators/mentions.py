"""Skills as listed by postings: mentions, per-posting skill sets and cohorts.

A *skill* is a non-null stack element other than ``""``. Names compare
exactly: case, blanks and Unicode form all matter. A *mention* is one stack
element, so a skill listed twice in one stack is two mentions. A skill's
*cohort* is the set of distinct postings that list it at least once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_skill(x: Column) -> Column:
    """True for a stack element that names a skill."""
    return x.isNotNull() & (x != F.lit(""))


def listed_skills(stack: Column | str = "skill_stacks") -> Column:
    """The stack's skills in order, repeats kept (null for a null stack)."""
    s = F.col(stack) if isinstance(stack, str) else stack
    return F.filter(s, is_skill)


def skill_set(stack: Column | str = "skill_stacks") -> Column:
    """The stack's distinct skills, in order of first appearance."""
    return F.array_distinct(listed_skills(stack))


def restrict(df: DataFrame, skills: Iterable[str] | None, column: str = "skill") -> DataFrame:
    """Keep rows whose ``column`` is one of ``skills`` (exact match); all rows
    when ``skills`` is None."""
    if skills is None:
        return df
    names = sorted(set(skills))
    return df.where(F.col(column).isin(names))


def skill_mentions(current: DataFrame) -> DataFrame:
    """One row per mention: ``posting_id``, 1-based ``position`` in the stack as
    stored (counted before blanks and nulls are dropped), ``skill`` and
    ``company_name``. Null and empty stacks give no rows. A narrow plan: no
    shuffle beyond the one that made ``current``."""
    return (
        current.select("posting_id", "company_name", F.posexplode("skill_stacks").alias("pos", "skill"))
        .where(is_skill(F.col("skill")))
        .select(
            "posting_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            "skill",
            "company_name",
        )
    )


def skill_memberships(current: DataFrame, skills: Iterable[str] | None = None) -> DataFrame:
    """One row per posting and distinct skill it lists, with ``mentions``, how
    often the stack lists it. Computed inside each row (distinct skills, then a
    count over the stack), so this is a narrow plan with no shuffle."""
    exploded = current.select(
        "posting_id",
        "skill_stacks",
        F.explode(skill_set("skill_stacks")).alias("skill"),
    )
    exploded = restrict(exploded, skills)
    mentions = F.size(F.filter("skill_stacks", lambda x: x == F.col("skill"))).cast("int")
    return exploded.select("skill", "posting_id", mentions.alias("mentions"))


def cohort_sizes(current: DataFrame, skills: Iterable[str] | None = None) -> DataFrame:
    """Per skill, ``posting_count``: distinct postings listing it."""
    exploded = current.select(F.explode(skill_set("skill_stacks")).alias("skill"))
    exploded = restrict(exploded, skills)
    return exploded.groupBy("skill").agg(F.count("*").alias("posting_count"))
