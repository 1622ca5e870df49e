"""Skills asked for together: co-occurrence, popular stacks, companions and
suggested skill sets.

Pairs are built inside each posting row (two ``explode``s of that row's own
arrays), never by a self-join of postings, and the anchor side is restricted
before the second ``explode``. Pair counts are pre-combined in every map task
before the shuffle, so a skill listed by a third of all postings costs one
partial row per (anchor, related skill) and task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.functions.ranking import percent
from skillscope.functions.text import display_name
from skillscope.operators.mentions import listed_skills, restrict, skill_set
from skillscope.operators.ranking import rank_rows_split, top_rows_per_group


def related_skills(current: DataFrame, skills: Iterable[str] | None = None, k: int = 5) -> DataFrame:
    """For each anchor skill, the ``k`` skills most often listed alongside it.

    The anchor side counts each posting once (its cohort); the related side
    counts every element, repeats included, so ``pct`` = mentions / cohort
    size * 100 may exceed 100. Ties break by ``related_skill`` ascending.
    Columns: ``skill, rank, related_skill, mention_count, pct``.
    """
    anchored = current.select(
        F.explode(skill_set("skill_stacks")).alias("skill"),
        listed_skills("skill_stacks").alias("listed"),
    )
    anchored = restrict(anchored, skills)
    # Each anchor row also emits one null marker, so the same aggregation
    # yields the cohort size (the marker's count) next to the pair counts,
    # and a single shuffle on the anchor serves both windows below.
    others = F.filter("listed", lambda x: x != F.col("skill"))
    pairs = anchored.select(
        "skill", F.explode(F.concat(F.array(F.lit(None).cast("string")), others)).alias("related_skill")
    )
    counts = pairs.groupBy("skill", "related_skill").agg(F.count("*").alias("mention_count"))
    per_anchor = Window.partitionBy("skill")
    ordered = per_anchor.orderBy(F.desc("mention_count"), F.asc("related_skill"))
    with_cohort = counts.withColumn(
        "cohort", F.max(F.when(F.col("related_skill").isNull(), F.col("mention_count"))).over(per_anchor)
    ).where(F.col("related_skill").isNotNull())
    top = with_cohort.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k)
    return top.select(
        "skill",
        F.col("rank").cast("long").alias("rank"),
        "related_skill",
        "mention_count",
        percent("mention_count", "cohort").alias("pct"),
    )


def skill_pair_counts(current: DataFrame) -> DataFrame:
    """The co-occurrence graph: for every ordered pair of different skills
    that share a posting, ``posting_count`` postings whose skill set holds
    both. Symmetric by construction."""
    sets = current.select(skill_set("skill_stacks").alias("skills")).where(F.size("skills") >= 2)
    pairs = sets.select(F.explode("skills").alias("skill"), "skills").select(
        "skill", F.explode("skills").alias("related_skill")
    )
    return (
        pairs.where(F.col("skill") != F.col("related_skill"))
        .groupBy("skill", "related_skill")
        .agg(F.count("*").alias("posting_count"))
    )


def stack_counts(current: DataFrame) -> DataFrame:
    """Postings per distinct stack as stored: order, repeats, ``""`` and null
    elements all matter. Only stacks that list at least one skill."""
    return (
        current.where(F.size(skill_set("skill_stacks")) > 0)
        .groupBy("skill_stacks")
        .agg(F.count("*").alias("posting_count"))
    )


def popular_stacks(current: DataFrame, skills: Iterable[str] | None = None, k: int | None = None) -> DataFrame:
    """For each skill, the distinct stacks containing it, ranked by postings,
    then by the stack itself (element by element by code points, null first,
    a proper prefix first). ``k`` keeps the top ``k`` per skill with a group
    limit; without ``k`` every stack is ranked with a split rank, so a skill
    listed by a third of all postings is not ranked in one task.
    Columns: ``skill, rank, skill_stacks, posting_count``."""
    per_skill = stack_counts(current).select(
        F.explode(skill_set("skill_stacks")).alias("skill"), "skill_stacks", "posting_count"
    )
    per_skill = restrict(per_skill, skills)
    order = [F.desc("posting_count"), F.asc("skill_stacks")]
    if k is None:
        ranked = rank_rows_split(per_skill, "skill", order)
    else:
        ranked = top_rows_per_group(per_skill, ["skill"], order, k)
    return ranked.select("skill", "rank", "skill_stacks", "posting_count")


def ordered_stacks(current: DataFrame) -> DataFrame:
    """Distinct stacks with a ``stack_order`` that follows their popularity
    order (postings descending, then stack ascending). The order comes from
    a distributed range sort; ``stack_order`` is increasing in that order but
    not consecutive, which is all the companion search needs, and it keeps
    the long stacks themselves out of the later shuffles."""
    return (
        stack_counts(current)
        .orderBy(F.desc("posting_count"), F.asc("skill_stacks"))
        .select(
            skill_set("skill_stacks").alias("skills"),
            F.monotonically_increasing_id().alias("stack_order"),
        )
    )


def companion_skills(current: DataFrame, skills: Iterable[str] | None = None, n: int = 12) -> DataFrame:
    """For each skill, the first ``n`` distinct other skills met when reading
    its popular stacks in rank order, each stack's elements in order.

    The sequential walk becomes an aggregate: a companion's place is the
    (stack order, position) of its first appearance in a stack that also
    lists the anchor, and the answer is the ``n`` smallest places per anchor.
    Columns: ``skill, position, companion, display_name``.
    """
    stacks = ordered_stacks(current)
    anchored = stacks.select(F.explode("skills").alias("skill"), "skills", "stack_order")
    anchored = restrict(anchored, skills)
    met = anchored.select(
        "skill", "stack_order", F.posexplode("skills").alias("pos", "companion")
    ).where(F.col("companion") != F.col("skill"))
    first_met = met.groupBy("skill", "companion").agg(
        F.min("stack_order").alias("first_stack"),
        F.min_by("pos", "stack_order").alias("first_pos"),
    )
    top = top_rows_per_group(first_met, ["skill"], [F.asc("first_stack"), F.asc("first_pos")], n, name="position")
    return top.select("skill", "position", "companion", display_name("companion").alias("display_name"))


def suggested_skillsets(
    current: DataFrame,
    skills: Iterable[str] | None = None,
    sets: int = 4,
    size: int = 3,
) -> DataFrame:
    """Up to ``sets`` suggested sets per skill: the skill followed by ``size``
    consecutive companions (set i holds companions size*(i-1)+1 .. size*i).
    Sets without a companion are omitted; the last one may be short."""
    companions = companion_skills(current, skills, n=sets * size)
    grouped = companions.withColumn("set_no", F.ceil(F.col("position") / F.lit(size)).cast("long"))
    collected = grouped.groupBy("skill", "set_no").agg(
        F.array_sort(F.collect_list(F.struct("position", "companion"))).alias("members")
    )
    return collected.select(
        "skill",
        "set_no",
        F.concat(F.array("skill"), F.transform("members", lambda m: m["companion"])).alias("members"),
    )
