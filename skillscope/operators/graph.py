"""The skill graph: skills are vertices, and two skills are linked by the
number of postings that list both. Communities are its connected components
above a link threshold; centrality is weighted PageRank.

Both are iterative DataFrame jobs: each round is a join of the edge list with
the current vertex values and an aggregation per vertex, and the lineage is
cut with ``checkpoint()`` (into the session's checkpoint folder) every few
rounds. The edge list has one row per linked skill pair, however many
postings there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.affinity import skill_pair_counts
from skillscope.operators.mentions import cohort_sizes
from skillscope.operators.ranking import rank_rows
from skillscope.sources.versioned import work_dir


def skill_communities(current: DataFrame, min_postings: int = 20) -> DataFrame:
    """Connected components of the graph linking skills that share at least
    ``min_postings`` postings, over every skill that occurs. ``community`` is
    the smallest skill (by code points) of the component and
    ``community_size`` its number of skills.

    Minimum-label propagation: each round every skill takes the smallest
    label among itself and its neighbours, until no label changes.
    """
    work_dir(current.sparkSession)
    edges = (
        skill_pair_counts(current)
        .where(F.col("posting_count") >= min_postings)
        .select(F.col("skill").alias("src"), F.col("related_skill").alias("dst"))
        .checkpoint()
    )
    labels = cohort_sizes(current).select("skill", F.col("skill").alias("label")).checkpoint()
    while True:
        offered = (
            edges.join(labels, edges["src"] == labels["skill"])
            .groupBy(F.col("dst").alias("skill"))
            .agg(F.min("label").alias("offer"))
        )
        updated = labels.join(offered, "skill", "left").select(
            "skill",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            (F.coalesce(F.col("offer"), F.col("label")) < F.col("label")).alias("_changed"),
        ).checkpoint()
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("community_size"))
    return labels.join(sizes, "label").select(
        "skill", F.col("label").alias("community"), "community_size"
    )


def skill_pagerank(
    current: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    rounds_per_check: int = 8,
) -> DataFrame:
    """Weighted PageRank on the undirected co-occurrence graph.

    A skill passes ``damping`` of its score to its neighbours in proportion to
    the shared postings; skills without neighbours spread theirs evenly over
    all skills; every skill also receives ``(1 - damping) / n``. Scores sum to
    1. Iterates until the L1 change between two rounds, scaled by the
    contraction bound ``damping / (1 - damping)``, is below ``tolerance``
    times the smallest possible score ``(1 - damping) / n``, so every score
    is within that relative error of the fixed point. Columns: ``skill,
    score, rank``.
    """
    spark = current.sparkSession
    work_dir(spark)
    pairs = skill_pair_counts(current).checkpoint()
    out_weight = pairs.groupBy("skill").agg(F.sum("posting_count").alias("out_weight"))
    flows = (
        pairs.join(out_weight, "skill")
        .select(
            F.col("skill").alias("src"),
            F.col("related_skill").alias("dst"),
            (F.col("posting_count") / F.col("out_weight")).alias("share"),
        )
        .checkpoint()
    )
    vertices = cohort_sizes(current).select("skill").checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select("skill", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("rank"))
    base = (1.0 - damping) / n
    target = tolerance * base * (1.0 - damping) / damping
    # Skills without neighbours receive the same in every round, so they all have
    # one score, and what they spread needs no pass over the data.
    alone = n - out_weight.count()
    alone_score = 1.0 / n

    def step(scores: DataFrame) -> DataFrame:
        nonlocal alone_score
        received = (
            scores.select(F.col("skill").alias("src"), "score")
            .join(flows, "src")
            .groupBy(F.col("dst").alias("skill"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("received"))
        )
        everyone = base + damping * alone * alone_score / n
        alone_score = everyone
        return vertices.join(received, "skill", "left").select(
            "skill", (F.lit(everyone) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("score")
        )

    scores = vertices.select("skill", F.lit(1.0 / n).alias("score")).checkpoint()
    change = float("inf")
    while True:
        previous = scores
        for _ in range(rounds_per_check - 1):
            previous = step(previous)
        previous = previous.checkpoint()
        last = step(previous).checkpoint()
        delta = (
            last.select("skill", F.col("score").alias("new"))
            .join(previous.select("skill", F.col("score").alias("old")), "skill")
            .agg(F.sum(F.abs(F.col("new") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        scores = last
        # A change that no longer shrinks has reached the precision of doubles.
        if delta is None or delta <= target or delta >= change:
            break
        change = delta
    return rank_rows(scores.select("skill", "score"), F.desc("score"), F.asc("skill")).select("skill", "score", "rank")
