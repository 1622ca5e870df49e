"""Frequent skill sets and association rules over posting skill sets.

Mining runs on Spark ML's parallel FP-growth, which counts single skills in
one pass, keeps only the frequent ones and grows conditional trees per group
of items across the cluster. Only the frequent single skills are gathered on
the driver, so the driver's share is bounded by the number of skills that
clear the threshold.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.mentions import skill_set


def posting_sets(current: DataFrame) -> DataFrame:
    """One row per current posting: its distinct skills (empty when none)."""
    return current.select(F.coalesce(skill_set("skill_stacks"), F.array().cast("array<string>")).alias("items"))


def fit_skillsets(current: DataFrame, min_postings: int, min_confidence: float = 0.5) -> FPGrowthModel:
    """Fit FP-growth so that exactly the sets held by at least
    ``min_postings`` postings are frequent. FP-growth takes a share of the
    postings and rounds its count up, so the share is placed half a posting
    below the threshold to make the count exact."""
    sets = posting_sets(current)
    total = sets.count()
    share = (min_postings - 0.5) / max(total, 1)
    fp = FPGrowth(itemsCol="items", minSupport=min(max(share, 0.0), 1.0), minConfidence=min_confidence)
    return fp.fit(sets)


def frequent_skillsets(current: DataFrame, min_postings: int) -> DataFrame:
    """Every non-empty skill set contained in at least ``min_postings``
    posting sets: ``skills`` sorted by code points, ``size`` and
    ``posting_count``."""
    model = fit_skillsets(current, min_postings)
    return model.freqItemsets.select(
        F.array_sort("items").alias("skills"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("posting_count"),
    )


def skill_association_rules(current: DataFrame, min_postings: int, min_confidence: float = 0.5) -> DataFrame:
    """Rules ``antecedent -> consequent`` from frequent sets of two or more
    skills with ``confidence = count(F) / count(antecedent)`` at least
    ``min_confidence``; ``support = count(F) / N`` and ``lift = confidence /
    (count({consequent}) / N)`` with N the number of current postings."""
    model = fit_skillsets(current, min_postings, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
