"""Forecasts of monthly demand per skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.operators.current import current_postings
from skillscope.operators.mentions import skill_set

#: How strongly the newest month counts in the running level; 1 repeats the last month.
SMOOTHING = (0.03, 0.05, 0.1, 0.2, 0.35, 0.6, 1.0)


def demand_as_known(postings: DataFrame, day: str) -> DataFrame:
    """Postings per ``skill`` and ``month`` (its first day) before ``day``, as the
    records crawled before it show them: ``demand``."""
    known = current_postings(postings.where(F.col("crawled_at") < F.lit(day).cast("timestamp_ntz")))
    months = known.where(F.col("posted_on") < F.lit(day).cast("date")).select(F.trunc("posted_on", "month").cast("date").alias("month"), F.explode(skill_set("skill_stacks")).alias("skill"))
    return months.groupBy("skill", "month").agg(F.count("*").alias("demand"))


def smoothed_levels(demand: DataFrame, day: str) -> DataFrame:
    """Per skill, ``levels``: its running level of monthly demand on ``day``, once
    for each of :data:`SMOOTHING`. Months without postings count as 0 from the
    table's first month on. The level starts at the mean of all months."""
    place = lambda month: F.months_between(F.trunc(F.lit(day).cast("date"), "month"), month).cast("int")
    first = F.max(F.max(place(F.col("month")))).over(Window.partitionBy())
    series = demand.groupBy("skill").agg(F.map_from_entries(F.collect_list(F.struct(place(F.col("month")), "demand"))).alias("by_age"), first.alias("first"))
    values = F.transform(F.sequence(F.col("first"), F.lit(1), F.lit(-1)), lambda age: F.coalesce(F.try_element_at("by_age", age), F.lit(0)).cast("double"))
    series = series.select("skill", values.alias("v"))
    mean = F.aggregate("v", F.lit(0.0), lambda total, x: total + x) / F.size("v")
    smoothed = lambda a: F.aggregate("v", mean, lambda level, x: level + (x - level) * a)
    return series.select("skill", F.array(*map(smoothed, SMOOTHING)).alias("levels"))


def held_out_errors(postings: DataFrame, as_of: str, months: int) -> DataFrame:
    """A test of the forecast on the ``months`` months before ``as_of``: for each
    ``smoothing``, the ``squared_error`` summed over skills and months, when only
    records crawled before those months are used."""
    spark = postings.sparkSession
    start = spark.range(1).select(F.add_months(F.lit(as_of).cast("date"), -months).cast("string")).first()[0]
    levels = smoothed_levels(demand_as_known(postings, start), start)
    truth = demand_as_known(postings, as_of).where(F.col("month") >= F.lit(start).cast("date"))
    # The squared error of one level over all months follows from three sums.
    truth = truth.groupBy("skill").agg(F.sum("demand").alias("sum"), F.sum(F.col("demand") * F.col("demand")).alias("squares"))
    error = lambda x: months * x["level"] * x["level"] - 2 * x["level"] * F.col("sum") + F.col("squares")
    pairs = F.explode(F.arrays_zip(F.array(*map(F.lit, SMOOTHING)).alias("smoothing"), F.col("levels").alias("level"))).alias("x")
    met = levels.join(truth, "skill", "left").na.fill(0, ["sum", "squares"]).select("sum", "squares", pairs)
    return met.groupBy(F.col("x.smoothing").alias("smoothing")).agg(F.sum(error(F.col("x"))).alias("squared_error"))


def skill_demand_forecast(postings: DataFrame, errors: DataFrame, as_of: str, months: int = 3) -> DataFrame:
    """Expected postings per skill in each of the ``months`` months from ``as_of``
    (the first day of a month) on: ``skill, month, forecast``. The smoothing with
    the least error in ``errors`` (see :func:`held_out_errors`) is used; without
    earlier months, the last month is repeated."""
    best = errors.orderBy("squared_error", F.desc("smoothing")).first()
    chosen = SMOOTHING.index(best["smoothing"]) if best else len(SMOOTHING) - 1
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months(F.lit(as_of).cast("date"), n)))
    return smoothed_levels(demand_as_known(postings, as_of), as_of).select("skill", ahead.alias("month"), F.col("levels")[chosen].alias("forecast"))
