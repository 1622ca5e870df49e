"""The split rank equals a window rank, also when one group spans many
range partitions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from skillscope.operators.ranking import rank_rows_split
from tests.test_plans import plan_text


def test_split_rank_equals_window_rank(spark):
    rnd = random.Random(2)
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"]), rnd.randrange(5), f"s{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "g string, n int, s string")
    order = [F.desc("n"), F.asc("s")]
    split = rank_rows_split(df, "g", order, partitions=7)
    window = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert sorted(map(tuple, split.select("g", "n", "s", "rank").collect())) == sorted(
        map(tuple, window.select("g", "n", "s", "rank").collect())
    )


def test_split_rank_does_not_shuffle_the_sorted_rows(spark):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = rank_rows_split(spark.range(100).selectExpr("id % 3 AS g", "id AS n"), "g", [F.asc("n")], partitions=4)
        assert "BroadcastHashJoin" in plan_text(split)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
