"""Skills alike by learned vectors, with an approximate nearest-neighbour index.

Every skill has a random direction that follows from its name. Its vector is the sum
of the directions of the skills listed with it, each weighted by how much more or less
often they are listed together than chance would have it. Skills that keep the same company
thus point the same way.

The index assigns every skill to the closest of some sampled vectors. A search looks
only into the cells closest to the skill in question. How many that takes is measured:
a sample of skills is also compared with all others, and the number of cells grows until
the search finds enough of their true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.operators.affinity import skill_pair_counts
from skillscope.operators.mentions import cohort_sizes, skill_set
from skillscope.operators.ranking import top_rows_per_group

#: Most sampled vectors, and skills that recall is measured on.
MOST_CELLS, MEASURED = 4096, 200


def _directions(seeds: np.ndarray, dimensions: int) -> np.ndarray:
    """A random vector of about unit length for each 64-bit seed."""
    state = seeds.astype(np.uint64)[:, None] + np.arange(1, dimensions + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state >> np.uint64(40)).astype(float) / (1 << 24) - 0.5) * (12 / dimensions) ** 0.5


def skill_vectors(current: DataFrame, dimensions: int = 64) -> DataFrame:
    """``skill, vector``: unit vectors learned from which skills are listed
    together, for every skill. One that is only listed alone has its own
    direction."""
    sizes = cohort_sizes(current).withColumn("total", F.sum("posting_count").over(Window.partitionBy()))
    other = sizes.select(F.col("skill").alias("related_skill"), F.col("posting_count").alias("other_count"))
    lift = F.log(F.col("together") * F.col("total") / F.col("posting_count") / F.col("other_count"))
    # Rare pairs say less: their weight is lowered as if they had been seen once less for sure.
    together = skill_pair_counts(current).withColumnRenamed("posting_count", "together")
    weight = lift * F.col("together") / (F.col("together") + 1)
    pairs = together.join(other, "related_skill").join(sizes, "skill").select("skill", F.xxhash64("related_skill").alias("seed"), weight.alias("weight"))
    own = sizes.select("skill", F.xxhash64("skill").alias("seed"), F.lit(0.01).alias("weight"))

    def total(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vector = rows["weight"].to_numpy() @ _directions(rows["seed"].to_numpy(), dimensions)
        return pd.DataFrame({"skill": [key[0]], "vector": [(vector / np.linalg.norm(vector)).astype(np.float32)]})

    return pairs.unionByName(own).groupBy("skill").applyInPandas(total, "skill string, vector array<float>")


def _matrix(vectors) -> np.ndarray:
    found = np.stack([np.asarray(v, np.float32) for v in vectors]).astype(float)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def nearest_skills(vectors: DataFrame, k: int = 10, recall: float = 0.95, seed: int = 3) -> DataFrame:
    """For every skill of a stored table ``skill, vector``, the ``k`` others with the
    highest cosine: ``skill, other, similarity``. At least about ``recall`` of the
    true neighbours are found, as measured on a sample."""
    spark, count = vectors.sparkSession, vectors.count()
    cells = int(min(max(count**0.5, 1), MOST_CELLS))
    order = F.xxhash64("skill", F.lit(seed))
    sample = vectors.orderBy(order, "skill").limit(max(cells, MEASURED)).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "skill string, other string, similarity double")
    centres = _matrix(sample["vector"][:cells])

    def placed(closest: int):
        """Each vector once for each of its closest cells."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    near = np.argsort(-_matrix(batch.column(1).to_pylist()) @ centres.T, axis=1, kind="stable")[:, :closest]
                    rows = pa.array(np.repeat(np.arange(len(batch)), near.shape[1]))
                    yield pa.record_batch({"cell": pa.array(near.ravel(), pa.int64()), "skill": batch.column(0).take(rows), "vector": batch.column(1).take(rows)})

        return run

    schema = "cell long, skill string, vector array<float>"

    def compared(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(known):
            return pd.DataFrame({"skill": [], "other": [], "similarity": []}).astype({"skill": str, "other": str})
        cosines, names = _matrix(asked["vector"]) @ _matrix(known["vector"]).T, known["skill"].to_numpy()
        cosines[asked["skill"].to_numpy()[:, None] == names] = -np.inf
        top = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
        values = np.take_along_axis(cosines, top, axis=1)
        row, place = np.nonzero(values > -np.inf)
        return pd.DataFrame({"skill": asked["skill"].to_numpy()[row], "other": names[top[row, place]], "similarity": values[row, place]})

    def search(asked: DataFrame, closest: int) -> DataFrame:
        index = vectors.mapInArrow(placed(1), schema).groupBy("cell")
        found = asked.mapInArrow(placed(closest), schema).groupBy("cell").cogroup(index).applyInPandas(compared, "skill string, other string, similarity double")
        return top_rows_per_group(found, ["skill"], [F.desc("similarity"), F.asc("other")], k).drop("rank")

    measured = vectors.join(F.broadcast(spark.createDataFrame(sample[["skill"]][:MEASURED], "skill string")), "skill").checkpoint()
    least = search(measured, cells).groupBy("skill").agg(F.min("similarity").alias("least"), F.count("*").alias("n")).checkpoint()
    closest = max(1, cells // 8)
    while closest < cells:
        good = search(measured, closest).join(least, "skill").where(F.col("similarity") >= F.col("least") - 1e-9).count()
        if good >= recall * least.agg(F.sum("n")).first()[0]:
            break
        closest = min(closest * 2, cells)
    return search(vectors, closest)


def similar_skills(vectors: DataFrame, k: int = 10) -> DataFrame:
    """``skill, vector, neighbours, similarities`` for every skill of a stored table
    ``skill, vector``; the ``k`` neighbours come with the highest cosine first."""
    found = nearest_skills(vectors, k).groupBy("skill").agg(F.sort_array(F.collect_list(F.struct("similarity", "other")), asc=False).alias("found"))
    return vectors.join(found, "skill", "left").select(
        "skill", "vector",
        F.coalesce(F.col("found.other"), F.array().cast("array<string>")).alias("neighbours"),
        F.coalesce(F.col("found.similarity"), F.array().cast("array<double>")).alias("similarities"),
    )


def held_out_cosines(current: DataFrame, share: int = 10) -> DataFrame:
    """Test the vectors on every ``share``-th posting, by a hash of its id, with
    vectors learned from the others: ``pairs`` (``listed together`` or ``random``),
    ``mean_cosine`` and ``n``. Random pairs join the same skills in another order."""
    held = F.pmod(F.xxhash64("posting_id"), F.lit(share)) == 0
    vectors = skill_vectors(current.where(~held)).checkpoint()
    # One pair from every held-out posting: two of its skills, chosen by a hash.
    names = F.array_sort(F.transform(skill_set("skill_stacks"), lambda s: F.struct(F.xxhash64(s, "posting_id").alias("h"), s.alias("skill"))))
    pairs = current.where(held).select("posting_id", names.alias("s")).where("size(s) > 1").select("posting_id", F.col("s")[0]["skill"].alias("a"), F.col("s")[1]["skill"].alias("b"))
    side = lambda name: vectors.select(F.col("skill").alias(name), F.col("vector").alias(f"{name}_vector"))
    known = pairs.join(side("a"), "a").join(side("b"), "b").checkpoint()
    # Each pair's second skill goes to another pair of the same hash group.
    group = Window.partitionBy(F.pmod(F.xxhash64("posting_id", F.lit(1)), F.greatest(F.lit(1), F.lit(known.count() // 1000)))).orderBy(F.xxhash64("posting_id", F.lit(2)))
    known = known.withColumn("other_vector", F.lead("b_vector").over(group))
    cosine = lambda v: F.aggregate(F.zip_with("a_vector", v, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda total, x: total + x)
    both = F.explode(F.array(F.struct(F.lit("listed together").alias("pairs"), cosine("b_vector").alias("c")), F.struct(F.lit("random").alias("pairs"), cosine("other_vector").alias("c"))))
    return known.select(both.alias("x")).where("x.c is not null").groupBy("x.pairs").agg(F.avg("x.c").alias("mean_cosine"), F.count("*").alias("n"))
