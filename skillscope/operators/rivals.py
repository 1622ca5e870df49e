"""Companies that ask for the most similar skills.

Companies are put into blocks with others that ask most for the same skill. Blocks
are compared by matrix products, each with itself first, which gives every company
a similarity to beat. Two different blocks are compared only if some of their
companies could beat it: skills are dealt into groups, and the sum over groups of
the largest norms in both blocks bounds every cosine between them. Pairs of blocks
are compared in tiles, so a block is not sent anew for each pair. A company that
lists every skill is one row of its block like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.mentions import skill_set
from skillscope.operators.ranking import rank_rows_split, top_rows_per_group

#: Groups of skills in the bound.
GROUPS = 64
#: Skills multiplied at once, which bounds a task's memory.
COLUMNS = 1024
#: Blocks on a side of a tile, at most. A task compares the blocks of a tile, so a block
#: is sent once for all its pairs there. Small tables have smaller tiles, for more tasks.
TILE = 16


def _cosines(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> np.ndarray:
    """Cosines of all companies of two blocks, each given as the place in the block,
    skill and weight of every entry."""
    shape = [int(x[0].max()) + 1 for x in (left, right)]
    shared = np.intersect1d(left[1], right[1])
    total = np.zeros(shape)
    for start in range(0, len(shared), COLUMNS):
        skills, dense = shared[start : start + COLUMNS], []
        for (row, skill, weight), n in zip((left, right), shape, strict=True):
            at = np.minimum(np.searchsorted(skills, skill), len(skills) - 1)
            known = skills[at] == skill
            dense.append(np.zeros((n, len(skills))))
            dense[-1][row[known], at[known]] = weight[known]
        total += dense[0] @ dense[1].T
    return total


def _block(entries: pa.StructArray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """The companies of a block, and the place, skill and weight of its entries."""
    company, skill, weight = (entries.field(n).to_numpy(zero_copy_only=False) for n in range(3))
    ids, row = np.unique(company, return_inverse=True)
    return ids, (row, skill, weight)


def _best(k: int, cosines: np.ndarray, own: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    """The k best partners of every company of a block in another."""
    top = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    values = np.take_along_axis(cosines, top, axis=1)
    row, place = np.nonzero(values > 0)
    return pa.record_batch({"company": own[row], "similar": others[top[row, place]], "similarity": np.minimum(values[row, place], 1.0)})


def _nearest_within(k: int):
    """For each block, the k best partners of every company in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, entries = _block(batch.column("entries")[i].values)
                cosines = _cosines(entries, entries)
                np.fill_diagonal(cosines, 0.0)
                yield _best(k, cosines, ids, ids)

    return run


def _nearest_across(k: int):
    """For a tile of blocks, each with the blocks to compare it with, the k best
    partners of every company in each of those."""

    def run(tile: pa.Table) -> pa.Table:
        blocks, pairs = {}, []
        for row in range(len(tile)):
            block = tile["block"][row].as_py()
            pairs += [(block, other) for other in tile["partners"][row].as_py()]
            if block not in blocks:
                blocks[block] = _block(tile["entries"][row].values)
        found = []
        for one, other in pairs:
            (a, left), (b, right) = blocks[one], blocks[other]
            cosines = _cosines(left, right)
            found += [_best(k, cosines, a, b), _best(k, cosines.T, b, a)]
        return pa.Table.from_batches(found)

    return run


def similar_companies(current: DataFrame, k: int = 10, block_companies: int = 1024) -> DataFrame:
    """For every company, the ``k`` companies whose postings ask for the most
    similar skills: ``company_name, similar_company, similarity``, the cosine of the
    numbers of postings that list each skill. Of equally similar companies any may be
    taken.
    Companies without skills, and pairs without a common skill, have no rows."""
    listed = current.where("company_name is not null").select("company_name", F.explode(skill_set("skill_stacks")).alias("skill"))
    counts = listed.groupBy("company_name", "skill").agg(F.count("*").cast("double").alias("n")).checkpoint()
    companies = counts.groupBy("company_name").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"), F.max(F.struct("n", "skill"))["skill"].alias("main"))
    ranked = rank_rows_split(companies.withColumn("_all", F.lit(0)), "_all", [F.asc("main"), F.asc("company_name")])
    ranked = ranked.select("company_name", "norm", F.col("rank").alias("company"), F.floor((F.col("rank") - 1) / block_companies).alias("block")).checkpoint()
    entries = counts.join(ranked, "company_name").select("block", "company", F.xxhash64("skill").alias("skill"), (F.col("n") / F.col("norm")).alias("weight"))
    blocks = entries.groupBy("block").agg(F.collect_list(F.struct("company", "skill", "weight")).alias("entries")).checkpoint()
    nearest = "company long, similar long, similarity double"
    within = blocks.select("entries").mapInArrow(_nearest_within(k), nearest).checkpoint()

    # A company with fewer than k partners takes any other.
    reached = within.groupBy("company").agg(F.when(F.count("*") >= k, F.min("similarity")).otherwise(0.0).alias("least"))
    least = ranked.join(reached, "company", "left").groupBy("block").agg(F.min(F.coalesce("least", F.lit(0.0))).alias("least"))
    norms = entries.groupBy("block", "company", F.pmod("skill", F.lit(GROUPS)).cast("int").alias("group")).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    norms = norms.groupBy("block", "group").agg(F.max("norm").alias("norm")).groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("group", "norm"))).alias("norms"))
    upper = F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), lambda g: F.coalesce(F.try_element_at("norms", g), F.lit(0.0)))
    bounds = norms.join(least, "block").select("block", upper.alias("upper"), "least").checkpoint()
    last = bounds.count() - 1
    pairs = bounds.where(F.col("block") < last).select(F.col("block").alias("a"), "upper", "least", F.explode(F.sequence(F.col("block") + 1, F.lit(last))).alias("b"))
    pairs = pairs.join(bounds.select(F.col("block").alias("b"), F.col("upper").alias("upper_b"), F.col("least").alias("least_b")), "b")
    bound = F.aggregate(F.zip_with("upper", "upper_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    side = min(TILE, max(1, (last + 1) // TILE))
    tile = [F.floor(F.col(c) / side).alias(f"tile_{c}") for c in ("a", "b")]
    pairs = pairs.where(bound + 1e-9 >= F.least("least", "least_b")).select("a", "b", *tile).checkpoint()
    # A tile gets each of its blocks once, however many pairs the block is in.
    sides = pairs.select("tile_a", "tile_b", F.explode(F.array(F.struct(F.col("a").alias("block"), F.col("b").alias("partner")), F.struct(F.col("b").alias("block"), F.lit(None).cast("long").alias("partner")))).alias("side"))
    needed = sides.groupBy("tile_a", "tile_b", "side.block").agg(F.collect_list("side.partner").alias("partners"))
    across = needed.join(blocks, "block").groupBy("tile_a", "tile_b").applyInArrow(_nearest_across(k), nearest)
    names = lambda column, name: ranked.select(F.col("company").alias(column), F.col("company_name").alias(name))
    found = within.unionByName(across).join(names("similar", "similar_company"), "similar")
    top = top_rows_per_group(found, ["company"], [F.desc("similarity"), F.asc("similar_company")], k)
    return top.join(names("company", "company_name"), "company").select("company_name", "similar_company", "similarity")
