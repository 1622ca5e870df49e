"""Nearest-neighbour search over vectors by randomly rotated one-bit codes.

The index cuts the vectors into blocks of bounded size. Each vector's offset
from its block's mean is turned by a random rotation, and only the signs of
the result are kept, packed into bits, together with two correction scalars:
the offset's length and how well its signs fit it. From these, the inner
product with a query can be estimated within an error bound.

A search estimates the distance of every query to every vector of a block,
measures the best few exactly, and reranks on the original vectors exactly
those whose bound could still beat them. No vector is skipped, so recall
depends on the bound's width only, not on how well the vectors cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.llm.tables import stored

INDEX_COLUMNS = "dim int, block int, id long, vector array<double>, code binary, reach double, fit double"


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    return np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((dim, dim)))[0]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` as doubles and ``dim`` of the rows that can be
    compared: the id is not null, and the vector is neither null, empty nor
    zero and holds only finite numbers. A repeated id keeps its smallest
    vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dim", F.size("vector"))
    )


def build_index(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", block_values: int = 1 << 20, seed: int = 7
) -> DataFrame:
    """Encode every usable vector (see :func:`usable_vectors`) and store the
    index. A block holds about ``block_values`` numbers, all from vectors of
    one length; vectors of different lengths are never compared."""
    rows = stored(usable_vectors(vectors, id_col, vector_col), "vectors")
    blocks = rows.groupBy("dim").agg(F.ceil(F.count("*") * F.first("dim") / F.lit(block_values)).alias("blocks"))
    placed = rows.join(blocks, "dim").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    def encode(block: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(block["vector"].to_numpy())
        offset = data - data.mean(axis=0)
        reach = np.linalg.norm(offset, axis=1)
        unit = offset @ rotation(data.shape[1], seed) / np.maximum(reach, 1e-300)[:, None]
        fit = np.abs(unit).sum(axis=1) / data.shape[1] ** 0.5
        codes = [row.tobytes() for row in np.packbits(unit >= 0, axis=1)]
        return block[["dim", "block", "id", "vector"]].assign(code=codes, reach=reach, fit=np.where(reach > 0, fit, 1.0))

    return stored(placed.select("dim", "block", "id", "vector").groupBy("dim", "block").applyInPandas(encode, INDEX_COLUMNS), "index")


def nearest(
    queries: np.ndarray, own: np.ndarray, block: pd.DataFrame, k: int, width: float, seed: int
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query vector, its up to ``k`` nearest rows of one index block:
    the query's place, the rows' ids and their Euclidean distances."""
    data, ids = np.stack(block["vector"].to_numpy()), block["id"].to_numpy()
    dim = data.shape[1]
    centre = data.mean(axis=0)
    signs = np.unpackbits(np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(ids), -1), axis=1)[:, :dim]
    signs = (signs.astype(np.float32) * 2 - 1) / np.float32(dim**0.5)
    reach, fit = block["reach"].to_numpy(), block["fit"].to_numpy()
    slack = width * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / max(dim - 1, 1) ** 0.5
    turned = (queries - centre) @ rotation(dim, seed)
    far = np.linalg.norm(turned, axis=1)
    found = []
    for q, vector in enumerate(queries):
        product = reach * (signs @ turned[q].astype(np.float32)) / fit
        estimate = reach**2 + far[q] ** 2 - 2 * product
        lowest = estimate - 2 * slack * reach * far[q]
        others = ids != own[q]
        first = np.flatnonzero(others)
        if len(first) > 4 * k:
            first = first[np.argpartition(estimate[first], 4 * k)[: 4 * k]]
        exact = np.linalg.norm(data[first] - vector, axis=1)
        limit = np.sort(exact)[min(k, len(exact)) - 1] if len(exact) else 0.0
        chosen = np.flatnonzero(others & (lowest <= limit**2))
        chosen = np.union1d(chosen, first)
        exact = np.sqrt(((data[chosen] - vector) ** 2).sum(axis=1))
        best = np.lexsort((ids[chosen], exact))[:k]
        found.append((q, ids[chosen[best]], exact[best]))
    return found


def search(index: DataFrame, queries: DataFrame, k: int = 10, width: float = 3.0, query_block: int = 4096, seed: int = 7) -> DataFrame:
    """The ``k`` nearest indexed vectors of every query by Euclidean distance,
    nearest first, ties to the smaller id: ``query_id, rank, id, score``. A
    query never finds its own id, and gets all candidates if there are fewer
    than ``k``.

    ``queries`` has columns ``id``, ``vector`` and ``dim`` (see
    :func:`usable_vectors`), ``width`` scales the error bound in standard
    errors, and ``seed`` is that of the index. Blocks of queries meet blocks
    of the index, so no task holds more than one of each.
    """
    query_blocks = queries.groupBy("dim").agg(F.ceil(F.count("*") / F.lit(query_block)).cast("int").alias("parts"))
    index_blocks = index.groupBy("dim").agg((F.max("block") + 1).alias("blocks"))
    left = index.join(query_blocks, "dim").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    right = (
        queries.join(query_blocks, "dim")
        .join(index_blocks, "dim")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )

    def compare(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if len(block) and len(asked):
            own = asked["id"].to_numpy()
            for q, ids, scores in nearest(np.stack(asked["vector"].to_numpy()), own, block, k, width, seed):
                columns["query_id"] += [own[q]] * len(ids)
                columns["id"] += ids.tolist()
                columns["score"] += scores.tolist()
        return pd.DataFrame(columns).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    keys = ["dim", "block", "part"]
    found = (
        left.select(*keys, "id", "vector", "code", "reach", "fit")
        .groupBy(*keys)
        .cogroup(right.select(*keys, "id", "vector").toDF(*keys, "id", "vector").groupBy(*keys))
        .applyInPandas(compare, "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
