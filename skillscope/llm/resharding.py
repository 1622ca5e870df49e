"""Moving a table from its old files to a new set of shards.

The old files' sizes and the new shards' capacities form a transport problem:
bytes that stay where they are cost nothing, every other byte costs one. The
cheapest flow says how much of each old file goes to which shard. Since a flow
takes neighbouring rows of a file, the whole plan is a short list of row
ranges, and the rows themselves move only once, when the shards are written.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillscope.llm.tables import stored
from skillscope.sources.versioned import job_dir

#: Rows larger than this share of a mean shard are placed one by one.
LARGE = 0.01


def cheapest_transfers(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Minimum-cost flow from old files to new shards, by shortest augmenting
    paths: how much of each ``supply`` goes to each shard. The capacities must
    hold all supplies."""
    left, free = supply.astype(np.int64), capacity.astype(np.int64)
    flow = np.zeros(cost.shape, np.int64)
    while left.any():
        at_file = np.where(left > 0, 0.0, np.inf)
        at_shard = np.full(len(free), np.inf)
        file_of, shard_of = np.zeros(len(free), int), np.full(len(left), -1)
        while True:
            reach = at_file[:, None] + cost
            better = reach.min(axis=0) < at_shard
            file_of[better] = reach.argmin(axis=0)[better]
            at_shard = np.minimum(at_shard, reach.min(axis=0))
            undo = np.where(flow > 0, at_shard[None, :] - cost, np.inf)
            again = undo.min(axis=1) < at_file
            if not again.any():
                break
            shard_of[again] = undo.argmin(axis=1)[again]
            at_file = np.minimum(at_file, undo.min(axis=1))
        shard = int(np.where(free > 0, at_shard, np.inf).argmin())
        path, amount, end = [], free[shard], shard
        while True:
            file = int(file_of[shard])
            path.append((file, shard, 1))
            if shard_of[file] < 0:
                amount = min(amount, left[file])
                break
            shard = int(shard_of[file])
            amount = min(amount, flow[file, shard])
            path.append((file, shard, -1))
        for a, b, sign in path:
            flow[a, b] += sign * amount
        left[file] -= amount
        free[end] -= amount
    return flow


def whole_shares(total: int, weights: np.ndarray) -> np.ndarray:
    """Integers in proportion to the weights that add up to ``total``."""
    edges = np.round(np.concatenate([[0.0], np.cumsum(weights) / weights.sum()]) * total).astype(np.int64)
    return np.diff(edges)


def place_rows(docs: DataFrame, capacities: list[float], size: str, block_rows: int = 4096) -> list[tuple[str, int, int, int]]:
    """Plan the move: (file, first row, row after the last, shard) of every row
    range. ``docs`` is read from files, ``size`` is an SQL expression for a
    row's bytes, and ``capacities`` are the shards' relative capacities. The
    n-th old file by name counts as the old state of shard n.

    A few rows too large to cut evenly, at most ``len(capacities) / LARGE``,
    are placed first, in their old file's own shard while it has room and else
    in the emptiest; all others follow the cheapest flow.
    """
    # Every row needs a size, or it would be in no range.
    planned = F.greatest(F.coalesce(F.expr(size).cast("long"), F.lit(1)), F.lit(1)).cast("long")
    rows = stored(
        docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), planned.alias("size")), "sizes"
    )
    files = {r["file"]: r["size"] for r in rows.groupBy("file").agg(F.sum("size").alias("size")).collect()}
    names, total = sorted(files), sum(files.values())
    room = whole_shares(total, np.array(capacities, float))
    limit = max(1, int(total * LARGE / len(capacities)))
    single = []
    for r in sorted(rows.where(F.col("size") > limit).collect(), key=lambda r: (-r["size"], r["file"], r["row"])):
        own = names.index(r["file"])
        shard = own if own < len(room) and room[own] >= r["size"] else int(room.argmax())
        room[shard] -= r["size"]
        files[r["file"]] -= r["size"]
        single.append((r["file"], r["row"], r["row"] + 1, shard))
    supply = np.array([files[n] for n in names], np.int64)
    room = whole_shares(int(supply.sum()), np.maximum(room, 0) + 1e-9)
    cost = 1.0 - np.eye(len(names), len(room))
    flow = cheapest_transfers(supply, room, cost)
    cuts = []
    for number, name in enumerate(names):
        order = sorted(range(len(room)), key=lambda s: (cost[number, s], s))
        ends = np.cumsum(flow[number, order])
        cuts += [(name, int(e - flow[number, s]), int(e), s) for e, s in zip(ends, order, strict=True) if flow[number, s]]
    if not cuts:
        return single
    # A row belongs to the stretch of bytes that holds its middle. Running sums are built from blocks of rows.
    small = rows.where(F.col("size") <= limit).withColumn("block", F.floor(F.col("row") / block_rows))
    blocks = small.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    middles = small.withColumn("end", F.sum("size").over(inside)).join(blocks, ["file", "block"]).select(
        "file", "row", (F.col("start") + F.col("end") - F.ceil(F.col("size") / 2)).alias("middle")
    )
    stretches = docs.sparkSession.createDataFrame(cuts, "file string, begin long, until long, shard int")
    found = (
        middles.join(stretches, "file").where("middle >= begin and middle < until")
        .groupBy("file", "shard").agg(F.min("row").alias("first"), (F.max("row") + 1).alias("last")).collect()
    )
    return _without(single, [(r["file"], r["first"], r["last"], r["shard"]) for r in found]) + single


def _without(single: list[tuple], ranges: list[tuple]) -> list[tuple]:
    """The ranges without the rows that are placed one by one."""
    taken = defaultdict(list)
    for file, row, _, _ in single:
        taken[file].append(row)
    kept = []
    for file, first, last, shard in ranges:
        for row in sorted(r for r in taken[file] if first <= r < last):
            if first < row:
                kept.append((file, first, row, shard))
            first = row + 1
        if first < last:
            kept.append((file, first, last, shard))
    return kept


def reshard(docs: DataFrame, capacities: list[float], size: str, rows_per_file: int = 50_000) -> DataFrame:
    """Rewrite a table that was read from files into ``len(capacities)`` shards
    whose sizes follow the capacities, moving the fewest bytes, and return the
    result: all columns and ``shard`` and ``slot``, the row's place in its
    shard, gapless from 0.

    Shards that keep exactly one whole old file are left in place; all others
    are written to the session's shared folder, partitioned by shard. Columns
    called ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    ranges = sorted(place_rows(docs, capacities, size), key=lambda r: (r[3], r[0], r[1]))
    filled, moves = defaultdict(int), []
    sources, targets = defaultdict(set), defaultdict(set)
    for file, first, last, shard in ranges:
        moves.append((file, first, last, shard, filled[shard]))
        filled[shard] += last - first
        sources[shard].add(file)
        targets[file].add(shard)
    still = [f for f, shards in targets.items() if len(shards) == 1 and len(sources[next(iter(shards))]) == 1]
    plan = spark.createDataFrame(moves, "_file string, _first long, _last long, shard int, _slot long")
    others = [c for c in docs.columns if c not in ("shard", "slot")]
    placed = (
        docs.select(*others, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        .join(F.broadcast(plan), "_file")  # a few ranges per file and shard
        .where("_row >= _first and _row < _last")
        .withColumn("slot", F.col("_slot") + F.col("_row") - F.col("_first"))
    )
    path = job_dir(spark, "llm", "shards")
    moved = placed.where(~F.col("_file").isin(still)) if still else placed
    moved = moved.select(*others, "shard", "slot").withColumn("_part", F.floor(F.col("slot") / rows_per_file))
    schema = moved.drop("_part").schema
    moved.repartition("shard", "_part").drop("_part").write.partitionBy("shard").parquet(path)
    result = spark.read.schema(schema).parquet(path).select(*others, "shard", "slot")
    if still:
        result = result.unionByName(placed.where(F.col("_file").isin(still)).select(*others, "shard", "slot"))
    return result
