"""Near-duplicate documents by probability Jaccard similarity.

A document is a weighted set of word shingles, a shingle's weight growing with
the logarithm of its count. Similarity is the probability Jaccard index, which
compares two weighted sets after scaling and equals the plain Jaccard index
when all weights of each set are alike.

A ProbMinHash sketch estimates it: every shingle is a Poisson process whose
rate is its weight; each arrival falls into one of ``registers`` registers, and
a register keeps the shingle that arrived first. Processes stop as soon as
their next arrival is later than everything the registers hold. Two sketches
agree in a register with a probability equal to the similarity.

Banding the registers finds candidates. Texts with equal shingles are merged
first. The members of a bucket are then compared with a few pivots. Buckets with the
same members draw the same ones, so a pair is met once; this joins most copies of a
text at little cost. Members that
are still in different classes meet in blocks of bounded size, which take the
shingles along. A block compares its texts on the spot, merges their classes as it
goes and returns only the links that joined two of them, fewer than it has members.
So every two texts that share a bucket are either compared or already in one class.
Candidates that the sketches do not rule out are verified exactly on all their
shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.llm.tables import sent_if_small, stored
from skillscope.llm.words import GOLDEN, mix, shingle_hashes, slices, word_hashes


def weighted_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, owning text and count, ordered by
    text and hash."""
    words, bounds, _ = word_hashes(texts)
    hashes, owner = shingle_hashes(words, bounds, size)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return hashes[first], owner[first], np.diff(first, append=len(hashes))


def sketch(hashes: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash registers of each text: the shingle that arrives first.
    ``registers`` is a power of two."""
    first_time = np.full(texts * registers, np.inf)
    first_shingle = np.zeros(texts * registers, np.uint64)
    latest = np.full(texts, np.inf)
    state, time = mix(hashes + GOLDEN), np.zeros(len(hashes))
    while len(hashes):
        state = mix(state + GOLDEN)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weights
        alive = time < latest[owner]
        hashes, owner, weights, state, time = (x[alive] for x in (hashes, owner, weights, state, time))
        register = owner * registers + (state & np.uint64(registers - 1)).astype(np.int64)
        np.minimum.at(first_time, register, time)
        won = first_time[register] == time
        first_shingle[register[won]] = hashes[won]
        latest = first_time.reshape(texts, registers).max(axis=1)
    return first_shingle.reshape(texts, registers)


def similarities(keys: np.ndarray, weights: np.ndarray, others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Exact probability Jaccard index of one weighted set with each of several,
    all given as sorted distinct keys and weights: the sum, over shared keys d, of
    1 / sum over all keys e of max(a[e] / a[d], b[e] / b[d])."""
    theirs, their_weights = (np.concatenate(x) for x in zip(*others, strict=True))
    owner = np.repeat(np.arange(len(others)), [len(k) for k, _ in others])
    at = np.minimum(np.searchsorted(keys, theirs), len(keys) - 1)
    shared = np.flatnonzero(keys[at] == theirs)
    x, y, owner_of = weights[at[shared]], their_weights[shared], owner[shared]
    order = np.lexsort((x / y, owner_of))
    x, y, owner_of = x[order], y[order], owner_of[order]
    summed = lambda values, groups: np.bincount(groups, values, len(others))
    upto = lambda values, totals: np.cumsum(values) - (np.cumsum(totals) - totals)[owner_of]
    # Keys with a larger ratio count by their weight in a, the others by that in b.
    in_a, in_b = summed(x, owner_of), summed(y, owner_of)
    from_a = weights.sum() - upto(x, in_a) + x
    from_b = (summed(their_weights, owner) - in_b)[owner_of] + upto(y, in_b) - y
    return summed(1.0 / (from_a / x + from_b / y), owner_of)


def weighted_set(shingles: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and their weights."""
    keys, counts = np.unique(np.frombuffer(shingles, np.uint32), return_counts=True)
    return keys, 1 + np.log(counts)


def _sketches(shingle: int, registers: int, band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                hashes, owner, counts = weighted_shingles(part.column(1), shingle)
                kept = np.unique(owner)
                if not len(kept):
                    continue
                rows = np.searchsorted(kept, owner)
                firsts = np.flatnonzero(np.diff(rows, prepend=-1))
                same = [np.add.reduceat(mix(hashes * np.uint64(2 * k + 1) + GOLDEN) * counts.astype(np.uint64), firsts) for k in (0, 1)]
                found = sketch(hashes, rows, 1 + np.log(counts), len(kept), registers)
                keys = np.zeros((len(kept), registers // band), np.uint64) + np.arange(registers // band, dtype=np.uint64)
                for k in range(band):
                    keys = mix(keys * GOLDEN + found[:, k::band])
                bits = (mix(found) & np.uint64(0xFFFF)).astype(np.uint16)
                yield pa.record_batch(
                    {
                        "id": part.column(0).take(pa.array(kept)),
                        "digest": part.column(2).take(pa.array(kept)),
                        "same_a": same[0].view(np.int64),
                        "same_b": same[1].view(np.int64),
                        "bands": pa.ListArray.from_arrays(
                            np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.view(np.int64).ravel()
                        ),
                        "bits": pa.array([row.tobytes() for row in bits], pa.binary()),
                    }
                )

    return run


def _shingle_lists(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                words, bounds, _ = word_hashes(part.column(1))
                hashes, owner = shingle_hashes(words, bounds, size)
                hashes = (hashes[np.argsort(owner, kind="stable")] >> np.uint64(32)).astype(np.uint32)
                cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(part)))])
                lists = [hashes[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]
                yield pa.record_batch({"unit": part.column(0), "shingles": pa.array(lists, pa.binary())})

    return run


@F.pandas_udf(T.DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of registers in which two sketches agree."""
    return pd.Series([float((np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16)).mean()) for x, y in zip(a, b, strict=True)])


def _joined_classes(likely: float, threshold: float):
    """Links between the classes that meet: for each meeting, ``a, b`` for any two
    classes that a pair of similar texts joins, at most one fewer than there are
    classes. Rows come sorted by meeting."""

    def links(table: pa.Table) -> Iterator[tuple[int, int]]:
        column = lambda name: table.column(name).to_numpy()
        matrix = lambda name: np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint16).reshape(len(table), -1)
        bucket, label, block, own = (column(c) for c in ("bucket", "label", "block", "own"))
        bits, shingles = matrix("bits"), table.column("shingles")
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        sets = lru_cache(maxsize=None)(lambda i: weighted_set(shingles[i].as_py()))
        group = label.copy()
        for row in range(len(table) - 1):
            rest = row + 1 + np.flatnonzero((group[row + 1 :] != group[row]) & (own[row] | (block[row + 1 :] != block[row])))
            agreed = (bits[rest] == bits[row]).mean(axis=1)
            rest, agreed = rest[agreed >= likely], agreed[agreed >= likely]
            # Texts that share several buckets are compared in the first of them.
            same = bands[rest] == bands[row]
            here = bands[row][same.argmax(axis=1)] == bucket[row] if len(rest) else np.zeros(0, bool)
            rest, few = rest[here][np.argsort(-agreed[here], kind="stable")], 4
            while len(rest):
                alike = similarities(*sets(row), [sets(int(i)) for i in rest[:few]]) >= threshold
                for other in rest[:few][alike].tolist():
                    if group[other] != group[row]:
                        yield label[row], label[other]
                        group[group == group[other]] = group[row]
                rest, few = rest[few:], few * 4
                rest = rest[group[rest] != group[row]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def settle() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            held.clear()
            found = np.array(list(links(table)), np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": found.min(axis=1), "b": found.max(axis=1)})

        for batch in batches:
            while len(batch):
                meeting = batch.column(0).to_numpy()
                if held and held[0].column(0)[0].as_py() != meeting[0]:
                    yield from settle()
                end = int(np.searchsorted(meeting, meeting[0], "right"))
                held.append(batch.slice(0, end))
                batch = batch.slice(end)
        if held:
            yield from settle()

    return run


def connected(links: DataFrame) -> DataFrame:
    """Connected components of the graph with edges ``a``, ``b``: every linked
    ``id`` and the smallest id of its component as ``label``. Each round moves
    all nodes to their smallest neighbour and redraws the links between the
    places they moved to, until none are left."""
    edges = stored(links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*").distinct(), "links")
    labels = None
    while not edges.isEmpty():
        moves = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moves")
        if labels is None:
            labels = moves.select(F.col("a").alias("id"), F.col("to").alias("label"))
        else:
            labels = labels.join(moves, labels["label"] == moves["a"], "left").select("id", F.coalesce("to", "label").alias("label"))
        there = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = stored(
            edges.join(moves, "a").join(there, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct(), "links"
        )
    return edges.select(F.col("a").alias("id"), F.col("b").alias("label")) if labels is None else stored(labels, "components")


def _similar(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("left"), batch.column("right"), strict=True)
            alike = [similarities(*weighted_set(a.as_py()), [weighted_set(b.as_py())])[0] >= threshold for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return run


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    registers: int = 64,
    band: int = 4,
    pivots: int = 4,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Group documents whose probability Jaccard similarity is at least
    ``threshold``, directly or through others.

    Returns one row per id: ``id_col, class_id`` (the smallest id of the class)
    and ``class_size``. With 64 registers in bands of 4, a pair at the threshold
    shares a bucket with a probability of 0.9998.

    Null and empty texts, and texts without any word, are classes of their
    own. A repeated id counts as one document holding all its texts. Rows with
    a null id are left out. Other columns are ignored. An empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null").withColumn("digest", F.xxhash64("text"))
    sketches = stored(
        rows.mapInArrow(_sketches(shingle, registers, band), "id long, digest long, same_a long, same_b long, bands array<long>, bits binary"), "sketches"
    )
    # Equal shingles and counts: one text stands for all its copies.
    texts = sketches.groupBy("same_a", "same_b").agg(F.min(F.struct("id", "digest", "bands", "bits")).alias("one"))
    texts = stored(texts.select("same_a", "same_b", "one.*", F.monotonically_increasing_id().alias("unit")), "texts")
    members = stored(sketches.join(texts.select("same_a", "same_b", "unit"), ["same_a", "same_b"]).select("id", "unit"), "members")
    firsts = members.groupBy("id").agg(F.min("unit").alias("unit"), F.max("unit").alias("last"))
    several = firsts.where("unit <> last").select("id", F.col("unit").alias("a"))
    same_id = members.join(several, "id").where("a <> unit").select("a", F.col("unit").alias("b"))

    def shingles_of(units: DataFrame) -> DataFrame:
        """The shingles of some texts."""
        wanted = stored(units.join(texts, "unit").select("id", "digest", "unit"), "wanted")
        found = rows.join(sent_if_small(wanted), ["id", "digest"]).select("unit", "text").mapInArrow(_shingle_lists(shingle), "unit long, shingles binary")
        return stored(found.groupBy("unit").agg(F.first("shingles").alias("shingles")), "shingles")

    buckets = texts.select("unit", F.explode("bands").alias("bucket"))
    chosen = [F.min(F.struct(F.xxhash64("unit", F.lit(k)).alias("h"), "unit")).alias(f"p{k}") for k in range(pivots)]
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("n"), *chosen).where("n > 1")
    crowded = crowded.select("bucket", "n", F.array_distinct(F.array(*[f"p{k}.unit" for k in range(pivots)])).alias("pivots"))
    shared = stored(buckets.join(crowded, "bucket"), "shared")
    met = shared.select("unit", F.explode("pivots").alias("pivot")).where("unit <> pivot")
    met = met.select(F.least("unit", "pivot").alias("a"), F.greatest("unit", "pivot").alias("b")).distinct()
    likely = threshold - 4 * (threshold * (1 - threshold) / registers) ** 0.5
    side = lambda df, name, value, new: df.select(F.col("unit").alias(name), F.col(value).alias(new))
    pairs = met.join(side(texts, "a", "bits", "bits_a"), "a").join(side(texts, "b", "bits", "bits_b"), "b")
    pairs = stored(pairs.where(_agreement("bits_a", "bits_b") >= likely).select("a", "b"), "pairs")
    lists = shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("unit")).distinct())
    checked = pairs.join(side(lists, "a", "shingles", "left"), "a").join(side(lists, "b", "shingles", "right"), "b")
    classes = connected(same_id.unionByName(checked.select("left", "right", "a", "b").mapInArrow(_similar(threshold), "a long, b long")))

    # All pairs with a pivot are settled; the other members may still belong together.
    others = shared.where("n > size(pivots) + 1 and not array_contains(pivots, unit)").select("bucket", "unit")
    others = stored(others.join(classes.withColumnRenamed("id", "unit"), "unit", "left").select("bucket", "unit", F.coalesce("label", "unit").alias("label")), "others")
    apart = others.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min_by("label", F.xxhash64("unit", "bucket")).alias("usual"))
    apart = stored(others.join(apart.where("low <> high").select("bucket", "usual"), "bucket"), "apart")
    if not apart.isEmpty():
        lists = shingles_of(apart.select("unit").distinct())
        # Blocks of bounded size meet in pairs. Those of the bucket's usual class need not meet each other.
        sized = apart.join(lists.select("unit", (F.octet_length("shingles") + 300).alias("bytes")), "unit").withColumn("common", F.col("label") == F.col("usual"))
        blocks = lambda common: F.ceil(F.sum(F.when(F.col("common") == common, F.col("bytes")).otherwise(0)) / block_bytes).cast("int")
        counts = sized.groupBy("bucket").agg(blocks(True).alias("usual_blocks"), blocks(False).alias("other_blocks"))
        place = lambda n: F.pmod(F.xxhash64("unit"), F.col(n)).cast("int")
        placed = sized.join(counts, "bucket").withColumn("block", F.when(F.col("common"), place("usual_blocks") + F.col("other_blocks")).otherwise(place("other_blocks")))
        last = F.when(F.col("common"), F.col("other_blocks") - 1).otherwise(F.col("usual_blocks") + F.col("other_blocks") - 1)
        meetings = placed.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
            F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
            "bucket", "unit", "label", "block", (F.col("block") == F.col("other")).alias("own"),
        )
        meetings = meetings.join(texts.select("unit", "bits", "bands"), "unit").join(lists, "unit").select("meeting", "bucket", "label", "block", "own", "bits", "bands", "shingles")
        links = meetings.repartition("meeting").sortWithinPartitions("meeting", "bucket").mapInArrow(_joined_classes(likely, threshold), "a long, b long")
        joined = connected(links)
        # A text without a class so far is a class of its own.
        known = classes.select(F.col("id").alias("unit"), "label")
        alone = joined.select(F.col("id").alias("unit")).join(known, "unit", "left_anti").withColumn("label", F.col("unit"))
        moved = joined.select(F.col("id").alias("label"), F.col("label").alias("new"))
        classes = stored(known.unionByName(alone).join(moved, "label", "left").select(F.col("unit").alias("id"), F.coalesce("new", "label").alias("label")), "classes")
    grouped = firsts.select("id", "unit").join(classes.withColumnRenamed("id", "unit"), "unit", "left").select("id", F.coalesce("label", "unit").alias("label"))
    grouped = stored(grouped, "grouped")
    sizes = grouped.groupBy("label").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size")).where("class_size > 1")
    return (
        rows.select("id").distinct().join(grouped.join(sizes, "label"), "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))
    )
