"""Benchmark passages inside documents, allowing for edits.

An edit of a passage breaks only the few runs of words that it touches. So a
passage within the edit limit still shares a known number of runs with its item,
and they lie about as far apart as in the item: each inserted or deleted word
shifts them by one. Every stretch of a document with that many runs in place is
compared with the item by exact edit distance, so no passage is missed, however
long the item is. Items that repeat the same few words share too many runs with
texts of that kind; they are compared with all of a text that holds one of their
runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.words import run_hashes, slices, word_hashes

#: Words in a run. A passage with up to a fifth of its words edited keeps some runs of this size.
SEED = 3
#: Shortest item, in words, that edits leave recognisable. Shorter ones must be found word for word.
EDITED_WORDS = 6
#: How often an item may hold the same run before it is compared with whole texts.
REPEATS = 4


def edits_by_end(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Fewest word insertions, deletions and replacements that turn ``item``
    into a stretch of ``text``, for each place where the stretch can end."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for n, word in enumerate(item, 1):
        step = np.concatenate([[n], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        row = np.minimum.accumulate(step - places) + places
    return row


def edit_distance_inside(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest edits that turn ``item`` into some stretch of ``text``."""
    return int(edits_by_end(item, text).min())


class ItemIndex:
    """A bounded set of benchmark items with their word runs."""

    def __init__(self, ids: list, texts: list[str | None], min_words: int):
        words, bounds, _ = word_hashes(pa.array(texts, pa.string()))
        kept = np.flatnonzero(np.diff(bounds) >= min_words)
        self.ids = [ids[i] for i in kept]
        self.words = [words[bounds[i] : bounds[i + 1]] for i in kept]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        if not len(kept):
            return
        joined, starts = np.concatenate(self.words), np.concatenate([[0], np.cumsum(self.sizes)])
        runs, first, item = run_hashes(joined, starts, SEED)
        # Of a repetitive item, each run is kept once, to tell which texts may hold it.
        _, each, count = np.unique(np.stack([item.astype(np.uint64), runs]), axis=1, return_index=True, return_counts=True)
        self.repetitive = np.zeros(len(kept), bool)
        self.repetitive[item[each[count > REPEATS]]] = True
        kept_runs = ~self.repetitive[item]
        kept_runs[each] = True
        runs, first, item = runs[kept_runs], first[kept_runs], item[kept_runs]
        order = np.argsort(runs, kind="stable")
        self.runs, self.run_offset, self.run_item = runs[order], (first - starts[item])[order], item[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[runs >> np.uint64(44)] = True

    @staticmethod
    def _matches(table: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all entries of a sorted table equal to each asked value."""
        low, high = np.searchsorted(table, asked, "left"), np.searchsorted(table, asked, "right")
        count = high - low
        which = np.repeat(np.arange(len(asked)), count)
        return which, np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]

    def find(self, words: np.ndarray, bounds: np.ndarray, similarity: float) -> dict[tuple[int, int], tuple[float, int]]:
        """For each text and item that match: the similarity and the place of
        the passage's first word."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        runs, first, text = run_hashes(words, bounds, SEED)
        hit = np.flatnonzero(self.maybe[runs >> np.uint64(44)])
        which, entry = self._matches(self.runs, runs[hit])
        if not len(which):
            return found
        hit = hit[which]
        owner, item, offset = text[hit], self.run_item[entry], self.run_offset[entry]
        whole = self.repetitive[item]
        for document, number in np.unique(np.stack([owner[whole], item[whole]], axis=1), axis=0).tolist():
            target, content = self.words[number], words[bounds[document] : bounds[document + 1]]
            distances = edits_by_end(target, content)
            stop = int(distances.argmin())
            if (alike := 1 - int(distances[stop]) / len(target)) >= similarity:
                start = max(stop - 2 * len(target), 0)
                length = int(edits_by_end(target[::-1], content[start:stop][::-1])[::-1].argmin())
                found[document, number] = (alike, start + length)
        owner, item, offset, hit = owner[~whole], item[~whole], offset[~whole], hit[~whole]
        if not len(hit):
            return found
        begin = first[hit] - offset
        order = np.lexsort((begin, item, owner))
        owner, item, offset, begin = (x[order] for x in (owner, item, offset, begin))
        # Enough runs must agree on where the passage begins, give or take the edits.
        edits = np.floor(self.sizes * (1 - similarity) + 1e-9).astype(np.int64) * (self.sizes >= EDITED_WORDS)
        needed = np.maximum(self.sizes - SEED + 1 - SEED * edits, 1)
        last = np.arange(len(begin)) + needed[item] - 1
        low = np.flatnonzero(last < len(begin))
        high = last[low]
        fits = (owner[low] == owner[high]) & (item[low] == item[high]) & (begin[high] - begin[low] <= edits[item[low]])
        low, high = low[fits], high[fits]
        if not len(low):
            return found
        # Places that overlap are compared together.
        apart = (owner[low[1:]] != owner[low[:-1]]) | (item[low[1:]] != item[low[:-1]]) | (begin[low[1:]] - begin[high[:-1]] > self.sizes[item[low[1:]]])
        heads = np.concatenate([[0], np.flatnonzero(apart) + 1])
        tails = np.append(heads[1:], len(low)) - 1
        for i, j in zip(low[heads].tolist(), high[tails].tolist()):
            document, number = int(owner[i]), int(item[i])
            target, slack = self.words[number], int(edits[number])
            start = max(int(begin[i]) - slack, int(bounds[document]))
            end = min(int(begin[j]) + len(target) + slack, int(bounds[document + 1]))
            distances = edits_by_end(target, words[start:end])
            stop = int(distances.argmin())
            alike = 1 - int(distances[stop]) / len(target)
            if distances[stop] <= slack and alike > found.get((document, number), (0.0, 0))[0]:
                # The passage's earliest run tells best where it begins.
                away = np.abs(begin[i : j + 1] + len(target) - start - stop)
                place = int(begin[i + np.where(away <= 2 * slack, offset[i : j + 1], len(target) + away).argmin()])
                found[document, number] = (alike, max(place - int(bounds[document]), 0))
        return found


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = SEED,
    items_per_pass: int = 50_000,
) -> DataFrame:
    """Documents that hold a benchmark item, whole or with edits: ``id_col,
    item_col, similarity, first_word``, one row per document row and item.

    Similarity is one minus the edit distance over words divided by the item's
    length. Case and punctuation don't count. Items of fewer than
    :data:`EDITED_WORDS` words must be found word for word; those of fewer than
    ``min_words``, null and empty ones match nothing, and neither do null and empty
    documents. Other columns are ignored, and an empty table on either side gives an
    empty result. Equal items are each reported. The documents are read once for
    every ``items_per_pass`` items, which bounds what a task holds.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    passes = max(1, -(-items.count() // items_per_pass))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type, item_type = rows.schema["id"].dataType, items.schema["id"].dataType
    schema = f"id {id_type.simpleString()}, item {item_type.simpleString()}, similarity double, first_word long"
    results = []
    for number in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number)
        taken: pd.DataFrame = part.toPandas()
        shared = spark.sparkContext.broadcast(ItemIndex(list(taken["id"]), list(taken["text"]), min_words))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index: ItemIndex = shared.value
            for batch in batches if index.ids else ():
                for start, end in slices(batch.column(1)):
                    words, bounds, _ = word_hashes(batch.column(1).slice(start, end - start))
                    found = index.find(words, bounds, similarity)
                    if found:
                        yield pa.record_batch(
                            {
                                "id": batch.column(0).take(pa.array([start + d for d, _ in found])),
                                "item": pa.array([index.ids[i] for _, i in found], pa.from_numpy_dtype(np.int64) if item_type.simpleString() == "bigint" else None),
                                "similarity": [s for s, _ in found.values()],
                                "first_word": pa.array([w for _, w in found.values()], pa.int64()),
                            }
                        )

        results.append(rows.mapInArrow(search, schema))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})
