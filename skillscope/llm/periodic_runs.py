"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which the words ``period`` apart are identical,
that cannot be extended, and that holds at least three periods and
:data:`MIN_WORDS` words. Generated lists, stuck templates and looping output of
language models are such runs.

Runs are found by pattern matching inside the text. Blocks of words, with lengths
that are powers of two or three quarters of them, start at even distances. A run
holds a block at least as long as its period, and as short as can be. The block's
occurrences in the window next to it form an arithmetic progression, whose step is
the run's period. Its first member is the smallest place after the block in a range
of the suffix array; a wavelet tree over the suffix array finds it. Each period
found this way is extended to both sides.

Words are compared by 64-bit hashes. The index covers only texts in which some run
of 8 words comes twice, since all others have no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.words import GOLDEN, mix, piece_hashes, run_hashes, slices

#: Fewest words of a run, and fewest periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: The shortest block; also the shortest repeat that any run contains.
BLOCK = 8

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE = np.where(_SPACE, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN))

SCHEMA = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def spaced_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a column of binary texts, separated by ASCII white
    space, and the index of each text's first word (one more entry than texts)."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(at[0]), int(at[-1])
    raw, at = np.frombuffer(data, np.uint8, last)[first:] if last > first else np.zeros(0, np.uint8), at - first
    inside = ~_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < len(raw)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    # A word ends where the next text begins, even without a space between them.
    return piece_hashes(_BYTE[raw], starts), np.searchsorted(starts, at)


def classes(first: np.ndarray, second: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, and for each place in it the place where its
    class of equal keys begins and the size of that class."""
    order = np.argsort(first, kind="stable") if second is None else np.lexsort((second, first))
    keys = first[order]
    new = np.ones(len(order), bool)
    new[1:] = keys[1:] != keys[:-1]
    if second is not None:
        new[1:] |= np.diff(second[order]) != 0
    heads = np.flatnonzero(new)
    sizes = np.diff(heads, append=len(order))
    return order, np.repeat(heads, sizes), np.repeat(sizes, sizes)


def suffix_array(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of several texts, one after the other, and for each block
    length the blocks that occur more than once in their text: their place and
    their range in the suffix array.

    Suffixes are sorted by ever longer prefixes: 1, 2, 3, 4, 6, 8, 12, 16 words and
    so on. Only those that are still equal are sorted again."""
    counts = np.diff(bounds)
    text, end = np.repeat(np.arange(len(counts)), counts), np.repeat(bounds[1:], counts)
    rank = np.empty(len(words), np.int64)
    order, head, size = classes(text, words.view(np.int64))
    rank[order] = head
    same = order[size > 1]
    ranks, length, blocks = {1: rank.copy()}, 1, []
    while len(same):
        # The next length adds half of the largest power of two up to now, or one word at first.
        added = max(1 << (length.bit_length() - 2), 1) if length > 1 else 1
        after = same + length
        inside = after < end[same]
        follow = np.zeros(len(same), np.int64)
        follow[inside] = ranks[added][after[inside]] + 1
        order, head, size = classes(rank[same], follow)
        same = same[order]
        # A class of the shorter prefix starts at its rank; its parts follow each other.
        old = rank[same]
        fresh = np.flatnonzero(np.diff(old, prepend=-1))
        old_head = np.repeat(fresh, np.diff(fresh, append=len(old)))
        rank[same] = old + head - old_head
        length += added
        same, size = same[size > 1], size[size > 1]
        if length & (length - 1) == 0:
            ranks = {k: v for k, v in ranks.items() if k >= length // 4} | {length: rank.copy()}
        if length >= BLOCK:
            step = length // 2 if length & (length - 1) == 0 else length // 3
            step = BLOCK if length == BLOCK else step
            at = (same % step == 0) & (same + length <= end[same])
            blocks.append((length, same[at], rank[same[at]], rank[same[at]] + size[at]))
    suffixes = np.empty(len(words), np.int64)
    suffixes[rank] = np.arange(len(words))
    return suffixes, blocks


def tree_levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """A wavelet tree, level by level from the highest bit: the bit's value, and
    the number of zeros before each place. Values with a zero bit go left."""
    for bit in reversed(range(max(int(len(values)).bit_length(), 1))):
        ones = (values >> bit) & 1
        yield 1 << bit, np.concatenate([[0], np.cumsum(1 - ones)])
        values = np.concatenate([values[ones == 0], values[ones == 1]])


def successors(values: np.ndarray, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """For each range of ``values`` (numbers below their count) from ``low`` up to
    ``high``, the smallest value greater than ``bound``, or -1."""
    least = bound + 1
    left, right, smaller = low.copy(), high.copy(), np.zeros(len(low), np.int64)
    for bit, zeros in tree_levels(values):
        up = (least & bit) > 0
        a, b = zeros[left], zeros[right]
        smaller += np.where(up, b - a, 0)
        left, right = np.where(up, zeros[-1] + left - a, a), np.where(up, zeros[-1] + right - b, b)
    # The value that has so many smaller ones in the range.
    left, right, found = low.copy(), high.copy(), np.zeros(len(low), np.int64)
    rest = smaller.copy()
    for bit, zeros in tree_levels(values):
        a, b = zeros[left], zeros[right]
        up = rest >= b - a
        rest -= np.where(up, b - a, 0)
        found += np.where(up, bit, 0)
        left, right = np.where(up, zeros[-1] + left - a, a), np.where(up, zeros[-1] + right - b, b)
    return np.where(smaller < high - low, found, -1)


def _reach(words: np.ndarray, place: int, period: int, start: int, end: int) -> tuple[int, int]:
    """The stretch around ``place`` within a text in which words ``period`` apart
    are identical, looked at in steps that double."""
    low, step = place, 64
    while low > start:
        a = max(low - step, start)
        other = np.flatnonzero(words[a:low] != words[a + period : low + period])
        if len(other):
            low = a + int(other[-1]) + 1
            break
        low, step = a, step * 2
    high, step = place, 64
    while high + period < end:
        b = min(high + step, end - period)
        other = np.flatnonzero(words[high:b] != words[high + period : b + period])
        if len(other):
            high += int(other[0])
            break
        high, step = b, step * 2
    return low, high + period


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int]]:
    """All runs of several texts, given one after the other: text, first word,
    length and period, ordered by text, first word and period."""
    suffixes, blocks = suffix_array(words, bounds)
    place, period = [], []
    if blocks:
        length = np.concatenate([np.full(len(at), n) for n, at, _, _ in blocks])
        at, low, high = (np.concatenate([b[i] for b in blocks]) for i in (1, 2, 3))
        step = successors(suffixes, low, high, at) - at
        near = (step > 0) & (step <= length)
        order = np.lexsort((at[near], step[near]))
        place, period = at[near][order], step[near][order]
    found, i = set(), 0
    while i < len(place):
        text = int(np.searchsorted(bounds, place[i], "right")) - 1
        start, end = _reach(words, int(place[i]), int(period[i]), int(bounds[text]), int(bounds[text + 1]))
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period[i]):
            found.add((text, start - int(bounds[text]), end - start, int(period[i])))
        # Blocks of this period inside the stretch say the same.
        i += int(np.searchsorted(place[i : np.searchsorted(period, period[i], "right")], end - int(period[i])) or 1)
    return sorted(found, key=lambda run: (run[0], run[1], run[3]))


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words joined by single spaces, without those that repeat the
    first period of a run."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch.column(0), 1 << 18):
            part = batch.slice(start, end - start)
            texts = part.column(0).cast(pa.large_binary()).fill_null(b"")
            words, bounds = spaced_words(texts)
            hashes, _, owner = run_hashes(words, bounds, BLOCK)
            order, _, size = classes(hashes ^ mix(owner.astype(np.uint64)))
            repeats = np.unique(owner[order[size > 1]])
            runs: dict[int, list[tuple[int, int, int]]] = {}
            if len(repeats):
                counts = np.diff(bounds)[repeats]
                chosen = np.concatenate([words[bounds[t] : bounds[t + 1]] for t in repeats])
                for text, *run in find_runs(chosen, np.concatenate([[0], np.cumsum(counts)])):
                    runs.setdefault(int(repeats[text]), []).append(tuple(run))
            collapsed = pa.array([_collapsed(t.as_py(), runs.get(i, [])) for i, t in enumerate(texts)], pa.binary())
            found = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.get(i, [])] for i in range(len(part))]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.record_batch([*part.columns[1:], pa.array(found, kind), collapsed.cast(pa.string())], [*part.schema.names[1:], "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every document and its text without their repetitions:
    ``id_col, runs, collapsed``, one row per document row.

    ``runs`` holds ``start`` (the number of the run's first word, from 0),
    ``length`` and ``period`` in words, ordered by start and period. ``collapsed``
    has the document's words joined by single spaces; of each run only the first
    period is left. Words are separated by ASCII white space; case and punctuation
    count. Null and empty texts have no runs and collapse to an empty text. Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}"
    return rows.mapInArrow(_search, schema).withColumnRenamed("id", id_col)
