"""Spelling variants, repetitive stretches and source mixing against brute-force
versions, on small tables that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skillscope.llm import periodic_runs, queries, source_mixing, spelling_variants

DOCS = "doc_id long, text string, source string, word string, n int, runs int"


def documents(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, (sources or ["web"] * len(texts))[i], "x", 1, 0) for i, t in enumerate(texts)], DOCS)


# --- spelling variants ---------------------------------------------------------


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups_equal_comparing_all_words(spark):
    rnd = random.Random(1)
    base = ["".join(rnd.choice("aabé") for _ in range(rnd.randint(3, 6))) for _ in range(60)]
    counts = {w: rnd.choice([2, 3, 20, 40, 400, 5000]) for w in {*base, *(w[1:] for w in base), "aaaa", "aaa", "bbbbbb"}}
    got = {r.word: r for r in spelling_variants.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w)) if near else None
        forms[word] = best if near and counts[best] >= 10 * n else None
        assert (got[word].n, got[word].n_near, got[word].form, got[word].form_n) == (n, len(near), forms[word], counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root
    assert any(forms[forms[w]] for w in counts if forms[w])


def test_words_are_counted_in_whole_texts(spark):
    docs = documents(spark, ["Letters LETTERS, letters-letters", None, "", "É" * 8 + " " + "é" * 8 + " " + "É" * 8, "x" * 300_000, "x" * 300_000, "short short"])
    got = {r.word: r.n for r in spelling_variants.count_words(docs).collect()}
    assert got == {"letters": 4, "É" * 8: 2, "x" * 300_000: 2}
    assert queries.word_forms(docs.limit(0)).count() == 0


# --- repetitive stretches --------------------------------------------------------


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = (p for p in range(1, period) if all(words[i] == words[i + p] for i in range(start, start + length - p)))
            if length >= max(24, 3 * period) and not any(smaller):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(rnd: random.Random) -> list[str]:
    words = []
    for _ in range(rnd.randint(0, 4)):
        part = [str(rnd.randrange(rnd.choice([1, 2, 3, 1000]))) for _ in range(rnd.choice([1, 2, 3, 7, 8, 9, 12, 13, 16, 17, 24, 25, 33]))]
        words += (part * 30)[: rnd.choice([len(part), 3 * len(part) - 1, 3 * len(part), 24, 5 * len(part) + 3])]
        if words and rnd.random() < 0.2:
            words += words[-rnd.randint(1, len(words)) :] * rnd.randint(1, 3)
    return words


def test_runs_equal_trying_every_period(spark):
    rnd = random.Random(2)
    texts = [looping_words(rnd) for _ in range(300)]
    expected = [all_runs(words) for words in texts]
    assert sum(map(len, expected)) > 100
    spaced = ["\n " + rnd.choice([" ", "\t\r\n", "\x0b"]).join(words) for words in texts]
    got = sorted(periodic_runs.periodic_runs(documents(spark, spaced)).collect(), key=lambda r: r.doc_id)
    assert [[tuple(run) for run in r.runs] for r in got] == expected
    for words, runs, row in zip(texts, expected, got, strict=True):
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_digests_of_odd_texts(spark):
    texts = [None, "", " \n", "a b " * 200_000, "x" * 1_000_000, "same " * 24, "same " * 23]
    rows = sorted(queries.run_digests(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert [r.n_runs for r in rows] == [0, 0, 0, 1, 0, 1, 0]
    assert (rows[3].start, rows[3].length, rows[3].period, rows[3].exponent_milli) == (0, 200_000, 1, 200_000_000)
    assert rows[0].start is None and rows[0].runs_sha256 == rows[2].collapsed_sha256 == rows[4].runs_sha256
    assert queries.run_digests(documents(spark, texts).limit(0)).count() == 0


def test_successors_in_ranges_of_a_permutation():
    rnd = np.random.default_rng(3)
    values = rnd.permutation(100)
    low, high = np.sort(rnd.integers(0, 101, (2, 500)), axis=0)
    bound = rnd.integers(-1, 100, 500)
    expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, bound)]
    assert periodic_runs.successors(values, low, high, bound).tolist() == expected


# --- source mixing ----------------------------------------------------------------


def filled_targets(sizes: dict, weights: tuple, most: int) -> dict:
    """Share by weight, cap, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, left = {}, set(), float(sum(sizes.values()))
    while True:
        open_weight = sum(weight[s] for s in sizes if s not in full)
        above = {s for s in sizes if s not in full and left * weight[s] / open_weight > most * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / open_weight for s in sizes if s not in full}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        full |= above


def test_sources_take_their_share(spark):
    rnd = random.Random(4)
    sources = [rnd.choice(["a"] * 3 + ["b"] * 30 + ["c"] * 60 + ["é", None, "Z"]) for _ in range(3000)]
    texts = ["w " * int(rnd.paretovariate(1.2) * 20) for _ in sources]
    texts[:4] = [None, "", " \t", "one\x1ctwo three four"]
    docs = documents(spark, texts, sources)
    rows = source_mixing.mix_sources(docs).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id, r.size) for r in rows) == [(i, count(t)) for i, t in enumerate(texts)]
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    targets = filled_targets(sizes, (5, 2, 1), 3)
    assert any(targets[s] == 3 * sizes[s] for s in sizes)
    assert all(r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source] for r in rows)
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] for s in sizes)
    again = source_mixing.mix_sources(docs.repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in rows}
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_better_grades_are_repeated_more(spark):
    rows = [(i, "five words in each text", "web", i % 2 + 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, grade int")
    copies = Counter()
    for r in source_mixing.mix_sources(docs, grade_col="grade").collect():
        copies[r.doc_id % 2] += r.copies
    # All documents come once on average, those of grade 2 twice as often as those of grade 1.
    assert sum(copies.values()) == 4000 and copies[1] == pytest.approx(2 * copies[0], rel=0.1)


def test_repeated_rows_are_drawn_together(spark):
    docs = documents(spark, ["a b c"] * 50, ["x"] * 25 + ["y"] * 25)
    rows = source_mixing.mix_sources(docs.unionByName(docs)).collect()
    assert len(rows) == 100 and len({(r.doc_id, r.copies) for r in rows}) == 50
