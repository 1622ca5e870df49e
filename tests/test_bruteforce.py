"""Queries without reference SQL, checked against brute-force Python over
small generated tables."""

from __future__ import annotations

import itertools
import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from skillscope.operators import graph, leaderboard, mining, sketches, trends
from skillscope.operators.current import current_postings
from tests.generated import current_rows, random_postings, random_rows, skill_sets


@pytest.fixture(scope="module")
def rows():
    return random_rows(seed=3, n=400)


@pytest.fixture(scope="module")
def cur(spark, rows):
    return current_postings(random_postings(spark, seed=3, n=400)).cache()


@pytest.fixture(scope="module")
def py_cur(rows):
    return current_rows(rows)


def test_current_postings_is_newest_row(cur, py_cur):
    got = sorted((r.posting_id, r.crawled_at) for r in cur.collect())
    assert got == sorted((r[0], r[7]) for r in py_cur)


def _frequent(sets, min_count):
    counts = Counter()
    for s in sets:
        for size in range(1, len(s) + 1):
            for combo in itertools.combinations(sorted(s), size):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_skillsets_match_enumeration(cur, py_cur):
    sets = list(skill_sets(py_cur).values())
    want = _frequent(sets, 20)
    got = {tuple(r.skills): (r.size, r.posting_count) for r in mining.frequent_skillsets(cur, 20).collect()}
    assert got == {k: (len(k), v) for k, v in want.items()}


def test_association_rules_match_enumeration(cur, py_cur):
    sets = list(skill_sets(py_cur).values())
    n = len(sets)
    freq = _frequent(sets, 20)
    want = {}
    for itemset, count in freq.items():
        if len(itemset) < 2:
            continue
        for c in itemset:
            ante = tuple(x for x in itemset if x != c)
            conf = count / freq[ante]
            if conf >= 0.5:
                want[(ante, c)] = (count / n, conf, conf / (freq[(c,)] / n))
    got = {
        (tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
        for r in mining.skill_association_rules(cur, 20, 0.5).collect()
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert np.allclose(got[k], v)


def _pairs(py_cur):
    pairs = Counter()
    for s in skill_sets(py_cur).values():
        for a, b in itertools.permutations(sorted(s), 2):
            pairs[(a, b)] += 1
    return pairs


def test_communities_match_union_find(cur, py_cur):
    skills = sorted(set().union(*skill_sets(py_cur).values()))
    parent = {s: s for s in skills}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), c in _pairs(py_cur).items():
        if c >= 10:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for s in skills:
        comps[find(s)].append(s)
    want = {s: (min(m), len(m)) for m in comps.values() for s in m}
    got = {r.skill: (r.community, r.community_size) for r in graph.skill_communities(cur, 10).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(cur, py_cur):
    skills = sorted(set().union(*skill_sets(py_cur).values()))
    idx = {s: i for i, s in enumerate(skills)}
    n = len(skills)
    w = np.zeros((n, n))
    for (a, b), c in _pairs(py_cur).items():
        w[idx[a], idx[b]] = c
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.where(out > 0, x / np.where(out > 0, out, 1), 0) @ w
        x = 0.15 / n + 0.85 * (flow + x[out == 0].sum() / n)
    got = {r.skill: r.score for r in graph.skill_pagerank(cur).collect()}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for s, i in idx.items():
        assert math.isclose(got[s], x[i], rel_tol=1e-4)


def test_name_variants_match_python_folding(cur, py_cur):
    mentions = Counter(x for r in py_cur for x in (r[3] or []) if x)
    groups = defaultdict(set)
    for name in mentions:
        groups[unicodedata.normalize("NFKC", name).lower().strip()].add(name)
    want = {
        f: (sorted(v), sum(mentions[x] for x in v)) for f, v in groups.items() if len(v) >= 2
    }
    got = {r.folded: (r.variants, r.mention_count) for r in leaderboard.skill_name_variants(cur).collect()}
    assert got == want
    assert "sql" in got


def test_approx_top_skills_bounds(cur, py_cur):
    mentions = Counter(x for r in py_cur for x in (r[3] or []) if x)
    total = sum(mentions.values())
    got = {r.skill: r.count_estimate for r in sketches.approx_top_skills(cur, 5).collect()}
    kth = sorted(mentions.values(), reverse=True)[4]
    assert len(got) == 5
    for skill, est in got.items():
        assert abs(est - mentions[skill]) <= 0.001 * total
        assert mentions[skill] >= kth - 0.001 * total


def test_approx_company_counts_within_error(cur, py_cur):
    companies = defaultdict(set)
    for r in py_cur:
        for x in r[3] or []:
            if x and r[1] is not None:
                companies[x].add(r[1])
    for r in leaderboard.approx_company_counts(cur).collect():
        exact = len(companies[r.skill])
        assert abs(r.company_count_approx - exact) <= max(1, 0.05 * exact)


def test_stack_length_quantiles_rank_error(cur, py_cur):
    lengths = sorted(len([x for x in (r[3] or []) if x]) for r in py_cur)
    row = [r for r in trends.stack_length_quantiles(cur).collect() if r.month is None][0]
    assert row.postings == len(lengths)
    for q, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.99, row.q99)):
        lo = sum(1 for v in lengths if v < value)
        hi = sum(1 for v in lengths if v <= value)
        target = q * len(lengths)
        assert lo - 0.01 * len(lengths) <= target <= hi + 0.01 * len(lengths)
