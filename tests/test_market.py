"""Skills in titles, rival companies, forecasts, similar skills and how long
postings stay open, on small tables with answers from brute force or by hand."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from skillscope.operators import forecast, rivals, similar_skills, survival, titles
from skillscope.plans import jobs
from tests.fixtures import postings_frame


def posting(i, company="A", title=None, stack=None, closing=None, posted=None, crawled=dt.datetime(2024, 7, 1)):
    return (i, company, title, stack, closing, None, posted, crawled)


def test_longest_name_in_a_title_wins(spark):
    rows = [
        posting(1, title="Java개발자, SPRING BOOT / C++", stack=[" java "]),
        posting(2, title="JavaScript spring", stack=None),
        posting(3, title="R&D: Spring Boot or Spring", stack=["spring boot", None, ""]),
        posting(4, title=None, stack=["Java", "Spring", "Spring Boot", "C", "C++", "R"]),
        posting(5, title="", stack=[]),
        posting(6, title="java " * 300, stack=[]),
    ]
    got = {(r.posting_id, r.skill) for r in titles.missing_title_skills(postings_frame(spark, rows)).collect()}
    assert got == {(1, "spring boot"), (1, "c++"), (2, "spring"), (3, "r"), (3, "spring"), (6, "java")}
    assert titles.missing_title_skills(postings_frame(spark, rows[4:5])).count() == 0


def test_names_in_titles_equal_trying_all(spark):
    rnd = random.Random(1)
    text = lambda n: "".join(rnd.choice("ab 한.") for _ in range(n))
    names = {text(rnd.randint(1, 7)).strip() for _ in range(80)} - {""}
    lines = {text(rnd.randint(0, 40)) for _ in range(200)}
    got = titles.names_in_titles(spark.createDataFrame([(t,) for t in lines], "title string"), spark.createDataFrame([(n,) for n in names], "name string"))
    got = {r.title: set(r.names) for r in got.collect()}
    for line in lines:
        found = [
            (m.start(), m.start() + len(n), n)
            for n in names
            for m in re.finditer(f"(?={re.escape(n)})", line)
            if not re.search(r"[a-z0-9]$", line[: m.start()]) and not re.match("[a-z0-9]", line[m.start() + len(n) :])
        ]
        outer = {n for a, b, n in found if not any(x <= a and b <= y and y - x > b - a for x, y, _ in found)}
        assert got.get(line, set()) == outer


def test_blocks_of_companies_are_sent_to_tiles(spark):
    rows = [posting(i, f"c{i}", stack=["SQL", f"s{i % 3}"]) for i in range(9)]
    plan = rivals.similar_companies(postings_frame(spark, rows), 2, 3)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan


@pytest.mark.parametrize("block_companies", [1024, 20, 3])
def test_similar_companies_equal_comparing_all(spark, block_companies):
    rnd = random.Random(2)
    skills = [f"s{i}" for i in range(40)]
    rows = []
    for i in range(1200):
        c = rnd.randrange(120)
        rows.append(posting(i, f"c{c}", stack=rnd.sample(skills[c % 8 * 5 : c % 8 * 5 + 5] if rnd.random() < 0.8 else skills, 3) + ["", None]))
    rows += [posting(5000, "all", stack=skills), posting(5001, "none", stack=[""]), posting(5002, None, stack=skills), posting(5003, "", stack=["only here"])]
    counts = defaultdict(Counter)
    for _, company, _, stack, *_ in rows:
        counts[company].update({s for s in stack if s})
    names = sorted(c for c in counts if c is not None and counts[c])
    vectors = np.array([[counts[c][s] for s in [*skills, "only here"]] for c in names], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    got = defaultdict(list)
    for r in rivals.similar_companies(postings_frame(spark, rows), 10, block_companies).collect():
        assert r.similarity == pytest.approx(cosines[names.index(r.company_name), names.index(r.similar_company)])
        got[r.company_name].append(r.similarity)
    for i, name in enumerate(names):
        best = sorted(cosines[i][cosines[i] > 0], reverse=True)[:10]
        assert sorted(got[name], reverse=True) == pytest.approx(best)
    assert rivals.similar_companies(postings_frame(spark, rows[:0])).count() == 0


def test_forecast_of_steady_demand_beats_repeating_the_last_month(spark):
    rnd = np.random.default_rng(3)
    rows, actual = [], Counter()
    for month in range(1, 13):
        for skill in range(30):
            for _ in range(rnd.poisson(8)):
                day = dt.date(2023, month, int(rnd.integers(1, 28)))
                rows.append(posting(len(rows), stack=[f"s{skill}", f"s{skill}"], posted=day, crawled=dt.datetime.combine(day, dt.time())))
                actual[f"s{skill}", day.replace(day=1)] += 1
    rows.append(posting(10**6, stack=["new"], posted=dt.date(2023, 9, 30), crawled=dt.datetime(2023, 9, 30)))
    rows.append(posting(10**6 + 1, stack=["later"], posted=dt.date(2023, 9, 30), crawled=dt.datetime(2023, 10, 1)))
    records = postings_frame(spark, rows)
    errors = forecast.held_out_errors(records, "2023-10-01", 3)
    assert {r.smoothing for r in errors.collect()} == set(forecast.SMOOTHING)
    got = forecast.skill_demand_forecast(records, errors, "2023-10-01").collect()
    assert {(r.skill, r.month.month) for r in got} == {(s, m) for s in ["new", *(f"s{i}" for i in range(30))] for m in (10, 11, 12)}
    squared = lambda guess: sum((guess(r) - actual[r.skill, r.month]) ** 2 for r in got if r.skill != "new")
    assert squared(lambda r: r.forecast) < 0.8 * squared(lambda r: actual[r.skill, dt.date(2023, 9, 1)])
    assert all(r.forecast >= 0 for r in got)


def test_held_out_errors_by_hand(spark):
    days = [(1, 4), (2, 2), (3, 5)]
    rows = [posting(100 * m + i, stack=["s"], posted=dt.date(2024, m, 1), crawled=dt.datetime(2024, m, 2)) for m, n in days for i in range(n)]
    got = {r.smoothing: r.squared_error for r in forecast.held_out_errors(postings_frame(spark, rows), "2024-04-01", 1).collect()}
    # The last month before the held-out one had 2, and the held-out one 5.
    assert got[1.0] == pytest.approx(9)
    # Mean 3; half-way steps to 4 and then to 2 would give 2.75. With 0.1: 3, 3.1, 2.99.
    assert got[0.1] == pytest.approx((5 - 2.99) ** 2)


def test_skills_of_a_family_are_neighbours(spark):
    rnd = random.Random(4)
    families = [[f"f{f}s{i}" for i in range(14)] for f in range(12)]
    rows = [posting(i, stack=rnd.sample(rnd.choice(families), 4)) for i in range(4000)] + [posting(9999, stack=["alone", "alone"])]
    vectors = similar_skills.skill_vectors(postings_frame(spark, rows)).checkpoint()
    got = {r.skill: r for r in similar_skills.similar_skills(vectors, 10).collect()}
    assert got.keys() == {"alone", *(s for family in families for s in family)}
    matrix = {s: np.array(r.vector, float) / np.linalg.norm(r.vector) for s, r in got.items()}
    own = found = 0
    for skill, r in got.items():
        assert len(r.vector) == 64 and len(r.neighbours) == 10 and skill not in r.neighbours
        assert r.similarities == pytest.approx([float(matrix[skill] @ matrix[o]) for o in r.neighbours], abs=1e-3)
        own += sum(o.split("s")[0] == skill.split("s")[0] for o in r.neighbours)
        tenth = sorted((float(matrix[skill] @ v) for s, v in matrix.items() if s != skill), reverse=True)[9]
        found += sum(x >= tenth - 1e-6 for x in r.similarities)
    assert own > 0.9 * 10 * 168 and found >= 0.9 * 10 * 169
    cosines = {r.pairs: r.mean_cosine for r in similar_skills.held_out_cosines(postings_frame(spark, rows)).collect()}
    assert cosines["listed together"] > cosines["random"] + 0.3
    assert similar_skills.similar_skills(vectors.limit(0).checkpoint()).count() == 0


def test_survival_by_hand(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [
        posting(1, stack=["a", "a"], closing="2024.01.03", posted=day(1)),  # closed after 2 days
        posting(2, stack=["a"], closing="2024.1.4.", posted=day(2)),  # closed after 2 days
        posting(3, stack=["a", "b"], closing="상시", posted=day(8)),  # watched for 2 days
        posting(4, stack=["a"], closing="2024.01.10", posted=day(5)),  # closes on the day itself: watched for 5
        posting(5, stack=["a", "b"], closing="2024.01.09", posted=day(3)),  # closed after 6 days
        posting(6, stack=["a"], closing="2024.01.01", posted=day(2)),  # closes before it went up
        posting(7, stack=["a"], closing="soon", posted=day(2)),
        posting(8, stack=["a"], closing="상시", posted=day(11)),  # posted later
        posting(9, stack=None, closing="2024.01.03", posted=day(1)),
    ]
    got = sorted(tuple(r) for r in survival.posting_survival(postings_frame(spark, rows), "2024-01-10").collect())
    assert got == [("a", 2, 5, 2, pytest.approx(0.6)), ("a", 6, 1, 1, 0.0), ("b", 6, 1, 1, 0.0)]


def test_jobs_store_their_checks(spark, sf0001):
    assert jobs.skill_demand_forecast(spark, sf0001).columns == ["skill", "month", "forecast"]
    assert jobs.skill_similarity_search(spark, sf0001).columns == ["skill", "vector", "neighbours", "similarities"]
    assert jobs.missing_title_skills(spark, sf0001).columns == ["posting_id", "skill"]
    assert jobs.similar_companies(spark, sf0001).columns == ["company_name", "similar_company", "similarity"]


def test_title_search_sends_no_table_whole(spark):
    """Places in titles, and postings, are shuffled however small Spark thinks they are."""
    current = postings_frame(spark, [(1, "a", "Java developer", ["SQL"], ""), (2, "a", "Tester", ["Java"], "")])
    plan = titles.missing_title_skills(current)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2
    assert "Broadcast" not in plan
