"""Shifts in the demand for skills, on series drawn with known levels."""

from __future__ import annotations

import datetime as dt

import numpy as np

from skillscope.operators.change_points import change_points, demand_change_points
from tests.fixtures import CRAWLED, postings_frame


def test_steady_series_rarely_have_a_change():
    rnd = np.random.default_rng(1)
    totals = rnd.integers(0, 3000, 24)
    shares = rnd.choice([0.001, 0.01, 0.1, 0.6], 600)
    assert sum(bool(change_points(rnd.binomial(totals, p), totals)) for p in shares) <= 0.03 * len(shares)


def test_a_lasting_shift_is_found_once_and_in_its_month():
    rnd = np.random.default_rng(2)
    good = 0
    for i in range(300):
        totals = rnd.integers(1000, 2000, 24)
        month = int(rnd.integers(6, 19))
        low, high = 0.05, 0.1
        share = np.where(np.arange(24) < month, *((low, high) if i % 2 else (high, low)))
        found = change_points(rnd.binomial(totals, share), totals)
        good += len(found) == 1 and abs(found[0] - month) <= 1
    assert good >= 0.9 * 300


def test_levels_of_a_skill_that_doubles(spark):
    rows = []
    for month in range(12):
        for i in range(40 + 20 * (month % 3)):
            stack = ["steady" if i % 2 else "", None] + ["rising"] * 2 * (i % 4 == 0 or (month >= 7 and i % 4 == 2))
            rows.append((len(rows), "A", None, stack, None, None, dt.date(2023, 6, 1) + dt.timedelta(days=31 * month), CRAWLED))
    rows += [(9000, "A", None, ["rising"], None, None, None, CRAWLED), (9001, "A", None, None, None, None, dt.date(2023, 6, 2), CRAWLED)]
    (row,) = demand_change_points(postings_frame(spark, rows)).collect()
    assert (row.skill, row.month) == ("rising", dt.date(2024, 1, 1))
    assert abs(row.level_before - 0.25) < 0.01 and row.level_after == 0.5
    assert demand_change_points(postings_frame(spark, [])).count() == 0
