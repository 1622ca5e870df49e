"""Closing-date parsing and windows (ANSI mode stays on)."""

from __future__ import annotations

import datetime as dt

from skillscope.functions.deadlines import deadline_date, deadline_kind, midnight_within
from skillscope.operators.deadlines import closing_date_report
from tests.fixtures import golden

CASES = [
    ("2022.1.5", dt.date(2022, 1, 5), "dated"),
    ("2022.11.05.", dt.date(2022, 11, 5), "dated"),
    ("2022. 11. 5", dt.date(2022, 11, 5), "dated"),
    ("2024.03.05.extra", dt.date(2024, 3, 5), "dated"),
    ("상시", None, "always_open"),
    ("", None, "missing"),
    (None, None, "missing"),
    ("2022.02.30", None, "invalid"),
    ("2022-11-05", None, "invalid"),
    ("2022.11", None, "invalid"),
    ("ASAP", None, "invalid"),
    ("2024..5", None, "invalid"),
    ("+2024.3.5", None, "invalid"),
    ("99999999999.1.1", None, "invalid"),
    (" 상시", None, "invalid"),
]


def test_parse_cases(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select("t", deadline_date("t").alias("d"), deadline_kind("t").alias("k")).collect()
    assert [(r.t, r.d, r.k) for r in got] == CASES


def test_window_is_inclusive_of_midnight_bounds(spark):
    days = [dt.date(2022, 10, 2), dt.date(2022, 10, 3), dt.date(2022, 12, 31), dt.date(2023, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    noon = df.where(midnight_within("d", "2022-12-01 12:00:00", 60, 30)).collect()
    midnight = df.where(midnight_within("d", "2022-12-01 00:00:00", 60, 30)).collect()
    assert [r.d for r in noon] == [dt.date(2022, 10, 3), dt.date(2022, 12, 31)]
    assert [r.d for r in midnight] == [dt.date(2022, 10, 2), dt.date(2022, 10, 3), dt.date(2022, 12, 31)]


def test_closing_date_report_reads_always_open_first_then_newest(spark):
    rows = [tuple(r) for r in closing_date_report(golden(spark)).collect()]
    assert [r[0] for r in rows[:1]] == ["always_open"] and rows[0][2] == 2
    dated = [r[1] for r in rows[1:] if r[1] is not None]
    assert len(dated) == 6 and dated == sorted(dated, reverse=True)
    assert [r[1] for r in rows[7:]] == [None] * len(rows[7:])
