"""Reports of postings taken down early, on made-up crawl records delivered in
any order."""

from __future__ import annotations

import datetime as dt
import random

from skillscope.schema import POSTINGS_SCHEMA
from skillscope.sources.versioned import VersionedTable
from skillscope.streaming.vanished import VanishedPostings, run_vanished_stream
from tests.fixtures import postings_frame

START = dt.datetime(2024, 1, 1, 12)


def record(posting, day, closing="상시", company="A"):
    return (posting, company, None, None, closing, None, None, START + dt.timedelta(days=day))


def vanished_by_hand(rows):
    last = {}
    for r in sorted(rows, key=lambda r: r[7]):
        last[r[0]] = r
    now = max(r[7] for r in rows)
    out = set()
    for r in last.values():
        missing = r[7] + dt.timedelta(days=30)
        closing = None if r[4] in ("상시", "", None) else dt.date(*map(int, r[4].split(".")))
        if missing <= now and (r[4] == "상시" or (closing and closing >= missing.date())):
            out.add((r[0], r[1], r[4], missing))
    return out


def test_reports_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    rnd = random.Random(4)
    closings = ["상시", "상시", "2024.02.15", "2024.04.01", "", None]
    rows = list({(i, d): record(i, d, rnd.choice(closings), rnd.choice("AB")) for i in range(60) for d in rnd.sample(range(90), 2)}.values())
    for run in range(2):
        rnd.shuffle(rows)
        source, table, checkpoint = (str(tmp_path / f"{n}{run}") for n in ("files", "table", "checkpoint"))
        for part in (rows[:50], rows[40:90], rows[90:]):
            spark.createDataFrame(part, POSTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            state = run_vanished_stream(spark, source, table, checkpoint)
        assert {tuple(r) for r in state.current_reports().collect()} == vanished_by_hand(rows)


def test_a_late_record_withdraws_a_report_and_nothing_is_reported_twice(spark, tmp_path):
    state = VanishedPostings(spark, str(tmp_path), compact_every=4)
    deliveries = [[record(1, 0), record(2, 0)], [record(3, 30)], [record(3, 31)], [record(1, 5)], [record(1, 5)], [record(3, 35)]]
    standing = []
    for i, rows in enumerate(deliveries):
        state.apply(postings_frame(spark, rows), i)
        state.apply(postings_frame(spark, rows), i)
        standing.append(sorted(r.posting_id for r in state.current_reports().collect()))
    assert standing == [[], [1, 2], [1, 2], [2], [2], [1, 2]]
    assert [state.reports.read_version(v).count() for v in (1, 2, 3, 5, 6)] == [0, 2, 0, 0, 1]


def test_records_are_sorted_once_and_never_before_they_are_dealt(spark, tmp_path, monkeypatch):
    state, plans = VanishedPostings(spark, str(tmp_path)), []
    commit = VersionedTable.commit

    def explained(self, df, version=None, base=False):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return commit(self, df, version, base)

    monkeypatch.setattr(VersionedTable, "commit", explained)
    state.apply(postings_frame(spark, [record(1, 0), record(2, 40)]), 0)
    seen, reports = plans
    assert "Exchange" not in seen and "Sort" not in seen
    assert "SortAggregate" not in reports
