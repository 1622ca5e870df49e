"""Visits to profiles and profiles as they were viewed, against plain-Python
versions that go through all rows. All views and edits are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from skillscope.operators.visits import profile_view_sessions, profiles_as_viewed
from skillscope.schema import ACCOUNTS_SCHEMA, PROFILE_VIEWS_SCHEMA
from skillscope.streaming.visits import run_visit_stream

START = dt.datetime(2024, 3, 1, 23, 0)
PAUSE = dt.timedelta(minutes=30)


def random_views(seed, n=400):
    rnd = random.Random(seed)
    minutes = lambda: dt.timedelta(minutes=rnd.randrange(0, 3000, 10), microseconds=rnd.choice([0, 0, 1]))
    rows = [(i, rnd.choice([None, 1, 1, 1, 2, 3, 99]), rnd.choice([1, 1, 1, 2, 3, 77]), START + minutes()) for i in range(n)]
    return rows + rnd.sample(rows, 40)


def visits_by_hand(rows):
    visits = []
    for _, viewer, profile, at in sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[1], r[3])):
        if not visits or visits[-1][0] != viewer or at - visits[-1][2] > PAUSE:
            visits.append([viewer, at, at, 0, set()])
        visits[-1][2] = at
        visits[-1][3] += 1
        visits[-1][4].add(profile)
    return sorted((v, a, b, n, len(p)) for v, a, b, n, p in visits)


def test_visits_split_at_pauses(spark):
    rows = random_views(1)
    got = profile_view_sessions(spark.createDataFrame(rows, PROFILE_VIEWS_SCHEMA))
    assert sorted(map(tuple, got.collect())) == visits_by_hand(rows)
    assert profile_view_sessions(spark.createDataFrame([], PROFILE_VIEWS_SCHEMA)).count() == 0


def test_stream_of_views_gives_the_same_visits(spark, tmp_path):
    rows = random_views(2)
    source, table, checkpoint = (str(tmp_path / n) for n in ("views", "visits", "checkpoint"))

    def deliver(part):
        spark.createDataFrame(part, PROFILE_VIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    deliver(rows[:150])
    deliver(rows[100:250])
    run_visit_stream(spark, source, table, checkpoint, files_per_batch=1)
    deliver(rows[250:])
    again = run_visit_stream(spark, source, table, checkpoint, files_per_batch=1)
    assert sorted(map(tuple, again.read().collect())) == visits_by_hand(rows)
    versions = again.log()
    assert run_visit_stream(spark, source, table, checkpoint).log() == versions


@pytest.mark.parametrize("period", ["hour", "day", "year"])
def test_profiles_as_viewed_equal_replaying_all_edits(spark, period):
    rnd = random.Random(3)
    views = sorted(set(random_views(3)))
    people = [(i, f"{i}@a.test", f"name{i}", START, None, False, True, False, False, None, i == 1) for i in (1, 2, 3)]
    edits = [
        (i, rnd.choice([1, 1, 2]), rnd.choice(views)[3], rnd.choice([None, f"e{i}@a.test"]), rnd.choice([None, f"n{i}"]), rnd.choice([None, True, False]))
        for i in range(30)
    ]
    edits.append((50, 1, dt.datetime(2024, 3, 2), None, "midnight", None))
    want = {}
    for view_id, viewer, account, at in views:
        if account > 3:
            continue
        email, name, hidden = next((p[1], p[2], p[10]) for p in people if p[0] == account)
        for _, _, _, new_email, new_name, hide in sorted((e for e in edits if e[1] == account and e[2] <= at), key=lambda e: (e[2], e[0])):
            email, name = new_email or email, new_name or name
            hidden = hidden if hide is None else hide
        want[view_id] = (account, at, name, email, viewer == account or not hidden)
    edit_columns = "request_id long, id long, requested_at timestamp_ntz, new_email string, new_username string, hide_email boolean"
    got = profiles_as_viewed(
        spark.createDataFrame(views, PROFILE_VIEWS_SCHEMA), spark.createDataFrame(people, ACCOUNTS_SCHEMA), spark.createDataFrame(edits, edit_columns), period
    ).collect()
    assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want


def test_stream_keeps_no_views_in_memory(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("views", "visits", "checkpoint"))
    rows = random_views(4)
    for part in (rows[:100], rows[50:200], rows[200:]):
        spark.createDataFrame(part, PROFILE_VIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    visits = run_visit_stream(spark, source, table, checkpoint, files_per_batch=1, compact_every=2)
    assert sorted(map(tuple, visits.read().collect())) == visits_by_hand(rows)
    assert not (tmp_path / "checkpoint" / "state").exists()
