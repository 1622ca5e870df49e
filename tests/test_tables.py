"""Versioned tables, loading, merging, history and streaming jobs: re-runs
and restarts change nothing, and results equal the batch answer."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from skillscope.operators import current as versions
from skillscope.operators.leaderboard import skill_leaderboard
from skillscope.plans import postings as posting_jobs
from skillscope.schema import POSTINGS_COLUMNS, POSTINGS_SCHEMA
from skillscope.sources.tables import read_postings_json
from skillscope.sources.versioned import VersionedTable
from skillscope.streaming.postings import PostingsStreamState, run_postings_stream
from tests.compare import diff, rows_of_spark
from tests.fixtures import postings_frame
from tests.generated import random_postings, random_rows


def _rows(df):
    return rows_of_spark(df.select(*POSTINGS_COLUMNS))


def test_union_starts_from_the_newest_base(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "log"))
    table.commit(spark.range(2), 1)
    table.commit(spark.range(3), 2, base=True)
    table.commit(spark.range(4), 3)
    assert table.read_union().count() == 7
    assert table.read_union(before=3).count() == 3
    assert table.read_union(before=2).count() == 2


def test_commit_is_once_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.commit(spark.range(3), 1)
    table.commit(spark.range(5), 1)
    assert table.read().count() == 3
    table.commit(spark.range(7))
    assert table.latest_version() == 2 and table.read().count() == 7
    assert table.read_before(2).count() == 3


def test_load_postings_quarantines_and_dedupes(spark, tmp_path):
    raw = random_rows(seed=9, n=120)
    raw.append((None, "X", "t", ["SQL"], "상시", None, None, dt.datetime(2024, 1, 1)))
    raw.append((500, "X", "t", ["SQL"], "상시", None, None, None))
    src = str(tmp_path / "raw")
    spark.createDataFrame(raw, POSTINGS_SCHEMA).write.parquet(src)
    out = posting_jobs.load_postings(spark, src, str(tmp_path / "out"), str(tmp_path / "bad"))
    keys = {(r[0], r[7]) for r in raw if r[0] is not None and r[7] is not None}
    assert out.count() == len(keys)
    assert set(out.columns) >= {"deadline", "deadline_kind"}
    bad = VersionedTable(spark, str(tmp_path / "bad")).read()
    assert sorted(r.reason for r in bad.collect()) == ["crawled_at_null", "posting_id_null"]
    again = posting_jobs.load_postings(spark, src, str(tmp_path / "out"), str(tmp_path / "bad"))
    assert diff(rows_of_spark(again), rows_of_spark(out)) is None


def test_merge_postings_equals_newest_and_is_idempotent(spark, tmp_path):
    postings = random_postings(spark, seed=4, n=200)
    cut = F.lit("2024-04-01 00:00:00").cast("timestamp_ntz")
    target = str(tmp_path / "current")
    VersionedTable(spark, target).commit(versions.current_postings(postings.where(F.col("crawled_at") < cut)), 1)
    batch = postings.where(F.col("crawled_at") >= cut)
    merged = posting_jobs.merge_postings(spark, target, batch, 2)
    want = versions.current_postings(postings)
    assert diff(_rows(merged), _rows(want)) is None
    assert diff(_rows(posting_jobs.merge_postings(spark, target, batch, 3)), _rows(want)) is None
    assert VersionedTable(spark, target).latest_version() == 3


def test_history_merge_equals_full_history(spark, tmp_path):
    postings = random_postings(spark, seed=6, n=150)
    cut = F.lit("2024-04-01 00:00:00").cast("timestamp_ntz")
    target = str(tmp_path / "history")
    posting_jobs.merge_history(spark, target, postings.where(F.col("crawled_at") < cut), 1)
    merged = posting_jobs.merge_history(spark, target, postings.where(F.col("crawled_at") >= cut), 2)
    full = versions.posting_history(postings)
    assert diff(rows_of_spark(merged.select(*full.columns)), rows_of_spark(full)) is None
    assert merged.where("is_current").count() == postings.select("posting_id").distinct().count()


def test_json_export_round_trip(spark, tmp_path):
    postings = random_postings(spark, seed=8, n=80)
    path = str(tmp_path / "json")
    postings.write.option("ignoreNullFields", "false").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)
    with open(os.path.join(path, "part-extra.json"), "w", encoding="utf-8") as f:
        f.write('{"posting_id": 1, "skill_stacks": ["SQL", null, ""], "unknown": 3}\n')
        f.write("this line is not json\n")
    good, bad = read_postings_json(spark, path)
    assert bad.count() == 1
    extra = good.where((F.col("posting_id") == 1) & F.col("crawled_at").isNull()).collect()
    assert extra[0].skill_stacks == ["SQL", None, ""]
    assert diff(_rows(good.where(F.col("crawled_at").isNotNull())), _rows(postings)) is None


def test_stream_restart_gives_batch_answer(spark, tmp_path):
    postings = random_postings(spark, seed=12, n=200)
    src = str(tmp_path / "in")
    parts = postings.withColumn("_p", F.pmod(F.xxhash64("posting_id", "crawled_at"), F.lit(4)))
    for i in range(2):
        parts.where(F.col("_p") == i).drop("_p").write.parquet(f"{src}/d{i}")
    loc, ck = str(tmp_path / "tables"), str(tmp_path / "ck")
    run_postings_stream(spark, src, loc, ck, files_per_batch=1, compact_every=3)
    for i in range(2, 4):
        parts.where(F.col("_p") == i).drop("_p").write.parquet(f"{src}/d{i}")
    state = run_postings_stream(spark, src, loc, ck, files_per_batch=1, compact_every=3)
    bases = [v for v, _, base in state.changes._entries() if base]
    assert bases and all(v % 6 == 1 for v in bases)  # after every third micro-batch
    want = versions.current_postings(postings)
    assert diff(_rows(state.current_table()), _rows(want)) is None
    assert diff(rows_of_spark(state.leaderboard()), rows_of_spark(skill_leaderboard(want))) is None
    days = {r.posted_on: r.posting_count for r in state.daily_postings().collect()}
    want_days = {r.posted_on: r["count"] for r in want.where("posted_on is not null").groupBy("posted_on").count().collect()}
    assert days == want_days


def test_publish_jobs_store_their_results(spark, tmp_path):
    from skillscope.plans.profile import publish_skill_profile

    postings = random_postings(spark, seed=21, n=120)
    current = posting_jobs.publish_current(spark, postings, str(tmp_path / "current"))
    assert diff(_rows(current), _rows(versions.current_postings(postings))) is None
    board = posting_jobs.publish_leaderboard(spark, current, str(tmp_path / "board"))
    assert diff(rows_of_spark(board), rows_of_spark(skill_leaderboard(current))) is None
    profile = publish_skill_profile(spark, current, "2024-06-15 12:00:00", str(tmp_path / "profile"))
    assert profile.count() == board.count()
    assert VersionedTable(spark, str(tmp_path / "profile")).latest_version() == 1


def test_a_micro_batch_sorts_records_once(spark, tmp_path, monkeypatch):
    def posting(number, day, skills):
        return (number, "A", None, skills, None, None, None, dt.datetime(2024, 1, day))

    state, plans = PostingsStreamState(spark, str(tmp_path)), []
    commit = VersionedTable.commit

    def explained(self, df, version=None, base=False):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return commit(self, df, version, base)

    state.apply(postings_frame(spark, [posting(1, 1, ["SQL"]), posting(2, 5, ["Go"])]), 0)
    monkeypatch.setattr(VersionedTable, "commit", explained)
    state.apply(postings_frame(spark, [posting(1, 2, ["Java"]), posting(2, 4, ["C"]), posting(2, 5, ["Go"]), posting(3, 1, None)]), 1)
    changes, mentions, _ = plans
    assert changes.count(" Sort ") == 1 and "Exchange" not in mentions
    assert {(r.posting_id, r.crawled_at.day) for r in state.current_table().collect()} == {(1, 2), (2, 5), (3, 1)}
    assert {(r.skill, r.skill_count) for r in state.leaderboard().collect()} == {("Java", 1), ("Go", 1)}


def test_the_first_micro_batch_looks_up_no_stored_records(spark, tmp_path, monkeypatch):
    plans = []
    commit = VersionedTable.commit

    def explained(self, df, version=None, base=False):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return commit(self, df, version, base)

    monkeypatch.setattr(VersionedTable, "commit", explained)
    state = PostingsStreamState(spark, str(tmp_path))
    rows = [(1, "A", None, ["SQL", "", None, "SQL"], None, None, None, dt.datetime(2024, 1, 1)), (2, "A", None, None, None, None, None, None)]
    state.apply(postings_frame(spark, rows), 0)
    changes, mentions, _ = plans
    assert "Join" not in changes and "filter(skill_stacks" not in mentions
    assert [(r.skill, r.skill_count) for r in state.leaderboard().collect()] == [("SQL", 2)]
