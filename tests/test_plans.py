"""Physical-plan checks: scans read only needed columns, hot paths stay in
the JVM, and no query plans a Cartesian product."""

from __future__ import annotations

import pytest

from skillscope.operators import crawl, current, leaderboard
from skillscope.plans import jobs
from tests.generated import random_postings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LIBRARY_QUERIES = [
    "top_skills", "search_skills", "skill_summary", "related_skills", "skill_pair_counts",
    "popular_stacks", "companion_skills", "suggested_skillsets", "deadline_histogram", "always_open_counts",
    "recently_closed", "deadline_counts", "deadline_kind_counts", "demand_change", "leaderboard_change",
    "skill_monthly_trend", "open_postings_daily", "stack_length_quantiles", "search_titles", "search_postings",
    "category_demand", "company_skill_demand", "skill_location_counts", "approx_company_counts",
    "approx_top_skills", "screen_registrations", "screen_updates", "match_accounts", "visible_profiles",
    "near_duplicate_postings", "skill_profile",
]


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "Scan" in text
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_leaderboard_prunes_columns_and_scans_once(spark, sf0001):
    df = leaderboard.skill_leaderboard(jobs.current(spark, sf0001))
    text = plan_text(df)
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<posting_id:bigint,company_name:string,skill_stacks:array<string>,crawled_at:timestamp_ntz>" in text


def test_leaderboard_has_no_python_or_cartesian(spark, sf0001):
    text = plan_text(leaderboard.skill_leaderboard(jobs.current(spark, sf0001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_top_skills_is_a_distributed_top_k(spark, sf0001):
    text = plan_text(jobs.top_skills(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_current_postings_limits_before_the_shuffle(spark, sf0001):
    text = plan_text(jobs.current(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_search_filters_before_aggregating(spark, sf0001):
    df = jobs.search_skills(spark, sf0001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.index("Aggregate") < optimized.index("Contains")


@pytest.mark.parametrize("name", ["demand_change", "open_postings_daily", "recently_closed"])
def test_closing_dates_are_parsed_below_the_explode(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parsing = [n for n, line in enumerate(lines) if "000$1-$2-$3" in line]
    exploding = [n for n, line in enumerate(lines) if "Generate explode(" in line and "skill" in line]
    assert parsing and all(n < p for n in exploding for p in parsing)


def test_category_demand_multiplies_no_rows(spark, sf0001):
    assert "Expand" not in plan_text(jobs.category_demand(spark, sf0001))


def test_history_deals_records_once(spark):
    records = random_postings(spark, seed=6, n=50)
    history = current.posting_history(records)
    assert plan_text(history).count("Exchange") == 1
    assert plan_text(current.merge_history(history.localCheckpoint(), records)).count("Exchange") == 1


def test_large_tables_get_more_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "TASK_RECORDS", 10)
    random_postings(spark, seed=6, n=200).write.parquet(str(tmp_path / "postings.parquet"))
    records = jobs.postings(spark, str(tmp_path))
    tasks = -(-records.count() // 10)
    assert tasks > 8
    for df in (jobs.current(spark, str(tmp_path)), crawl.crawl_quality(records)):
        assert f", {tasks})" in plan_text(df)
    assert len(jobs.load_postings(spark, str(tmp_path)).inputFiles()) > 8
