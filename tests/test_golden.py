"""Worked results on the eleven-row golden fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from skillscope.operators import affinity, deadlines, leaderboard, search
from skillscope.operators.current import current_postings
from tests.fixtures import GOLDEN_AS_OF, golden


@pytest.fixture(scope="module")
def cur(spark):
    return current_postings(golden(spark)).cache()


def test_leaderboard_counts_mentions_and_companies(cur):
    rows = leaderboard.skill_leaderboard(cur).orderBy("rank").collect()
    got = [(r.rank, r.skill, r.skill_count, r.company_count) for r in rows]
    assert got == [
        (1, "SQL", 9, 4),
        (2, "Python", 3, 2),
        (3, "AWS", 2, 1),
        (4, "CI/CD", 2, 2),
        (5, "Java", 2, 1),
        (6, "/bin/sh", 1, 1),
        (7, "MySQL", 1, 1),
    ]


def test_top_skills_display_names_and_medals(cur):
    rows = {r.skill: r for r in leaderboard.top_skills(cur, 100).collect()}
    assert rows["CI/CD"].display_name == "CIandCD"
    assert rows["/bin/sh"].display_name == "/bin/sh"
    assert [rows[s].medal for s in ("SQL", "Python", "AWS", "Java")] == ["gold", "silver", "bronze", None]
    assert len(rows) == 7
    assert [r.skill for r in leaderboard.top_skills(cur, 2).orderBy("rank").collect()] == ["SQL", "Python"]


def test_search_ranks_among_matches_and_ignores_case(cur):
    for term in ("sql", "SQL", "Sql"):
        got = [(r.rank, r.skill) for r in leaderboard.search_skills(cur, term).orderBy("rank").collect()]
        assert got == [(1, "SQL"), (2, "MySQL")]
    assert leaderboard.search_skills(cur, "").count() == 7
    assert leaderboard.search_skills(cur, "%").count() == 0


def test_summary_keeps_global_rank(cur):
    got = {r.skill: (r.rank, r.medal) for r in leaderboard.skill_summary(cur, ["MySQL", "SQL", "SQL", "Nope"]).collect()}
    assert got == {"MySQL": (7, None), "SQL": (1, "gold")}


def test_related_skills_share_of_cohort(cur):
    rows = affinity.related_skills(cur, ["SQL"], k=5).orderBy("rank").collect()
    assert [(r.related_skill, r.mention_count, r.pct) for r in rows] == [
        ("Python", 3, 37.5),
        ("AWS", 2, 25.0),
        ("CI/CD", 2, 25.0),
        ("Java", 2, 25.0),
    ]


def test_deadline_histogram_window_edges(cur):
    rows = deadlines.deadline_histogram(cur, GOLDEN_AS_OF, ["SQL"]).orderBy("deadline").collect()
    assert [(r.deadline, r.posting_count) for r in rows] == [
        (dt.date(2022, 10, 3), 1),
        (dt.date(2022, 12, 10), 2),
        (dt.date(2022, 12, 31), 1),
    ]


def test_midnight_as_of_includes_first_day(spark, cur):
    rows = deadlines.deadline_histogram(cur, "2022-12-01 00:00:00", ["SQL"]).collect()
    assert dt.date(2022, 10, 2) in {r.deadline for r in rows}


def test_always_open_counts(cur):
    got = {r.skill: r.always_open_count for r in deadlines.always_open_counts(cur).collect()}
    assert got["SQL"] == 1 and got["MySQL"] == 1 and got["Java"] == 0


def test_popular_stacks_order(cur):
    rows = affinity.popular_stacks(cur, ["SQL"]).orderBy("rank").collect()
    stacks = [(tuple(r.skill_stacks), r.posting_count) for r in rows]
    assert stacks[0] == (("Java", "SQL", "AWS"), 2)
    assert [s for s, _ in stacks[1:]] == [
        ("Python", "SQL"),
        ("SQL",),
        ("SQL", "CI/CD"),
        ("SQL", "Python"),
        ("SQL", "Python", "CI/CD"),
        ("SQL", "SQL", ""),
    ]


def test_companions_in_reading_order(cur):
    rows = affinity.companion_skills(cur, ["SQL"], n=12).orderBy("position").collect()
    assert [r.companion for r in rows] == ["Java", "AWS", "Python", "CI/CD"]
    assert [r.display_name for r in rows][-1] == "CIandCD"


def test_suggested_skillsets(cur):
    rows = affinity.suggested_skillsets(cur, ["SQL"]).orderBy("set_no").collect()
    assert [(r.set_no, r.members) for r in rows] == [(1, ["SQL", "Java", "AWS", "Python"]), (2, ["SQL", "CI/CD"])]


def test_recently_closed(cur):
    rows = deadlines.recently_closed(cur, GOLDEN_AS_OF, 90).collect()
    got = {(r.deadline_kind, r.deadline): r.posting_count for r in rows}
    assert got == {
        ("always_open", None): 2,
        ("dated", dt.date(2022, 11, 15)): 1,
        ("dated", dt.date(2022, 10, 3)): 1,
        ("dated", dt.date(2022, 10, 2)): 1,
    }


def test_title_search(cur):
    assert sorted(r.posting_id for r in search.search_titles(cur, "java").collect()) == [1, 2, 7]
    assert search.count_titles(cur, "JAVA").first().posting_count == 3
    assert search.count_titles(cur, "no such title").first().posting_count == 0


def test_unknown_skill_gives_no_rows(cur):
    assert affinity.related_skills(cur, ["Nope"]).count() == 0
    assert affinity.companion_skills(cur, ["Nope"]).count() == 0
    assert deadlines.deadline_histogram(cur, GOLDEN_AS_OF, ["Nope"]).count() == 0


def test_empty_table(spark):
    empty = current_postings(golden(spark).limit(0))
    assert leaderboard.skill_leaderboard(empty).count() == 0
    assert deadlines.deadline_kind_counts(empty).count() == 4
    assert search.count_titles(empty, "x").first().posting_count == 0
