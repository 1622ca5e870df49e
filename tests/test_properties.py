"""Laws that hold for any input: results do not depend on partitioning or
row order, one-skill results equal the all-skills result filtered to that
skill, ranks are exactly 1..n and counts stay within their bounds."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skillscope.operators import affinity, deadlines, leaderboard, mentions
from skillscope.operators.current import current_postings
from tests.compare import rows_of_spark
from tests.fixtures import postings_frame

NAMES = st.sampled_from(["SQL", "sql", "Go", "R", "CI/CD", "/sh", "", None, "스프링"])
TEXTS = st.sampled_from(["2022.12.10", "2022.11.5", "상시", "", None, "2022.02.30", "2022.10.02."])
ROW = st.tuples(
    st.integers(1, 30),
    st.sampled_from(["A", "B", None, ""]),
    st.none(),
    st.one_of(st.none(), st.lists(NAMES, max_size=6)),
    TEXTS,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, parts):
    stamped = [r + (None, None, dt.datetime(2022, 1, 1) + dt.timedelta(seconds=i)) for i, r in enumerate(rows)]
    return current_postings(postings_frame(spark, stamped).repartition(parts))


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_leaderboard_laws(spark, rows):
    one = _frame(spark, rows, 1)
    many = _frame(spark, rows, 5)
    a = sorted(rows_of_spark(leaderboard.skill_leaderboard(one)))
    b = sorted(rows_of_spark(leaderboard.skill_leaderboard(many)))
    assert a == b
    assert [r[0] for r in a] == list(range(1, len(a) + 1))
    latest = {}
    for i, r in enumerate(rows):
        latest[r[0]] = r
    want = Counter(x for r in latest.values() for x in (r[3] or []) if x)
    assert {r[1]: r[2] for r in a} == dict(want)
    assert all(r[3] <= r[2] for r in a)
    cohorts = {r.skill: r.posting_count for r in mentions.cohort_sizes(many).collect()}
    assert all(cohorts[s] <= n for s, n in want.items())
    kinds = {r.deadline_kind: r.posting_count for r in deadlines.deadline_kind_counts(many).collect()}
    assert sum(kinds.values()) == len(latest)


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_one_skill_equals_all_skills_filtered(spark, rows):
    cur = _frame(spark, rows, 3)
    as_of = "2022-12-01 12:00:00"
    for skill in ("SQL", "Go"):
        for op in (
            lambda s: affinity.related_skills(cur, s, k=3),
            lambda s: affinity.companion_skills(cur, s, n=4),
            lambda s: affinity.popular_stacks(cur, s, k=2),
            lambda s: affinity.suggested_skillsets(cur, s),
            lambda s: deadlines.deadline_histogram(cur, as_of, s),
            lambda s: deadlines.always_open_counts(cur, s),
        ):
            whole = op(None).where(F.col("skill") == skill)
            single = op([skill])
            assert sorted(rows_of_spark(whole)) == sorted(rows_of_spark(single))
