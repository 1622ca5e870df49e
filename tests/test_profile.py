"""The skill detail table equals its DuckDB statement, arrays included."""

from __future__ import annotations

import os

import pytest

from skillscope.plans import jobs
from skillscope.plans.reference_sql import SKILL_PROFILE_SQL
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_skill_profile_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    df = jobs.skill_profile(spark, tables)
    want = rows_of_duckdb(duckdb_over(tables), SKILL_PROFILE_SQL, df.columns)
    got = rows_of_spark(df)
    assert diff(got, want) is None, diff(got, want)
    assert all(r.related is not None and r.companions is not None for r in df.collect())
