"""Every job with reference SQL agrees with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from skillscope.plans import jobs
from skillscope.plans.reference_sql import oracle_queries
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark

LIBRARY_JOBS = sorted(name for name in oracle_queries() if hasattr(jobs, name))


# The smallest scale, and the copy of the tables with extra nulls, repeated
# rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_over(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_reference_sql(spark, data_root, connections, folder, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, folder))
    got = rows_of_spark(df)
    want = rows_of_duckdb(connections[folder], oracle_queries()[name], df.columns)
    assert diff(got, want) is None, diff(got, want)
