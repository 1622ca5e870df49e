"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = (
    "postings",
    "accounts",
    "registrations",
    "account_updates",
    "login_probes",
    "profile_views",
    "skill_categories",
)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view."""
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df, digits: int = 9) -> list[tuple]:
    cols = df.columns
    return [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def rows_of_duckdb(con, sql: str, columns: list[str], digits: int = 9) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    if missing:
        raise AssertionError(f"oracle lacks columns {missing}")
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall()]


def _key(row: tuple):
    return tuple((x is None, repr(x)) for x in row)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str | None:
    """None when the multisets agree, else a short description."""
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only oracle: {only_b}"
