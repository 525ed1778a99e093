"""Compare a Spark result with the same query written in DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("job_docs", "skill_docs", "resume_uploads", "live_postings", "work_histories", "certifications",
          "role_profiles", "stage_runs")


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, columns):
    rel = con.sql(sql)
    cols = list(columns)
    got = rel.columns
    idx = [got.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, sql: str, data_dir: str):
    con = duckdb_connection(data_dir)
    expected = rows_of_sql(con, sql, df.columns)
    actual = rows_of_spark(df)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"first difference:\n spark  {a}\n duckdb {e}"
