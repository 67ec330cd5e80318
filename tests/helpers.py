"""Comparison helpers: a Spark result against reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of ``root``, named after the table."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x if not isinstance(x, float) else round(x, 4))) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, columns, limit=10):
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    bad = []
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
            if len(bad) >= limit:
                break
    assert not bad, "rows differ (spark, sql):\n" + "\n".join(
        f"{dict(zip(columns, a))}\n{dict(zip(columns, b))}" for a, b in bad)


def compare_with_sql(spark, job, sql, root, columns=None):
    df = job(spark, root)
    cols = columns or df.columns
    got = spark_rows(df, cols)
    con = duck_connection(root)
    want = duck_rows(con, sql, cols)
    assert_same_rows(got, want, cols)
    return got
