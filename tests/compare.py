"""Comparing a Spark result with a DuckDB statement of the same result."""

import decimal
import math
import os

import duckdb


def duckdb_over(data_dir):
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{data_dir}/{name}'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql, data_dir):
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in duckdb_over(data_dir).sql(sql).fetchall()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(same_value(x, y) for x, y in zip(g, e)), f"{g} != {e}"
