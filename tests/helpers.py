"""Comparison helpers: Spark results against DuckDB or hand-made expectations."""

import datetime
import math
import os

import duckdb

TABLES = ["daily_bars", "price_rows", "listings", "bar_lines"]


def normalize(value, places=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, places) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, datetime.datetime):
        return value
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=sort_key)


def duck_rows(sql, data_dir, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((normalize(tuple(r)) for r in rows), key=sort_key)


def assert_same_rows(actual, expected, limit=5):
    if actual == expected:
        return
    a, e = list(actual), list(expected)
    missing = [r for r in e if r not in a][:limit]
    extra = [r for r in a if r not in e][:limit]
    raise AssertionError(
        f"{len(a)} rows vs {len(e)} expected\nmissing: {missing}\nunexpected: {extra}"
    )


def rows_of(expected):
    """Expected rows in the same normal form and order as ``spark_rows``."""
    return sorted((normalize(tuple(r)) for r in expected), key=sort_key)
