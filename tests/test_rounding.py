"""Rounding agrees with DuckDB's rounding of doubles, halves and negatives included."""

import random

import duckdb
from pyspark.sql import functions as F

from bourse.functions.numeric import pct_change, round2, whole_trend


def values():
    rng = random.Random(11)
    out = [0.005, 1.005, 2.675, -2.675, 1.125, -1.125, 200.125, 1e-9, -1e-9, 0.0, 2.5, 3.5, -2.5, 1.496, 1e15 + 0.5]
    out += [rng.uniform(-1000, 1000) for _ in range(2000)]
    out += [round(rng.uniform(-100, 100), 3) for _ in range(2000)]  # many exact-looking halves
    out += [k / 200 for k in range(-400, 400)]  # n/200 hits .xx5 ties that are not exact in binary
    return out


def test_round2_matches_duckdb(spark):
    xs = values()
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i long, x double")
    got = {r.i: r.v for r in df.select("i", round2(F.col("x")).alias("v")).collect()}
    con = duckdb.connect()
    expected = dict(con.execute("SELECT i, round(x, 2) + 0.0 FROM (SELECT unnest(range(?)) AS i, unnest(?) AS x)", [len(xs), xs]).fetchall())
    assert got == expected


def test_trend_matches_duckdb_round_even(spark):
    xs = [round(v, 2) for v in values()]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i long, x double")
    got = {r.i: r.t for r in df.select("i", whole_trend(F.col("x")).alias("t")).collect()}
    con = duckdb.connect()
    expected = dict(con.execute(
        "SELECT i, CAST(round_even(x, 0) AS BIGINT) FROM (SELECT unnest(range(?)) AS i, unnest(?) AS x)",
        [len(xs), xs],
    ).fetchall())
    assert got == expected


def test_pct_change_is_null_on_zero_first_close(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 12.0), (None, 3.0), (4.0, 4.0)], "a double, b double")
    got = [r.p for r in df.select(pct_change(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [None, 20.0, None, 0.0]
