"""A ticker holding a third of all bars: results stay exact on every join path."""

import datetime
import random

import pandas as pd

from bars_builder import bar, bars_df
from bourse.operators import yearly
from helpers import rows_of, spark_rows


def skewed_rows():
    # Made-up prices: HOT repeats each of its days many times with
    # conflicting closes; 30 other tickers trade once a week.
    rng = random.Random(3)
    rows = []
    start = datetime.date(2015, 1, 1)
    for day in range(0, 730, 3):
        d = start + datetime.timedelta(days=day)
        for _ in range(12):
            rows.append(bar("HOT", rng.choice([10, 11, 12, 13]), d, volume=rng.randint(1, 100)))
    for i in range(30):
        for day in range(0, 730, 7):
            d = start + datetime.timedelta(days=day)
            rows.append(bar(f"C{i:02d}", 20 + rng.random(), d, volume=rng.randint(1, 100)))
    return rows


def expected_endpoints(rows):
    df = pd.DataFrame(rows, columns=["ticker", "open", "close", "adj_close", "low", "high", "volume", "date",
                                     "exchange", "name", "sector", "industry"])
    df["year"] = [d.year for d in df["date"]]
    ends = {}
    for (ticker, year), g in df.groupby(["ticker", "year"]):
        first = g[g["date"] == g["date"].min()]["close"].min()
        last = g[g["date"] == g["date"].max()]["close"].max()
        ends[(ticker, year)] = (first, last)
    return [(r.ticker, r.date, r.close, r.year, *ends[(r.ticker, r.year)]) for r in df.itertuples()]


def test_endpoints_exact_with_broadcast_and_with_skew_split_join(spark):
    rows = skewed_rows()
    hot = sum(1 for r in rows if r[0] == "HOT")
    assert hot * 3 > len(rows)
    bars = bars_df(spark, rows).repartition(6)
    expected = rows_of(expected_endpoints(rows))
    cols = ["ticker", "date", "close", "year", "first_close", "last_close"]
    assert spark_rows(yearly.bars_with_year_endpoints(bars).select(*cols)) == expected

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = yearly.bars_with_year_endpoints(bars).select(*cols)
        assert spark_rows(joined) == expected
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_hot_ticker_annual_figures_are_exact(spark):
    rows = skewed_rows()
    got = {(r.ticker, r.year): r for r in yearly.annual_trend(bars_df(spark, rows).repartition(5)).collect()}
    df = pd.DataFrame([(r[0], r[2], r[6], r[7]) for r in rows], columns=["ticker", "close", "volume", "date"])
    hot = df[df.ticker == "HOT"]
    for year in (2015, 2016):
        g = hot[[d.year == year for d in hot["date"]]]
        first = g[g["date"] == g["date"].min()]["close"].min()
        last = g[g["date"] == g["date"].max()]["close"].max()
        row = got[("HOT", year)]
        assert row.pct_change == round((last - first) / first * 100, 2)
        assert row.mean_volume == round(g["volume"].mean(), 2)
