import random
from collections import defaultdict

from pyspark.sql import functions as F

from bars_builder import bar, bars_df, trend_bars
from bourse.operators import trends


def signatures(df, length=3):
    cols = trends.signature_columns(length)
    return sorted((tuple(r[c] for c in cols), tuple(r.tickers)) for r in df.collect())


def test_three_year_trend_golden(spark):
    got = signatures(trends.three_year_trend(trend_bars(spark)))
    assert got == [
        ((1998, 1, 1999, 1, 2000, 1), ("DDD", "EEE")),
        ((2004, 2, 2006, 0, 2007, 4), ("FFF", "GGG")),
        ((2010, -1, 2011, 3, 2012, 5), ("AAA", "BBB")),
        ((2011, 3, 2012, 5, 2013, 1), ("AAA", "BBB")),
    ]


def test_consecutive_groups_start_in_2000_without_gaps(spark):
    got = signatures(trends.consecutive_trend_groups(trend_bars(spark), since=2000, length=3))
    assert got == [
        ((2010, -1, 2011, 3, 2012, 5), ("AAA", "BBB")),
        ((2011, 3, 2012, 5, 2013, 1), ("AAA", "BBB")),
    ]


def test_four_year_groups(spark):
    got = signatures(trends.consecutive_trend_groups(trend_bars(spark), since=2000, length=4), 4)
    assert got == [((2010, -1, 2011, 3, 2012, 5, 2013, 1), ("AAA", "BBB"))]


def test_names_align_with_tickers(spark):
    for row in trends.three_year_trend(trend_bars(spark)).collect():
        assert [t.lower() for t in row.tickers] == row.names


def test_consecutive_is_subset_of_gapped(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    gapped = {tuple(r[:6]): set(zip(r.tickers, r.names)) for r in trends.three_year_trend(bars).collect()}
    for r in trends.consecutive_trend_groups(bars).collect():
        assert set(zip(r.tickers, r.names)) <= gapped[tuple(r[:6])]


def brute_force_runs(series, min_years=3):
    """Every maximal run by enumerating all spans and sequences."""
    groups = defaultdict(set)
    for company, years in series.items():
        for s in years:
            e = s
            while e + 1 in years:
                e += 1
                if e - s + 1 >= min_years:
                    groups[(s, e, tuple(years[y] for y in range(s, e + 1)))].add(company)
    runs = set()
    for (s, e, seq), members in groups.items():
        if len(members) < 2:
            continue
        extended = [k for k in groups if (k[0] == s - 1 and k[1] == e) or (k[0] == s and k[1] == e + 1)]
        if any(groups[k] >= members for k in extended):
            continue
        runs.add((s, e, seq, tuple(sorted(members))))
    return runs


def spark_runs(df):
    return {
        (r.start_year, r.end_year, tuple(r.trends), tuple(zip(r.tickers, r.names)))
        for r in df.collect()
    }


def test_maximal_runs_match_brute_force_on_made_up_companies(spark):
    rng = random.Random(7)
    rows, series = [], {}
    for i in range(14):
        ticker = f"T{i:02d}"
        years = {}
        for year in range(1998, 2010):
            if rng.random() < 0.15:
                continue
            trend = rng.choice([-1, 0, 1])
            rows.append(bar(ticker, 100, f"{year}-01-05"))
            rows.append(bar(ticker, 100 + trend, f"{year}-12-28"))
            if year >= 2000:
                years[year] = trend
        series[(ticker, ticker.lower())] = years
    got = spark_runs(trends.maximal_trend_runs(bars_df(spark, rows)))
    assert got == brute_force_runs(series)
    assert got


def test_maximal_runs_match_brute_force_on_tables(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    series = defaultdict(dict)
    for r in trends.yearly_trends(bars, since=2000).where(F.col("trend").isNotNull()).collect():
        series[(r.ticker, r.name)][r.year] = r.trend
    assert spark_runs(trends.maximal_trend_runs(bars)) == brute_force_runs(series)


def test_every_window_of_a_run_is_a_group(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    windows = {tuple(r[:6]): set(r.tickers) for r in trends.consecutive_trend_groups(bars).collect()}
    for r in trends.maximal_trend_runs(bars).collect():
        for i in range(r.years - 2):
            key = (r.start_year + i, r.trends[i], r.start_year + i + 1, r.trends[i + 1],
                   r.start_year + i + 2, r.trends[i + 2])
            assert set(r.tickers) <= windows[key]
