from pyspark.sql import functions as F

from bars_builder import bar, bars_df, golden_bars
from bourse.operators import yearly
from helpers import rows_of, spark_rows


def test_annual_trend_golden(spark):
    got = spark_rows(yearly.annual_trend(golden_bars(spark)))
    assert got == rows_of([
        ("AAA", "ALPHA, INC.", 2010, 20.0, 8.0, 16.0, 200.33),
        ("BBB", "BETA", 2010, -10.0, 80.0, 91.0, 1500000500.0),
        ("CCC", "GAMMA", 2010, 10.0, 19.0, 23.0, 50.0),
        ("DDD", "DELTA", 2010, 10.0, 39.0, 45.0, 50.0),
        ("EEE", "EPSILON", 2010, None, 0.0, 6.0, 10.0),
        ("FFF", "ZETA", 2010, 0.0, 6.0, 8.0, 5.0),
    ])


def test_repeated_dates_take_smallest_first_and_largest_last_close(spark):
    rows = [
        bar("QQQ", 10, "2011-01-03"),
        bar("QQQ", 8, "2011-01-03"),
        bar("QQQ", 8, "2011-01-03"),
        bar("QQQ", 11, "2011-12-30"),
        bar("QQQ", 12, "2011-12-30"),
        bar("QQQ", 20, "2011-06-01"),
    ]
    df = bars_df(spark, rows)
    (row,) = yearly.ticker_years(df).collect()
    assert (row.first_close, row.last_close, row.pct_change, row.total_volume) == (8.0, 12.0, 50.0, 600)
    (annual,) = yearly.annual_trend(df).collect()
    assert annual.mean_volume == 100.0


def test_one_ticker_two_names_gives_two_rows(spark):
    rows = [bar("NNN", 10, "2012-01-03", name="FIRST"), bar("NNN", 10, "2012-01-03", name="SECOND")]
    got = spark_rows(yearly.annual_trend(bars_df(spark, rows)).select("ticker", "name"))
    assert got == [("NNN", "FIRST"), ("NNN", "SECOND")]


def test_stock_history_explodes_to_annual_trend(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    exploded = yearly.stock_history(bars).select("ticker", "name", F.inline("history"))
    assert spark_rows(exploded) == spark_rows(yearly.annual_trend(bars))
    years = yearly.stock_history(bars).select(F.col("history.year").alias("y")).collect()
    assert all(r.y == sorted(r.y) and len(set(r.y)) == len(r.y) for r in years)


def test_endpoint_join_agrees_with_window_forms(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    joined = yearly.bars_with_year_endpoints(bars)
    windowed = yearly.with_last_close(yearly.with_first_close(bars).drop("year"), frame="full")
    cols = ["ticker", "date", "close", "year", "first_close", "last_close"]
    assert spark_rows(joined.select(*cols)) == spark_rows(windowed.select(*cols))
    assert joined.count() == bars.count()


def test_running_frame_differs_from_full_frame(spark):
    rows = [bar("RUN", 10, "2013-01-02"), bar("RUN", 11, "2013-05-02"), bar("RUN", 12, "2013-09-02")]
    running = yearly.with_last_close(bars_df(spark, rows), frame="running").orderBy("date")
    assert [r.last_close for r in running.collect()] == [10.0, 11.0, 12.0]


def test_coverage_counts_missing_years(spark):
    rows = [bar("GAP", 10, "2001-03-01"), bar("GAP", 10, "2001-03-01"), bar("GAP", 11, "2004-03-01")]
    (row,) = yearly.ticker_year_coverage(bars_df(spark, rows)).collect()
    assert (row.first_year, row.last_year, row.years, row.missing_years, row.bars) == (2001, 2004, 2, 2, 3)


def test_duplicate_bar_days(spark):
    rows = [
        bar("DUP", 10, "2005-05-05"),
        bar("DUP", 10, "2005-05-05"),
        bar("DUP", 11, "2005-05-05", name="OTHER"),
        bar("DUP", 12, "2005-05-06"),
    ]
    got = spark_rows(yearly.duplicate_bar_days(bars_df(spark, rows)))
    assert [g[2:] for g in got] == [(3, 2, 2)]


def test_results_survive_repartitioning(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    shuffled = bars.repartition(7, "date")
    assert spark_rows(yearly.annual_trend(shuffled)) == spark_rows(yearly.annual_trend(bars))
