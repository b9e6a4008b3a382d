from pyspark.sql import functions as F

from bourse.operators import estimates, yearly
from bourse.plans import reports


def test_ticker_estimates_within_tolerance(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    exact = {
        (r.exchange, r.year): (r.bars, r.tickers)
        for r in bars.groupBy("exchange", F.year("date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("bars"), F.countDistinct("ticker").alias("tickers"))
        .collect()
    }
    got = {(r.exchange, r.year): (r.bars, r.tickers) for r in estimates.approx_tickers_per_year(bars).collect()}
    assert got.keys() == exact.keys()
    for key, (bars_count, tickers) in exact.items():
        assert got[key][0] == bars_count
        if tickers < 100:
            assert got[key][1] == tickers
        else:
            assert abs(got[key][1] - tickers) <= 0.05 * tickers


def test_change_quartiles_within_one_percent_of_rank(spark, data_dir):
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    sectors = bars.select("ticker", "name", F.year("date").cast("int").alias("year"), "sector").distinct()
    changes = (
        yearly.annual_trend(bars)
        .where(F.col("pct_change").isNotNull())
        .join(sectors, ["ticker", "name", "year"])
    )
    groups = {}
    for r in changes.collect():
        groups.setdefault((r.sector, r.year), []).append(r.pct_change)
    got = estimates.approx_change_quantiles_by_sector(bars).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.sector, r.year)])
        n = len(values)
        assert r.stocks == n
        for q, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            target = q * n
            assert ranks and min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * n)


def test_estimate_jobs_run_on_the_tables(spark, data_dir):
    assert reports.approx_tickers_per_year(spark, data_dir).count() > 0
    assert reports.approx_change_quantiles_by_sector(spark, data_dir).count() > 0


def test_ticker_estimates_on_large_and_small_groups(spark):
    # Made-up bars: exchange X has 99 tickers, Y 150, Z 20000, one bar each per day for two days.
    sizes = {"X": 99, "Y": 150, "Z": 20000}
    frames = []
    for exchange, n in sizes.items():
        frames.append(
            spark.range(n * 2).select(
                F.concat(F.lit(exchange), (F.col("id") % n).cast("string")).alias("ticker"),
                F.lit(exchange).alias("exchange"),
                F.when(F.col("id") < n, F.lit("2011-03-01")).otherwise(F.lit("2011-03-02")).cast("date").alias("date"),
            )
        )
    bars = frames[0].unionByName(frames[1]).unionByName(frames[2])
    got = {r.exchange: (r.bars, r.tickers) for r in estimates.approx_tickers_per_year(bars).collect()}
    assert got["X"] == (198, 99)
    for exchange, n in sizes.items():
        assert got[exchange][0] == 2 * n
        assert abs(got[exchange][1] - n) <= 0.05 * n
