"""The single-purpose operators agree with the fused reports built from them."""

from pyspark.sql import functions as F

from bourse.operators import industry, trends, yearly
from bourse.sources.views import sql_over_view
from helpers import spark_rows


def bars_of(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/daily_bars.parquet")


def test_per_year_pieces_make_the_annual_report(spark, data_dir):
    bars = bars_of(spark, data_dir)
    keys = ["ticker", "name"]
    pieces = (
        yearly.with_pct_change(yearly.year_endpoints(bars, keys))
        .join(yearly.year_price_range(bars, keys), [*keys, "year"])
        .join(yearly.year_mean_volume(bars, keys), [*keys, "year"])
        .select("ticker", "name", "year", "pct_change", "min_low", "max_high", "mean_volume")
    )
    assert spark_rows(pieces) == spark_rows(yearly.annual_trend(bars))


def test_total_volume_matches_ticker_years(spark, data_dir):
    bars = bars_of(spark, data_dir)
    keys = ["ticker", "sector", "industry"]
    totals = yearly.year_total_volume(bars, keys)
    expected = yearly.ticker_years(bars).select(*keys, "year", "total_volume")
    assert spark_rows(totals) == spark_rows(expected)


def test_year_attributes_take_the_earliest_bar(spark, data_dir):
    bars = bars_of(spark, data_dir)
    attrs = yearly.year_attributes(bars)
    assert attrs.count() == bars.select("ticker", F.year("date")).distinct().count()
    earliest = bars.groupBy("ticker", F.year("date").cast("int").alias("year")).agg(F.min("date").alias("d"))
    first_names = (
        bars.withColumn("year", F.year("date").cast("int"))
        .join(earliest, ["ticker", "year"])
        .where(F.col("date") == F.col("d"))
        .groupBy("ticker", "year")
        .agg(F.collect_set("name").alias("names"))
    )
    for r in attrs.join(first_names, ["ticker", "year"]).collect():
        assert r.name in r.names


def test_industry_pieces_make_the_industry_report(spark, data_dir):
    years = yearly.ticker_years(bars_of(spark, data_dir))
    k = F.struct(*industry.INDUSTRY_KEY)
    joined = (
        industry.industry_change(years).withColumn("_k", k)
        .join(industry.industry_top_gainer(years).withColumn("_k", k).drop(*industry.INDUSTRY_KEY), "_k")
        .join(industry.industry_most_traded(years).withColumn("_k", k).drop(*industry.INDUSTRY_KEY), "_k")
        .drop("_k")
    )
    assert spark_rows(joined) == spark_rows(industry.industry_annual_trend(bars_of(spark, data_dir)))


def test_joining_tied_leaders_gives_the_all_ties_report(spark, data_dir):
    bars = bars_of(spark, data_dir)
    years = yearly.ticker_years(bars)
    joined = industry.join_industry_leaders(
        industry.industry_change(years),
        industry.industry_leaders_with_ties(years, "pct_change"),
        industry.industry_leaders_with_ties(years, "total_volume"),
    )
    assert spark_rows(joined) == spark_rows(industry.industry_annual_trend(bars, ties="all"))


def test_trend_column_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (3.5,), (-2.5,), (1.49,), (None,)], "pct_change double")
    got = [r.trend for r in trends.with_trend(df).collect()]
    assert got == [2, 2, 4, -2, 1, None]


def test_sql_over_view(spark, data_dir):
    bars = bars_of(spark, data_dir)
    got = sql_over_view(bars, "bars_view", "SELECT count(*) AS n FROM bars_view WHERE close > 0").first().n
    assert got == bars.where("close > 0").count()
