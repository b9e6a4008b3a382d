"""Streaming jobs: files arrive in several batches, late rows last, with a restart."""

import os

from pyspark.sql import functions as F

from bourse import schemas, streaming
from bourse.operators import cleaning, industry, trends, yearly
from bourse.sources.tables import null_na_tokens
from helpers import spark_rows


def write_file(df, path):
    df.toPandas().to_parquet(path, index=False)


def split_bars(spark, data_dir):
    """Three batches in date order, then late rows of old years."""
    bars = spark.read.parquet(f"{data_dir}/daily_bars.parquet")
    late = F.abs(F.hash("ticker", "date", "close")) % 10 == 0
    old = F.col("date") < F.lit("2005-01-01").cast("date")
    on_time = bars.where(~(late & old))
    return bars, [
        on_time.where(F.col("date") < F.lit("1995-01-01").cast("date")),
        on_time.where(F.col("date").between(F.lit("1995-01-01").cast("date"), F.lit("2009-12-31").cast("date"))),
        on_time.where(F.col("date") >= F.lit("2010-01-01").cast("date")),
        bars.where(late & old),
    ]


def run_in_two_sittings(spark, scratch_dir, parts, start):
    """Deliver half the files, run until idle, stop; deliver the rest, restart."""
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    paths = streaming.StreamPaths(f"{scratch_dir}/job")
    half = len(parts) // 2
    for i, part in enumerate(parts[:half]):
        write_file(part, f"{source}/part{i}.parquet")
    stream = streaming.read_file_stream(spark, source, schemas.BARS, max_files_per_trigger=1)
    start(stream, paths).awaitTermination()
    for i, part in enumerate(parts[half:], start=half):
        write_file(part, f"{source}/part{i}.parquet")
    stream = streaming.read_file_stream(spark, source, schemas.BARS, max_files_per_trigger=1)
    start(stream, paths).awaitTermination()
    return paths


def test_streaming_annual_trend_equals_batch(spark, small_dir, scratch_dir):
    bars, parts = split_bars(spark, small_dir)
    paths = run_in_two_sittings(
        spark, scratch_dir, parts, lambda s, p: streaming.start_annual_trend(s, p, available_now=True)
    )
    got = streaming.read_report(spark, paths, schemas.ANNUAL_TREND)
    assert spark_rows(got) == spark_rows(yearly.annual_trend(bars))


def test_streaming_industry_trend_equals_batch(spark, small_dir, scratch_dir):
    bars, parts = split_bars(spark, small_dir)
    paths = run_in_two_sittings(
        spark, scratch_dir, parts, lambda s, p: streaming.start_industry_trend(s, p, available_now=True)
    )
    got = streaming.read_report(spark, paths, schemas.INDUSTRY_TREND)
    assert spark_rows(got) == spark_rows(industry.industry_annual_trend(bars))


def test_streaming_trend_groups_equal_batch(spark, small_dir, scratch_dir):
    bars, parts = split_bars(spark, small_dir)
    paths = run_in_two_sittings(
        spark, scratch_dir, parts, lambda s, p: streaming.start_trend_groups(s, p, available_now=True)
    )
    got = streaming.read_report(spark, paths, schemas.TREND_GROUPS)
    assert spark_rows(got) == spark_rows(trends.consecutive_trend_groups(bars))


def test_late_row_moves_a_group(spark, scratch_dir):
    from bars_builder import bar, bars_df

    rows = []
    for ticker in ["AAA", "BBB"]:
        for year in (2001, 2002, 2003):
            rows += [bar(ticker, 100, f"{year}-01-05"), bar(ticker, 101, f"{year}-12-28")]
    # A late bar on the last day of 2002 moves BBB's trend, so the group vanishes.
    late = [bar("BBB", 150, "2002-12-31")]
    parts = [bars_df(spark, rows), bars_df(spark, late)]
    paths = run_in_two_sittings(
        spark, scratch_dir, parts, lambda s, p: streaming.start_trend_groups(s, p, available_now=True)
    )
    got = streaming.read_report(spark, paths, schemas.TREND_GROUPS)
    assert got.count() == 0


def test_incremental_merge_equals_batch_merge(spark, small_dir, scratch_dir):
    prices = spark.read.parquet(f"{small_dir}/price_rows.parquet")
    companies = spark.read.parquet(f"{small_dir}/listings.parquet")
    source = f"{scratch_dir}/prices"
    os.makedirs(source)
    first = F.abs(F.hash(*prices.columns)) % 3 != 0
    write_file(prices.where(first), f"{source}/a.parquet")
    paths = streaming.StreamPaths(f"{scratch_dir}/merge")
    stream = streaming.read_file_stream(spark, source, schemas.RAW_PRICES)
    streaming.start_incremental_merge(stream, companies, paths, available_now=True).awaitTermination()
    write_file(prices.where(~first), f"{source}/b.parquet")
    stream = streaming.read_file_stream(spark, source, schemas.RAW_PRICES)
    streaming.start_incremental_merge(stream, companies, paths, available_now=True).awaitTermination()
    got = streaming.read_report(spark, paths, schemas.BARS, name="daily_bars")
    expected = cleaning.clean_and_merge(null_na_tokens(prices), null_na_tokens(companies))
    assert spark_rows(got) == spark_rows(expected)
    audit = spark.read.parquet(paths.table("batch_audit"))
    assert audit.count() == 2
    assert audit.agg(F.sum("total")).first()[0] == prices.count()
