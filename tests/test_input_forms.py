"""Jobs over tables stored as a folder of part files or one file, and over inputs without a valid row."""

import datetime

import pytest
from bourse import schemas
from bourse.functions.text import parse_decimal, parse_truncated_long
from bourse.operators import yearly
from bourse.plans import raw, reports, streams
from helpers import duck_rows, spark_rows
from pyspark.sql import functions as F


@pytest.mark.parametrize("parts", [0, 3])
def test_streams_read_files_and_folders(spark, small_dir, scratch_dir, parts):
    for name in ("daily_bars", "price_rows", "listings"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if parts:
            table.repartition(parts).write.parquet(f"{scratch_dir}/{name}.parquet")
    source = scratch_dir if parts else small_dir
    assert spark_rows(streams.streaming_annual_trend(spark, source)) == spark_rows(reports.annual_trend(spark, small_dir))
    merged = spark_rows(raw.clean_and_merge(spark, small_dir))
    assert spark_rows(streams.incremental_clean_and_merge(spark, source)) == merged


def test_streams_without_result_give_no_rows(spark, scratch_dir):
    bar = ("AAA", 1.0, 1.0, 1.0, 1.0, 1.0, 1, datetime.date(1990, 1, 2), "NYSE", "ALPHA", None, None)
    spark.createDataFrame([bar], schemas.BARS).write.parquet(f"{scratch_dir}/daily_bars.parquet")
    found = streams.streaming_trend_groups(spark, scratch_dir)
    assert found.count() == 0 and found.columns == schemas.TREND_GROUPS.fieldNames()


def test_cleaning_without_a_valid_company(spark, scratch_dir):
    price = ("AAA", "1", "1", "1", "1", "1", "7", "2010-01-04")
    spark.createDataFrame([price, (None,) * 8], schemas.RAW_PRICES).write.parquet(f"{scratch_dir}/price_rows.parquet")
    no_name = ("AAA", "NYSE", None, None, None)
    spark.createDataFrame([no_name], schemas.RAW_COMPANIES).write.parquet(f"{scratch_dir}/listings.parquet")
    result = raw.run_clean_and_merge(
        spark, f"{scratch_dir}/price_rows.parquet", f"{scratch_dir}/listings.parquet", f"{scratch_dir}/out"
    )
    assert result.bars.count() == 0
    assert spark_rows(result.audit) == [("listings", 1, 1), ("price_rows", 1, 2)]


def test_number_texts(spark):
    texts = ["12.99999999999", "5\n", "-3.9", ".7", "1e3", "9007199254740993", "99999999999999999999", "+4."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(parse_truncated_long(F.col("t"))).collect()] == [
        12, None, -3, 0, 1000, 9007199254740993, None, 4,
    ]
    assert df.where("i = 1").select(parse_decimal(F.col("t"))).first()[0] is None


@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.ticker_year_attributes, reports.TICKER_YEAR_ATTRIBUTES_SQL),
        (reports.annual_risk, reports.ANNUAL_RISK_SQL),
        (reports.trend_persistence, reports.TREND_PERSISTENCE_SQL),
    ],
)
def test_yearly_reports_match_their_sql(spark, data_dir, job, sql):
    assert spark_rows(job(spark, data_dir)) == duck_rows(sql, data_dir)


def test_risk_of_a_short_year(spark):
    day = lambda n: datetime.date(2010, 1, n)
    rows = [("A", "N", day(4), 10.0), ("A", "N", day(5), 5.0), ("A", "N", day(5), 8.0), ("B", "M", day(4), 0.0)]
    found = yearly.annual_risk(spark.createDataFrame(rows, "ticker string, name string, date date, close double"))
    assert spark_rows(found) == [("A", "N", 2010, 2, None, -20.0), ("B", "M", 2010, 1, None, 0.0)]
