"""Streaming jobs run over a data folder until every file present has been processed.

Each job reads its input table as a file stream, processes everything
available (``availableNow``), stops, and returns the output table. Run
against a folder that keeps receiving files, the ``start_*`` functions of
``bourse.streaming`` keep running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bourse import schemas
from bourse.session import fresh_folder
from bourse.sources.tables import read_table, table_path
from bourse import streaming


def _stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """A stream of a parquet table that is a folder of part files or a single file.

    Spark streams a single file only through a pattern that matches it.
    """
    path = table_path(data_dir, name)
    return streaming.read_file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_table(spark, data_dir, "daily_bars", schemas.BARS)


def streaming_annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per stock and year report kept current by a stream of bars."""
    paths = streaming.StreamPaths(fresh_folder(spark, "streaming-annual-trend"))
    streaming.start_annual_trend(_bars(spark, data_dir), paths, available_now=True).awaitTermination()
    return streaming.read_report(spark, paths, schemas.ANNUAL_TREND)


def streaming_industry_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per industry and year report kept current by a stream of bars."""
    paths = streaming.StreamPaths(fresh_folder(spark, "streaming-industry-trend"))
    streaming.start_industry_trend(_bars(spark, data_dir), paths, available_now=True).awaitTermination()
    return streaming.read_report(spark, paths, schemas.INDUSTRY_TREND)


def streaming_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive-year trend groups kept current by a stream of bars."""
    paths = streaming.StreamPaths(fresh_folder(spark, "streaming-trend-groups"))
    streaming.start_trend_groups(_bars(spark, data_dir), paths, available_now=True).awaitTermination()
    return streaming.read_report(spark, paths, schemas.TREND_GROUPS)


def incremental_clean_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars appended batch by batch from a stream of raw price rows."""
    paths = streaming.StreamPaths(fresh_folder(spark, "incremental-clean-and-merge"))
    prices = _stream_table(spark, data_dir, "price_rows", schemas.RAW_PRICES)
    companies = read_table(spark, data_dir, "listings")
    streaming.start_incremental_merge(prices, companies, paths, available_now=True).awaitTermination()
    return streaming.read_report(spark, paths, schemas.BARS, name="daily_bars")


def streaming_price_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on stocks that closed 20 % or more below their highest close so far, kept right by a stream of bars."""
    paths = streaming.StreamPaths(fresh_folder(spark, "streaming-price-falls"))
    streaming.start_price_falls(_bars(spark, data_dir), paths, available_now=True).awaitTermination()
    return streaming.read_price_falls(spark, paths)


PRICE_FALLS_SQL = """
WITH days AS (
    SELECT ticker, date, max(close) AS close FROM daily_bars WHERE close > 0 GROUP BY ALL
), compared AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM days
), highs AS (
    SELECT ticker, date AS high_date, close AS high_close, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_high
    FROM compared WHERE earlier IS NULL OR close > earlier
), falls AS (
    SELECT h.ticker, high_date, high_close, date AS alert_date, close AS alert_close,
        round((high_close - close) / high_close * 100, 2) AS fall_pct
    FROM highs h JOIN days d ON h.ticker = d.ticker AND d.date > high_date AND (next_high IS NULL OR d.date < next_high)
)
SELECT * FROM falls WHERE fall_pct >= 20
QUALIFY row_number() OVER (PARTITION BY ticker, high_date ORDER BY alert_date) = 1
"""
