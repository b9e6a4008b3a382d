"""Alerts on falling prices, kept right while bars arrive in any order.

A late close can move, add or remove alerts from its date on, but none raised
earlier. Two tables partitioned by year make use of that: ``closes`` holds one row
per ticker and date, ``years`` the greatest close and the alerts of each ticker and
year. A micro-batch reads the closes from its earliest year on, for its own tickers
only; the highs that stood before come from ``years``. Bars of the current year thus
never touch the history.

Progress is kept in the checkpoint folder. A micro-batch that is replayed after a
failure gives the same tables again, since a day's close is the largest one seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators import falls
from bourse.session import reliable_checkpoint
from bourse.streaming.jobs import StreamPaths
from bourse.streaming.upsert import ensure_table, read_if_exists, replace_partitions, touched_values, upsert_partitions

YEARS = """ticker string, year int, top struct<close: double, day: int>, alerts array<struct<
    high_date: date, high_close: double, alert_date: date, alert_close: double, fall_pct: double>>"""


def _add_closes(new: DataFrame, path: str, years: list) -> DataFrame:
    """Merge ``new`` closes into the table at ``path``, the larger one of a day winning; the whole table is returned."""
    spark = new.sparkSession
    ensure_table(spark, path, new.schema, "year")
    table = spark.read.schema(new.schema).parquet(path)
    known = table.where(F.col("year").isin(years)).select(*new.columns)
    merged = known.unionByName(new).groupBy("ticker", "date", "year").agg(F.max("close").alias("close"))
    replace_partitions(reliable_checkpoint(merged), path, "year")
    return spark.read.schema(new.schema).parquet(path)


def start_price_falls(
    bars: DataFrame, paths: StreamPaths, least_fall: float = falls.LEAST_FALL, available_now: bool = False
) -> StreamingQuery:
    """Keep the alerts, read with ``read_price_falls``, equal to those of all bars so far."""
    years_path = paths.table("years")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = reliable_checkpoint(falls.day_closes(batch).withColumn("year", F.year("date")))
        touched = touched_values(new, "year")
        if not touched:
            return
        closes = _add_closes(new, paths.table("closes"), touched)
        tickers = new.select("ticker").distinct()
        since = F.col("year") >= min(touched)
        before = read_if_exists(batch.sparkSession, years_path, YEARS)
        if before is not None:
            before = falls.standing_highs(before.where(~since).join(tickers, "ticker", "left_semi"))
        current = closes.where(since).join(tickers, "ticker", "left_semi")
        upsert_partitions(falls.yearly_falls(current, before, least_fall), years_path, ["ticker", "year"], "year")

    writer = (
        bars.select("ticker", "date", "close")
        .writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handle)
        .queryName("price_falls")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_price_falls(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The alerts so far: ``ticker``, ``high_date``, ``high_close``, ``alert_date``, ``alert_close``, ``fall_pct``."""
    years = read_if_exists(spark, paths.table("years"), YEARS)
    return falls.price_falls(spark.createDataFrame([], YEARS) if years is None else years)
