"""Structured Streaming versions of the reports and of the cleaning merge.

Bars (or raw price rows) arrive as parquet files in a folder, in any order
and any batches; late rows for old years are welcome. Each report keeps its
per ticker-year partial aggregates in Spark's state store, which lives in
the query's checkpoint folder together with the source offsets, so a
restart resumes exactly where the last committed micro-batch ended.

The state holds one row per ticker-year, whatever the number of bars, and
no watermark is set because late rows must still change their year. Each
micro-batch hands the changed groups to ``foreachBatch``, which replaces
them in the output tables (see ``bourse.streaming.upsert``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bourse import schemas
from bourse.operators import cleaning, industry, trends, yearly
from bourse.operators.joins import materialize_side
from bourse.sources.tables import null_na_tokens
from bourse.streaming.upsert import read_if_exists, replace_partitions, upsert_partitions


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_file_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """An unbounded stream of the parquet files in the folder ``source``, which may also be a pattern of paths.

    By default a micro-batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _start(updates: DataFrame, handler, paths: StreamPaths, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handler)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_annual_trend(bars: DataFrame, paths: StreamPaths, available_now: bool = False) -> StreamingQuery:
    """Keep ``report`` (partitioned by year) equal to the annual trend of all bars so far."""
    report_path = paths.table("report")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        upsert_partitions(batch, report_path, ["ticker", "name", "year"], "year")

    return _start(yearly.annual_trend(bars), handle, paths, available_now, "annual_trend")


def start_industry_trend(bars: DataFrame, paths: StreamPaths, available_now: bool = False) -> StreamingQuery:
    """Keep ``report`` equal to the industry trend of all bars so far.

    Changed ticker-years are upserted into ``ticker_years``; the industry
    rows of the years they touch are then recomputed from that table and
    their year partitions of ``report`` replaced.
    """
    years_path = paths.table("ticker_years")
    report_path = paths.table("report")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        years = upsert_partitions(batch, years_path, ["ticker", "sector", "industry", "year"], "year")
        if not years:
            return
        touched = spark.read.parquet(years_path).where(F.col("year").isin(years))
        report = industry.group_leaders(touched, industry.INDUSTRY_KEY, "industry_pct_change")
        replace_partitions(report, report_path, "year")

    return _start(yearly.ticker_years(bars), handle, paths, available_now, "industry_trend")


def start_trend_groups(
    bars: DataFrame, paths: StreamPaths, since: int = 2000, length: int = 3, available_now: bool = False
) -> StreamingQuery:
    """Keep ``report`` equal to the consecutive-year trend groups of all bars so far.

    Changed (ticker, name, year) trends are upserted into ``trends``. Groups
    can change or vanish when a late bar moves a trend, so the report is
    rebuilt from the ``trends`` table, which holds one row per ticker-year.
    """
    trends_path = paths.table("trends")
    report_path = paths.table("report")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if not upsert_partitions(batch, trends_path, ["ticker", "name", "year"], "year"):
            return
        current = spark.read.parquet(trends_path)
        windows = trends.trend_windows(current, length, consecutive=True)
        groups = trends.group_by_signature(windows, trends.signature_columns(length))
        groups.write.mode("overwrite").parquet(report_path)

    return _start(trends.yearly_trends(bars, since), handle, paths, available_now, "trend_groups")


def start_incremental_merge(
    prices: DataFrame, companies: DataFrame, paths: StreamPaths, available_now: bool = False
) -> StreamingQuery:
    """Clean each micro-batch of raw price rows and append its bars to ``daily_bars``.

    ``prices`` is a stream of raw text rows, ``companies`` the raw company
    table read whole. The valid companies are materialized once and
    broadcast when they measure small. Each micro-batch writes its bars and
    its ``batch_audit`` row (removed and total price rows) into partitions
    named by the batch id, so a replayed batch replaces its own output
    instead of adding it twice.
    """
    side, small = materialize_side(cleaning.clean_listings(null_na_tokens(companies)))
    if small:
        side = F.broadcast(side)
    bars_path = paths.table("daily_bars")
    audit_path = paths.table("batch_audit")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        nulled = null_na_tokens(batch.select(*schemas.PRICE_COLUMNS))
        bars = cleaning.clean_prices(nulled).join(side, "ticker", "inner").select(*schemas.BAR_COLUMNS)
        replace_partitions(bars.withColumn("batch_id", F.lit(epoch_id)), bars_path, "batch_id")
        audit = (
            cleaning.parse_price_fields(nulled)
            .select(cleaning.price_row_is_valid().alias("_valid"))
            .agg(F.count_if(~F.col("_valid")).alias("removed"), F.count(F.lit(1)).alias("total"))
            .withColumn("batch_id", F.lit(epoch_id))
        )
        replace_partitions(audit, audit_path, "batch_id")

    writer = (
        prices.writeStream.option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handle)
        .queryName("incremental_clean_and_merge")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_report(spark: SparkSession, paths: StreamPaths, schema: StructType, name: str = "report") -> DataFrame:
    """The current output table of a streaming job; no rows if there was nothing to report yet."""
    df = read_if_exists(spark, paths.table(name), schema)
    return spark.createDataFrame([], schema) if df is None else df.select(*schema.fieldNames())
