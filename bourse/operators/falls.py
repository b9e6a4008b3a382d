"""Falls of a stock from its highest close so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.numeric import round2

LEAST_FALL = 20.0


def day_closes(bars: DataFrame) -> DataFrame:
    """``ticker``, ``date`` and its largest ``close``; closes not above 0 are ignored."""
    return bars.where("close > 0").groupBy("ticker", "date").agg(F.max("close").alias("close"))


def yearly_falls(closes: DataFrame, standing: DataFrame | None = None, least_fall: float = LEAST_FALL) -> DataFrame:
    """Per ticker and year of ``closes``: its greatest close, and the alerts raised in that year.

    ``closes`` holds one row per ticker and date. Columns: ``ticker``, ``year``,
    ``top`` (``close`` and ``day``, the negated day number of the first date that had
    it, so that the greatest struct is the earliest of equal closes) and ``alerts``.
    A high alerts once, on the first date that closes ``least_fall`` percent or more
    below it while it stands.

    ``standing`` gives the high that each ticker brings along from before these
    closes: ``ticker``, ``top`` and ``alerted``, whether it has already raised its alert.
    """
    days = closes.select(
        "ticker", "date", "close", F.struct("close", (-F.unix_date("date")).alias("day")).alias("top"), F.lit(False).alias("alerted")
    )
    if standing is not None:
        high_date = F.date_from_unix_date(-F.col("top.day"))
        days = days.unionByName(standing.select("ticker", high_date.alias("date"), "top", "alerted"), allowMissingColumns=True)
    in_order = Window.partitionBy("ticker").orderBy("date")
    days = days.withColumn("high", F.max("top").over(in_order))
    fall = round2((F.col("high.close") - F.col("close")) / F.col("high.close") * 100)
    fallen = F.when(F.col("fall_pct") >= least_fall, F.col("date"))
    of_high = Window.partitionBy("ticker", "high")
    days = (
        days.withColumn("fall_pct", fall)
        .withColumn("alert_date", F.min(fallen).over(of_high))
        .withColumn("alerted", F.max("alerted").over(of_high))
        .where("close is not null")  # the highs brought along have done their work
    )
    alert = F.struct(
        F.date_from_unix_date(-F.col("high.day")).alias("high_date"),
        F.col("high.close").alias("high_close"),
        "alert_date",
        F.col("close").alias("alert_close"),
        "fall_pct",
    )
    raised = (F.col("date") == F.col("alert_date")) & ~F.col("alerted")
    return days.groupBy("ticker", F.year("date").alias("year")).agg(
        F.max("top").alias("top"), F.collect_list(F.when(raised, alert)).alias("alerts")
    )


def standing_highs(years: DataFrame) -> DataFrame:
    """The highs at the end of ``years``, rows of ``yearly_falls``, as its argument ``standing``."""
    last_alert = F.max(F.array_max(F.transform("alerts", lambda a: a["high_date"])))
    highs = years.groupBy("ticker").agg(F.max("top").alias("top"), last_alert.alias("last"))
    alerted = F.coalesce(F.col("last") == F.date_from_unix_date(-F.col("top.day")), F.lit(False))
    return highs.select("ticker", "top", alerted.alias("alerted"))


def price_falls(years: DataFrame) -> DataFrame:
    """The alerts of ``yearly_falls``, one row each."""
    return years.select("ticker", F.inline("alerts"))
