"""Per stock and calendar month: closes at the month's end and changes from month to month.

Months are numbered from year 0, so the month after ``n`` is ``n + 1``. The bars
of a month are reduced to one row inside each task before anything is shuffled;
the windows then hold at most one row for each month of a stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def month_closes(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """``keys``, ``month``, ``close`` and its date ``traded_on``: the close on the latest date, the largest if it repeats."""
    last = F.max(F.struct("date", "close")).alias("_last")
    months = bars.groupBy(*keys, month_number(F.col("date")).alias("month")).agg(last)
    return months.select(*keys, "month", F.col("_last.close").alias("close"), F.col("_last.date").alias("traded_on"))


def month_changes(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """``keys``, ``month`` and ``change``, the unrounded percent change from the previous calendar month's close.

    There is none if the stock has no bars in that month or its close isn't above 0.
    """
    in_order = Window.partitionBy(*keys).orderBy("month")
    before, month_before = F.lag("close").over(in_order), F.lag("month").over(in_order)
    change = F.when((month_before == F.col("month") - 1) & (before > 0), (F.col("close") - before) / before * 100)
    return month_closes(bars, keys).select(*keys, "month", change.alias("change")).where("change is not null")


def month_end_values(bars: DataFrame) -> DataFrame:
    """One row per ticker and month from its first to its last: ``month_end``, the last known ``close`` and ``traded_on``.

    A close is carried on through months without bars.
    """
    months = month_closes(bars)
    following = F.lead("month").over(Window.partitionBy("ticker").orderBy("month"))
    held = months.withColumn("until", F.coalesce(following - 1, F.col("month")))
    held = held.select("ticker", "close", "traded_on", F.explode(F.sequence("month", "until")).alias("month"))
    return held.select("ticker", F.last_day(first_day(F.col("month"))).alias("month_end"), "close", "traded_on")


def new_yearly_highs(bars: DataFrame, days: int = 365) -> DataFrame:
    """Days on which a ticker closed above all its closes of the ``days`` calendar days before.

    A day's close is its largest one. ``previous_high`` is the greatest close of
    those days and ``previous_high_date`` the latest day that had it. A day
    without any close on those days gives no row. The windows hold one row for
    each date of a ticker, however often its bars repeat.
    """
    closes = bars.groupBy("ticker", "date").agg(F.max("close").alias("close"))
    before = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    highs = closes.withColumn("high", F.max(F.struct("close", "date")).over(before))
    return highs.where(F.col("close") > F.col("high.close")).select(
        "ticker", "date", "close", F.col("high.close").alias("previous_high"), F.col("high.date").alias("previous_high_date")
    )
