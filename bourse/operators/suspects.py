"""Price rows that are valid by themselves but can hardly be right.

Cleaning checks each field alone. These checks compare the fields of a row, and
its close with those of the days around it, so that wrong rows can be looked at
before they move a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.joins import join_measured


def out_of_range() -> Column:
    """The day's low is above its high, or the open or close lies outside them."""
    inside = F.col("open").between(F.col("low"), F.col("high")) & F.col("close").between(F.col("low"), F.col("high"))
    return (F.col("low") > F.col("high")) | ~inside


def neighbour_closes(prices: DataFrame, factor: float = 2.0) -> DataFrame:
    """``ticker`` and ``date`` of the days with a spike, and the least and greatest close of their two neighbours.

    The neighbours are the ticker's nearest earlier and nearest later date with
    rows. The window holds one row for each date of a ticker, and nearly all days
    are dropped behind it.
    """
    days = prices.groupBy("ticker", "date").agg(F.min("close").alias("least"), F.max("close").alias("greatest"))
    in_order = Window.partitionBy("ticker").orderBy("date")
    before, after = F.lag(F.struct("least", "greatest")).over(in_order), F.lead(F.struct("least", "greatest")).over(in_order)
    both = days.withColumn("before", before).withColumn("after", after).where("before is not null and after is not null")
    around = both.select(
        "ticker",
        "date",
        "least",
        "greatest",
        F.least("before.least", "after.least").alias("least_around"),
        F.greatest("before.greatest", "after.greatest").alias("greatest_around"),
    )
    spiked = (F.col("greatest") > F.col("greatest_around") * factor) | (F.col("least") * factor < F.col("least_around"))
    return around.where(spiked).drop("least", "greatest")


def suspect_price_rows(prices: DataFrame, factor: float = 2.0) -> DataFrame:
    """The clean price rows with at least one fault, unchanged, and ``reasons``, the list of their faults.

    ``range``: the prices of the row contradict each other. ``spike``: the close is
    more than ``factor`` times every close of both neighbouring dates, or less than
    that part of each. A ticker's first and last date have no spike. Repeated rows
    are all returned, and suspect rows count as neighbours too.
    """
    around = join_measured(prices, neighbour_closes(prices, factor), ["ticker", "date"], "left")
    spike = (F.col("close") > F.col("greatest_around") * factor) | (F.col("close") * factor < F.col("least_around"))
    reasons = F.array_compact(F.array(F.when(out_of_range(), F.lit("range")), F.when(spike, F.lit("spike"))))
    return around.select(*prices.columns, reasons.alias("reasons")).where(F.size("reasons") > 0)
