"""A daily price index for each industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["sector", "industry"]


def industry_index(bars: DataFrame) -> DataFrame:
    """One row per industry and date with a close: ``stocks`` with a known close and ``index_value``, 100 at the start.

    A stock keeps its latest close on days without one, from its first to its last
    date. The index moves with the sum of closes of the stocks known on both this
    and the previous date, so that arrivals and departures don't move it; it stays
    if there are none. Closes not above 0 are ignored, and the largest one of a day
    counts. A null sector or industry is a group of its own.

    Kept closes are never written out as rows. Each day holds only what its closes
    add to the industry's sum, and running totals give the sums. These are
    decimals with 15 places, so that a stock takes away exactly what it brought.
    Windows hold one row for each date of a stock or of an industry.
    """
    closes = bars.where("close > 0").groupBy(*GROUP, "ticker", "date")
    closes = closes.agg(F.max("close").cast("decimal(38,15)").alias("close"))
    of_stock = Window.partitionBy(*GROUP, "ticker").orderBy("date")
    moves = closes.select(
        *GROUP, "date", "close", F.lag("close").over(of_stock).alias("before"), F.lead("close").over(of_stock).alias("after")
    )
    zero = F.lit(0).cast("decimal(38,15)")
    came, went = F.col("before").isNull(), F.col("after").isNull()
    days = moves.groupBy(*GROUP, "date").agg(
        F.sum(F.col("close") - F.coalesce("before", zero)).alias("moved"),
        F.sum(F.when(came, F.col("close")).otherwise(zero)).alias("brought"),
        F.sum(F.when(went, F.col("close")).otherwise(zero)).alias("taken"),
        F.count_if(came).alias("arrivals"),
        F.count_if(went).alias("departures"),
    )
    of_industry = Window.partitionBy(*GROUP).orderBy("date")
    so_far = of_industry.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = of_industry.rowsBetween(Window.unboundedPreceding, -1)

    # A stock leaves after its last date, so departures count from the next date on.
    sums = days.select(
        *GROUP,
        "date",
        (F.sum("arrivals").over(so_far) - F.coalesce(F.sum("departures").over(earlier), F.lit(0))).alias("stocks"),
        "arrivals",
        (F.sum("moved").over(earlier) - F.sum("taken").over(earlier)).cast("double").alias("sum_before"),
        (F.sum("moved").over(so_far) - F.sum("taken").over(earlier) - F.col("brought")).cast("double").alias("sum_now"),
    )
    stayed = (F.col("stocks") > F.col("arrivals")) & (F.col("sum_before") > 0)
    growth = F.when(stayed, F.col("sum_now") / F.col("sum_before")).otherwise(1.0)
    return sums.select(*GROUP, "date", "stocks", (F.product(growth).over(so_far) * 100).alias("index_value"))
