"""Top-k reports over the yearly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.yearly import annual_trend


def yearly_top_gainers(bars: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` stocks with the greatest change, every tie at the cut kept.

    ``rank`` is one plus the number of stocks of the same year with a
    strictly greater change. Filtering ``rank() <= k`` lets Spark keep only
    the leading rows of each year in every task before the shuffle.
    """
    yearly = annual_trend(bars).where(F.col("pct_change").isNotNull())
    w = Window.partitionBy("year").orderBy(F.desc("pct_change"))
    return (
        yearly.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "ticker", "name", "pct_change")
    )
