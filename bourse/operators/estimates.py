"""Sketch-based estimates: distinct tickers and quantiles of yearly change.

Both use mergeable sketches, so every task summarizes its own rows and only
small sketches cross the shuffle, whatever the number of bars per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.numeric import pct_change
from bourse.operators.yearly import endpoint_aggregates, year_of


def approx_tickers_per_year(bars: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (exchange, year): exact bar count and an HLL estimate of distinct tickers.

    With ``lg_config_k=14`` the relative standard error is about 0.8%, and
    small counts are held as exact coupon lists, so counts below a few
    hundred come out exact.
    """
    return bars.groupBy("exchange", year_of(F.col("date")).alias("year")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_config_k)).alias("tickers"),
    )


def approx_change_quantiles_by_sector(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (sector, year): stocks with a known change and the quartiles of that change.

    A stock-year (ticker, name, year) counts once in each sector its bars
    name; a null sector is its own group. Quartiles come from a quantile
    sketch whose rank error is at most ``stocks / accuracy``.
    """
    per_stock = (
        bars.groupBy("ticker", "name", year_of(F.col("date")).alias("year"))
        .agg(*endpoint_aggregates(), F.collect_set(F.struct("sector")).alias("_sectors"))
        .select(
            "year",
            pct_change(F.col("_first.close"), F.col("_last.close")).alias("pct_change"),
            F.explode("_sectors").alias("_s"),
        )
        .where(F.col("pct_change").isNotNull())
        .select(F.col("_s.sector").alias("sector"), "year", "pct_change")
    )
    return (
        per_stock.groupBy("sector", "year")
        .agg(
            F.count(F.lit(1)).alias("stocks"),
            F.percentile_approx("pct_change", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "sector",
            "year",
            "stocks",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )
