"""Yearly totals of the whole market and of its exchanges, sectors and industries in one report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.numeric import pct_change
from bourse.operators.yearly import endpoint_aggregates, year_of

# The columns that each level of the report groups by.
LEVELS = {
    "market": [],
    "exchange": ["exchange"],
    "sector": ["sector"],
    "industry": ["sector", "industry"],
    "exchange_sector": ["exchange", "sector"],
    "exchange_industry": ["exchange", "sector", "industry"],
}
PARTS = ["exchange", "sector", "industry"]


def market_rollup(bars: DataFrame) -> DataFrame:
    """One row per level, group and year: number of stocks, volume and price-weighted percent change.

    Columns that a level doesn't group by are null; so is the sector or industry
    of bars without one, which form a group of their own. A stock's first and last
    close are those within the group. The bars are shuffled once, as one row per
    stock and year from each task; all levels are made from these rows.
    """
    stocks = bars.groupBy(*PARTS, "ticker", year_of(F.col("date")).alias("year")).agg(
        *endpoint_aggregates(), F.sum("volume").alias("volume")
    )
    keys = [*PARTS, "ticker", "year"]
    sets = [[F.col(c) for c in (*columns, "ticker", "year")] for columns in LEVELS.values()]
    # The grouping id has a bit for each key that a level leaves out.
    numbers = [sum(1 << (len(keys) - 1 - keys.index(c)) for c in PARTS if c not in columns) for columns in LEVELS.values()]
    names = F.create_map(*[F.lit(v) for pair in zip(numbers, LEVELS) for v in pair])
    of_levels = stocks.groupingSets(sets, *keys).agg(
        F.grouping_id().cast("int").alias("number"), F.min("_first").alias("first"), F.max("_last").alias("last"), F.sum("volume").alias("volume")
    )
    totals = of_levels.groupBy(names[F.col("number")].alias("level"), *PARTS, "year").agg(
        F.count("ticker").alias("stocks"), F.sum("volume").alias("volume"), F.sum("first.close").alias("a"), F.sum("last.close").alias("b")
    )
    return totals.select("level", *PARTS, "year", "stocks", "volume", pct_change(F.col("a"), F.col("b")).alias("pct_change"))
