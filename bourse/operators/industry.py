"""Industry and sector reports built from ticker-years.

An industry's yearly change is price-weighted: the percent change from the
sum of its stocks' first closes to the sum of their last closes, each stock
bringing its own first and last day. The top gainer and the most traded
stock are arg-max picks with the smallest ticker on a tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.numeric import pct_change, round2
from bourse.operators.joins import join_measured
from bourse.operators.yearly import ticker_years
from bourse.session import reliable_checkpoint

INDUSTRY_KEY = ["sector", "industry", "year"]
SECTOR_KEY = ["sector", "year"]


# min(struct(-metric, ticker)) is the largest metric with the smallest ticker
# among equals; null changes are left out of the gainer pick.


def _gainer_aggregate():
    return F.min(
        F.when(F.col("pct_change").isNotNull(), F.struct((-F.col("pct_change")).alias("m"), "ticker"))
    ).alias("_gainer")


def _traded_aggregate():
    return F.min(F.struct((-F.col("total_volume")).alias("m"), "ticker")).alias("_traded")


def _gainer_columns() -> list:
    return [F.col("_gainer.ticker").alias("top_gainer"), (-F.col("_gainer.m") + F.lit(0.0)).alias("top_gain_pct")]


def _traded_columns() -> list:
    return [F.col("_traded.ticker").alias("most_traded"), (-F.col("_traded.m")).alias("most_traded_volume")]


def group_leaders(years: DataFrame, key, change_name: str) -> DataFrame:
    """Per ``key``: price-weighted change, top gainer and most traded ticker."""
    return (
        years.groupBy(*key)
        .agg(
            F.sum("first_close").alias("_sum_first"),
            F.sum("last_close").alias("_sum_last"),
            _gainer_aggregate(),
            _traded_aggregate(),
        )
        .select(
            *key,
            pct_change(F.col("_sum_first"), F.col("_sum_last")).alias(change_name),
            *_gainer_columns(),
            *_traded_columns(),
        )
    )


def industry_change(years: DataFrame, key=INDUSTRY_KEY) -> DataFrame:
    """Per ``key``: percent change from the summed first to the summed last closes."""
    return years.groupBy(*key).agg(
        pct_change(F.sum("first_close"), F.sum("last_close")).alias("industry_pct_change")
    )


def industry_top_gainer(years: DataFrame, key=INDUSTRY_KEY) -> DataFrame:
    """Per ``key``: the ticker with the greatest non-null change, smallest ticker on a tie."""
    return years.groupBy(*key).agg(_gainer_aggregate()).select(*key, *_gainer_columns())


def industry_most_traded(years: DataFrame, key=INDUSTRY_KEY) -> DataFrame:
    """Per ``key``: the ticker with the greatest total volume, smallest ticker on a tie."""
    return years.groupBy(*key).agg(_traded_aggregate()).select(*key, *_traded_columns())


def industry_annual_trend(bars: DataFrame, ties: str = "first") -> DataFrame:
    """One row per (sector, industry, year) with change, top gainer and most traded.

    Two shuffles, both of partial aggregates: bars to ticker-years, then
    ticker-years to industries. ``ties="all"`` keeps every tied leader
    (see ``industry_annual_trend_all_ties``).
    """
    if ties == "all":
        return industry_annual_trend_all_ties(bars)
    if ties != "first":
        raise ValueError("ties must be 'first' or 'all'")
    return group_leaders(ticker_years(bars), INDUSTRY_KEY, "industry_pct_change")


def sector_annual_trend(bars: DataFrame) -> DataFrame:
    """The industry report rolled up over all industries of a sector."""
    years = ticker_years(bars, ["ticker", "sector"])
    return group_leaders(years, SECTOR_KEY, "sector_pct_change")


def volume_leaders_by_exchange(bars: DataFrame) -> DataFrame:
    """Per (exchange, year): the most traded stock, its volume and its share of the exchange.

    The leader is the ticker with the greatest total volume over the year
    (smallest ticker on a tie); ``share_pct`` is its volume as a percent of
    the exchange's total volume, to 2 places. Two shuffles of partial
    aggregates, as in the industry report.
    """
    years = ticker_years(bars, ["ticker", "exchange"])
    return (
        years.groupBy("exchange", "year")
        .agg(F.sum("total_volume").alias("exchange_volume"), _traded_aggregate())
        .select(
            "exchange",
            "year",
            *_traded_columns(),
            "exchange_volume",
            F.when(
                F.col("exchange_volume") != 0,
                round2(-F.col("_traded.m") / F.col("exchange_volume") * 100),
            ).alias("share_pct"),
        )
    )


def industry_history(bars: DataFrame) -> DataFrame:
    """Per (sector, industry): its yearly report rows as one list in year order.

    Each entry holds the year, the price-weighted change, the top gainer with
    its change and the most traded stock with its volume, as in
    ``industry_annual_trend``. Null sectors and industries form their own
    group. The list has at most one entry per year, so it stays small.
    """
    report = industry_annual_trend(bars)
    return report.groupBy("sector", "industry").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "year",
                    "industry_pct_change",
                    "top_gainer",
                    "top_gain_pct",
                    "most_traded",
                    "most_traded_volume",
                )
            )
        ).alias("history")
    )


def industry_annual_trend_all_ties(bars: DataFrame) -> DataFrame:
    """The industry report keeping every tied gainer and every tied most traded stock.

    One row per group and (gainer, most traded) pair. A group whose changes
    are all null keeps its most traded stocks with a null gainer.

    The ticker-years are written once. Their totals and maxima per group are
    aggregated and joined back, which leaves only the leading tickers to be
    collected, so a group with very many stocks never gathers in one task.
    """
    years = reliable_checkpoint(ticker_years(bars))
    totals = years.groupBy(*[F.col(c).alias(f"_{c}") for c in INDUSTRY_KEY]).agg(
        pct_change(F.sum("first_close"), F.sum("last_close")).alias("industry_pct_change"),
        F.max("pct_change").alias("_max_pct"),
        F.max("total_volume").alias("_max_volume"),
    )
    same_group = F.expr("sector <=> _sector AND industry <=> _industry AND year = _year")
    gains_most, trades_most = F.col("pct_change") == F.col("_max_pct"), F.col("total_volume") == F.col("_max_volume")
    leaders = join_measured(years, totals, same_group).where(gains_most | trades_most)
    grouped = leaders.groupBy(*INDUSTRY_KEY).agg(
        F.first("industry_pct_change").alias("industry_pct_change"),
        F.collect_list(F.when(gains_most, F.struct("ticker", "pct_change"))).alias("_gainers"),
        F.collect_list(F.when(trades_most, F.struct("ticker", "total_volume"))).alias("_traded"),
    )
    return (
        grouped.withColumn("_g", F.explode_outer("_gainers"))
        .withColumn("_t", F.explode("_traded"))
        .select(
            *INDUSTRY_KEY,
            "industry_pct_change",
            F.col("_g.ticker").alias("top_gainer"),
            (F.col("_g.pct_change") + F.lit(0.0)).alias("top_gain_pct"),
            F.col("_t.ticker").alias("most_traded"),
            F.col("_t.total_volume").alias("most_traded_volume"),
        )
    )


def join_industry_leaders(change: DataFrame, gainers: DataFrame, traded: DataFrame) -> DataFrame:
    """Join per-industry change with its gainers and most traded stocks.

    ``gainers`` and ``traded`` may hold several rows per industry-year (ties),
    which multiply into one row per pair. Keys are matched as one struct so
    null sectors and industries match each other.
    """

    def keyed(df):
        return df.withColumn("_k", F.struct(*INDUSTRY_KEY)).drop(*INDUSTRY_KEY)

    g = keyed(gainers.select(*INDUSTRY_KEY, F.col("ticker").alias("top_gainer"), F.col("pct_change").alias("top_gain_pct")))
    t = keyed(traded.select(*INDUSTRY_KEY, F.col("ticker").alias("most_traded"), F.col("total_volume").alias("most_traded_volume")))
    c = change.withColumn("_k", F.struct(*INDUSTRY_KEY))
    return (
        c.join(g, "_k", "left")
        .join(t, "_k", "left")
        .select(*INDUSTRY_KEY, "industry_pct_change", "top_gainer", "top_gain_pct", "most_traded", "most_traded_volume")
    )


def industry_leaders_with_ties(years: DataFrame, metric: str) -> DataFrame:
    """Every ticker-year whose ``metric`` equals the maximum of its industry-year.

    Uses ``rank() == 1``, which lets Spark keep only the leading rows of each
    group before the shuffle.
    """
    w = Window.partitionBy(*INDUSTRY_KEY).orderBy(F.desc(metric))
    return (
        years.where(F.col(metric).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
