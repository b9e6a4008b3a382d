"""Jobs over a data folder: each takes a SparkSession and a folder path.

The folder holds the inputs as parquet tables: ``daily_bars``,
``price_rows``, ``listings`` and ``bar_lines``. Jobs that write output put
it in a fresh folder under the session's ``spark.checkpoint.dir``; the
``run_*`` functions in ``bourse.plans.files`` and ``bourse.plans.raw`` take
explicit input and output paths instead.
"""

from bourse.plans.reports import (
    annual_trend,
    approx_change_quantiles_by_sector,
    approx_tickers_per_year,
    bars_with_year_endpoints,
    consecutive_trend_groups,
    duplicate_bar_days,
    four_year_trend_groups,
    industry_annual_trend,
    industry_annual_trend_all_ties,
    industry_history,
    maximal_trend_runs,
    sector_annual_trend,
    stock_history,
    three_year_trend,
    ticker_year_coverage,
    ticker_years,
    volume_leaders_by_exchange,
    yearly_top_gainers,
)

__all__ = [
    "annual_trend",
    "approx_change_quantiles_by_sector",
    "approx_tickers_per_year",
    "bars_with_year_endpoints",
    "consecutive_trend_groups",
    "duplicate_bar_days",
    "four_year_trend_groups",
    "industry_annual_trend",
    "industry_annual_trend_all_ties",
    "industry_history",
    "maximal_trend_runs",
    "sector_annual_trend",
    "stock_history",
    "three_year_trend",
    "ticker_year_coverage",
    "ticker_years",
    "volume_leaders_by_exchange",
    "yearly_top_gainers",
]
