"""Each job against the DuckDB SQL that states what it returns."""

import pytest

from bourse.plans import files, raw, reports, streams
from helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (reports.annual_trend, reports.ANNUAL_TREND_SQL),
    (reports.ticker_years, reports.TICKER_YEARS_SQL),
    (reports.stock_history, reports.STOCK_HISTORY_SQL),
    (reports.bars_with_year_endpoints, reports.BARS_WITH_YEAR_ENDPOINTS_SQL),
    (reports.ticker_year_coverage, reports.TICKER_YEAR_COVERAGE_SQL),
    (reports.duplicate_bar_days, reports.DUPLICATE_BAR_DAYS_SQL),
    (reports.industry_annual_trend, reports.INDUSTRY_ANNUAL_TREND_SQL),
    (reports.industry_annual_trend_all_ties, reports.INDUSTRY_ANNUAL_TREND_ALL_TIES_SQL),
    (reports.sector_annual_trend, reports.SECTOR_ANNUAL_TREND_SQL),
    (reports.industry_history, reports.INDUSTRY_HISTORY_SQL),
    (reports.volume_leaders_by_exchange, reports.VOLUME_LEADERS_BY_EXCHANGE_SQL),
    (reports.three_year_trend, reports.THREE_YEAR_TREND_SQL),
    (reports.consecutive_trend_groups, reports.CONSECUTIVE_TREND_GROUPS_SQL),
    (reports.four_year_trend_groups, reports.FOUR_YEAR_TREND_GROUPS_SQL),
    (reports.yearly_top_gainers, reports.YEARLY_TOP_GAINERS_SQL),
    (raw.read_raw_prices, raw.RAW_PRICES_SQL),
    (raw.read_raw_listings, raw.RAW_LISTINGS_SQL),
    (raw.clean_prices, raw.CLEAN_PRICES_SQL),
    (raw.clean_listings, raw.CLEAN_LISTINGS_SQL),
    (raw.rejected_price_rows, raw.REJECTED_PRICE_ROWS_SQL),
    (raw.suspect_price_rows, raw.SUSPECT_PRICE_ROWS_SQL),
    (raw.cleaning_audit, raw.CLEANING_AUDIT_SQL),
    (raw.keep_listed_tickers, raw.KEEP_LISTED_TICKERS_SQL),
    (raw.unlisted_price_tickers, raw.UNLISTED_PRICE_TICKERS_SQL),
    (raw.duplicate_listings, raw.DUPLICATE_LISTINGS_SQL),
    (raw.clean_and_merge, raw.CLEAN_AND_MERGE_SQL),
    (raw.annual_trend_from_raw, raw.ANNUAL_TREND_FROM_RAW_SQL),
    (raw.industry_trend_from_raw, raw.INDUSTRY_TREND_FROM_RAW_SQL),
    (raw.trend_groups_from_raw, raw.TREND_GROUPS_FROM_RAW_SQL),
    (streams.streaming_price_falls, streams.PRICE_FALLS_SQL),
    (files.write_bars_csv, files.BARS_ROUND_TRIP_SQL),
    (files.stage_bars_table, files.BARS_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(sql, data_dir))
