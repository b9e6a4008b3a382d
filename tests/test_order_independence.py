"""Reports do not depend on how input rows are ordered or partitioned."""

import pytest
from pyspark.sql import functions as F

from bourse.operators import estimates, industry, ranking, trends, yearly
from helpers import spark_rows

REPORTS = [
    yearly.ticker_years,
    yearly.stock_history,
    yearly.duplicate_bar_days,
    yearly.ticker_year_coverage,
    industry.industry_annual_trend,
    industry.industry_annual_trend_all_ties,
    industry.sector_annual_trend,
    industry.volume_leaders_by_exchange,
    trends.three_year_trend,
    trends.consecutive_trend_groups,
    trends.maximal_trend_runs,
    ranking.yearly_top_gainers,
    estimates.approx_tickers_per_year,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_report_ignores_row_order(spark, small_dir, report):
    bars = spark.read.parquet(f"{small_dir}/daily_bars.parquet")
    reshuffled = bars.repartition(5, F.rand(seed=17)).sortWithinPartitions(F.desc("date"))
    assert spark_rows(report(reshuffled)) == spark_rows(report(bars))
