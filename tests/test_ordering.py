"""Report orderings on collected rows, nulls first."""

from bourse.operators import industry, ordering, trends, yearly


def bars(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/daily_bars.parquet")


def nf(value):
    return (value is not None, value)


def desc_nf(value):
    return (value is not None, -(value or 0.0))


def test_industry_orders(spark, data_dir):
    report = industry.industry_annual_trend(bars(spark, data_dir))
    by_year = ordering.sort_industry_report(report, "year").collect()
    keys = [(r.year, nf(r.sector), desc_nf(r.industry_pct_change), nf(r.industry)) for r in by_year]
    assert keys == sorted(keys)
    by_sector = ordering.sort_industry_report(report, "sector").collect()
    keys = [(nf(r.sector), desc_nf(r.industry_pct_change), nf(r.industry), r.year) for r in by_sector]
    assert keys == sorted(keys)
    by_change = ordering.sort_industry_report(report, "change").collect()
    keys = [(desc_nf(r.industry_pct_change), nf(r.sector), nf(r.industry), -r.year) for r in by_change]
    assert keys == sorted(keys)


def test_annual_orders(spark, data_dir):
    report = yearly.annual_trend(bars(spark, data_dir))
    rows = ordering.sort_annual_report(report, "year").collect()
    assert [(r.year, r.ticker, r.name) for r in rows] == sorted((r.year, r.ticker, r.name) for r in rows)
    rows = ordering.sort_annual_report(report, "ticker").collect()
    assert [(r.ticker, r.name, r.year) for r in rows] == sorted((r.ticker, r.name, r.year) for r in rows)


def test_trend_group_order(spark, data_dir):
    rows = ordering.sort_trend_groups(trends.three_year_trend(bars(spark, data_dir))).collect()
    keys = [(r.year1, -r.trend1, r.year2, r.trend2, r.year3, r.trend3) for r in rows]
    assert keys == sorted(keys)


def test_select_report_columns_renames_and_orders(spark, data_dir):
    report = yearly.annual_trend(bars(spark, data_dir))
    picked = ordering.select_report_columns(report, ["year", ("ticker", "symbol"), "pct_change"])
    assert picked.columns == ["year", "symbol", "pct_change"]
