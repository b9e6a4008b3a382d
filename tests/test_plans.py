"""Physical plan shape: shuffles per report, no cartesian product, no Python rows."""

import contextlib
import io

import pytest

from bourse.plans import raw, reports


def plan_text(df):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


BUDGETS = [
    (reports.annual_trend, 1),
    (reports.ticker_years, 1),
    (reports.industry_annual_trend, 2),
    (reports.sector_annual_trend, 2),
    (reports.industry_annual_trend_all_ties, 2),
    (reports.stock_history, 2),
    (reports.ticker_year_coverage, 1),
    (reports.three_year_trend, 3),
    (reports.consecutive_trend_groups, 3),
    (reports.yearly_top_gainers, 2),
    (reports.duplicate_bar_days, 1),
    (reports.volume_leaders_by_exchange, 2),
    (reports.industry_history, 3),
]


@pytest.mark.parametrize("job,budget", BUDGETS, ids=[b[0].__name__ for b in BUDGETS])
def test_shuffle_budget(spark, small_dir, job, budget):
    text = plan_text(job(spark, small_dir))
    assert text.count("Exchange hashpartitioning") <= budget, text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text


def test_since_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(reports.consecutive_trend_groups(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2000-01-01)]" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(reports.annual_trend(spark, small_dir))
    assert "ReadSchema: struct<ticker:string,close:double,low:double,high:double,volume:bigint,date:date,name:string>" in text


def test_top_gainers_limit_each_year_before_the_shuffle(spark, small_dir):
    text = plan_text(reports.yearly_top_gainers(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_tied_leaders_need_no_window_over_an_industry(spark, small_dir):
    assert "Window" not in plan_text(reports.industry_annual_trend_all_ties(spark, small_dir))


def test_trend_runs_expand_their_spans_once(spark, small_dir):
    """The groups are read from the written table, so no span is expanded again."""
    assert "explode(sequence" not in plan_text(reports.maximal_trend_runs(spark, small_dir))


def test_cleaning_parses_in_one_stage(spark, small_dir):
    text = plan_text(raw.clean_prices(spark, small_dir))
    assert "Exchange" not in text
    assert text.count("try_cast(open") == 1


def test_merge_broadcasts_measured_companies(spark, small_dir):
    from bourse.operators import cleaning
    from bourse.sources import tables

    prices = tables.read_raw_prices(spark, tables.raw_prices_path(small_dir))
    companies = tables.read_raw_listings(spark, tables.raw_listings_path(small_dir))
    text = plan_text(cleaning.clean_and_merge(prices, companies))
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning" not in text


def test_merge_shuffles_when_broadcast_is_off(spark, small_dir):
    from bourse.operators import cleaning
    from bourse.sources import tables

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        prices = tables.read_raw_prices(spark, tables.raw_prices_path(small_dir))
        companies = tables.read_raw_listings(spark, tables.raw_listings_path(small_dir))
        text = plan_text(cleaning.clean_and_merge(prices, companies))
        assert "BroadcastHashJoin" not in text
        assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bar_lines_parse_once(spark, small_dir):
    from bourse.sources import bar_lines

    lines = bar_lines.read_lines(spark, f"{small_dir}/bar_lines.parquet")
    text = plan_text(bar_lines.well_typed_bars(lines))
    assert text.count("regexp_extract_all(") == 1 and text.count("split(line") == 1


@pytest.mark.parametrize(
    "job", [reports.annual_trend, reports.ticker_years, reports.industry_annual_trend, reports.duplicate_bar_days],
    ids=["annual_trend", "ticker_years", "industry_annual_trend", "duplicate_bar_days"],
)
def test_bars_are_aggregated_before_every_shuffle(spark, small_dir, job):
    # A ticker holding a large share of all bars must reach the shuffle as
    # partial aggregates, one row per task and group, not as raw bars.
    text = plan_text(job(spark, small_dir))
    lines = text.splitlines()
    scan = max(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    lowest = max(exchanges)
    between = "\n".join(lines[lowest:scan])
    assert "partial_" in between, text
