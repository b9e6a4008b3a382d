"""Written reports: rows in report order across part files, headers, rerun modes."""

import csv
import glob
import json

from bourse.plans import files


def file_rows(folder):
    rows = []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        with open(path, newline="", encoding="utf-8") as handle:
            reader = csv.reader(handle)
            header = next(reader, None)
            rows += [dict(zip(header, r)) for r in reader]
    return rows


def lines_path(data_dir):
    return f"{data_dir}/bar_lines.parquet"


def none_first(value):
    return (value != "", value)


def test_annual_report_is_ordered_by_year_ticker_name(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/annual"
    back = files.run_annual_trend_report(spark, lines_path(small_dir), out)
    rows = file_rows(out)
    keys = [(int(r["year"]), r["ticker"], r["name"]) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == back.count()


def test_industry_report_is_ordered_by_year_sector_change(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/industry"
    files.run_industry_trend_report(spark, lines_path(small_dir), out)
    rows = file_rows(out)

    def key(r):
        change = float(r["industry_pct_change"]) if r["industry_pct_change"] else None
        return (int(r["year"]), none_first(r["sector"]), (change is not None, -(change or 0.0)), none_first(r["industry"]))

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)


def test_trend_reports_order_and_json_lists(spark, small_dir, scratch_dir):
    for run, name in ((files.run_three_year_trend_report, "three"), (files.run_consecutive_trend_report, "cons")):
        out = f"{scratch_dir}/{name}"
        back = run(spark, lines_path(small_dir), out)
        rows = file_rows(out)
        keys = [(int(r["year1"]), -int(r["trend1"]), int(r["year2"]), int(r["trend2"]), int(r["year3"]), int(r["trend3"])) for r in rows]
        assert keys == sorted(keys)
        assert all(isinstance(json.loads(r["tickers"]), list) for r in rows)
        assert dict(back.dtypes)["tickers"] == "array<string>"


def test_history_report_is_ordered_by_ticker_name(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/history"
    back = files.run_stock_history_report(spark, lines_path(small_dir), out)
    rows = file_rows(out)
    keys = [(r["ticker"], r["name"]) for r in rows]
    assert keys == sorted(keys)
    years = [[h["year"] for h in json.loads(r["history"])] for r in rows]
    assert all(y == sorted(y) for y in years)
    assert back.count() == len(rows)


def test_rerun_replaces_only_when_asked(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/rerun"
    first = files.run_annual_trend_report(spark, lines_path(small_dir), out).count()
    try:
        files.run_annual_trend_report(spark, lines_path(small_dir), out)
        raise AssertionError("a second run into the same folder should fail by default")
    except Exception as err:
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)
    again = files.run_annual_trend_report(spark, lines_path(small_dir), out, mode="overwrite").count()
    assert again == first
