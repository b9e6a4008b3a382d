"""Jobs over the headerless bars file and jobs that write files or tables.

The ``run_*`` report jobs take an input path (text files of bar lines, or a
parquet table with a ``line`` column) and an output folder. They skip lines
without twelve well-typed fields, compute the report, write it as CSV with
a header (lists as JSON text) in its report order, and return the written
file read back. ``mode`` is passed to the writer: the default fails when the
folder exists and ``"overwrite"`` replaces it.

The jobs taking ``(spark, data_dir)`` read ``bar_lines.parquet`` or
``daily_bars.parquet`` from the data folder and write to a fresh folder
under the session's shared checkpoint root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bourse import schemas
from bourse.operators import industry, ordering, trends, yearly
from bourse.session import fresh_folder
from bourse.sources import bar_lines, sinks
from bourse.sources.tables import read_daily_bars, table_path


def _lines_path(data_dir: str) -> str:
    return table_path(data_dir, "bar_lines")


def parse_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar line as twelve typed columns; bad fields are null."""
    return bar_lines.parse_bar_lines(bar_lines.read_lines(spark, _lines_path(data_dir)))


def drop_malformed_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar lines with exactly twelve fields, as text columns."""
    return bar_lines.drop_malformed_bar_lines(bar_lines.read_lines(spark, _lines_path(data_dir)))


def parse_bar_lines_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar lines read with inferred column types, columns named by position."""
    return bar_lines.read_bars_inferred(spark, _lines_path(data_dir))


def _well_typed_bars(spark: SparkSession, lines_path: str) -> DataFrame:
    return bar_lines.well_typed_bars(bar_lines.read_lines(spark, lines_path))


def run_annual_trend_report(
    spark: SparkSession, lines_path: str, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Per stock and year report from the bars file, ordered by year, ticker, name."""
    report = ordering.sort_annual_report(yearly.annual_trend(_well_typed_bars(spark, lines_path)), by="year")
    sinks.write_report_csv(report, out_dir, mode)
    return sinks.read_report_csv(spark, out_dir, schemas.ANNUAL_TREND)


def run_industry_trend_report(
    spark: SparkSession, lines_path: str, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Per industry and year report, ordered by year, sector, change descending, industry."""
    report = ordering.sort_industry_report(
        industry.industry_annual_trend(_well_typed_bars(spark, lines_path)), by="year"
    )
    sinks.write_report_csv(report, out_dir, mode)
    return sinks.read_report_csv(spark, out_dir, schemas.INDUSTRY_TREND)


def run_three_year_trend_report(
    spark: SparkSession, lines_path: str, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Groups with equal trends over three successive observed years."""
    report = ordering.sort_trend_groups(trends.three_year_trend(_well_typed_bars(spark, lines_path)))
    sinks.write_report_csv(report, out_dir, mode)
    return sinks.read_report_csv(spark, out_dir, schemas.TREND_GROUPS)


def run_consecutive_trend_report(
    spark: SparkSession, lines_path: str, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Groups with equal trends for three consecutive years from 2000."""
    groups = trends.consecutive_trend_groups(_well_typed_bars(spark, lines_path), since=2000, length=3)
    sinks.write_report_csv(ordering.sort_trend_groups(groups), out_dir, mode)
    return sinks.read_report_csv(spark, out_dir, schemas.TREND_GROUPS)


def run_stock_history_report(
    spark: SparkSession, lines_path: str, out_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Per stock, its yearly statistics as a list; ordered by ticker, then name."""
    history = yearly.stock_history(_well_typed_bars(spark, lines_path)).orderBy("ticker", "name")
    sinks.write_report_csv(history, out_dir, mode)
    schema = schemas.T.StructType(
        [
            schemas.T.StructField("ticker", schemas.T.StringType()),
            schemas.T.StructField("name", schemas.T.StringType()),
            schemas.T.StructField("history", schemas.T.ArrayType(schemas.HISTORY_ENTRY)),
        ]
    )
    return sinks.read_report_csv(spark, out_dir, schema)


def annual_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_annual_trend_report(spark, _lines_path(data_dir), fresh_folder(spark, "annual-trend-report"))


def industry_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_industry_trend_report(spark, _lines_path(data_dir), fresh_folder(spark, "industry-trend-report"))


def three_year_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_three_year_trend_report(spark, _lines_path(data_dir), fresh_folder(spark, "three-year-trend-report"))


def consecutive_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_consecutive_trend_report(
        spark, _lines_path(data_dir), fresh_folder(spark, "consecutive-trend-report")
    )


def stock_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stock_history_report(spark, _lines_path(data_dir), fresh_folder(spark, "stock-history-report"))


def run_write_bars_csv(bars: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write bars as headerless CSV and return the folder read back with the bar schema."""
    sinks.write_headerless_csv(bars.select(*schemas.BAR_COLUMNS), out_dir, mode)
    return bar_lines.read_bars_csv(bars.sparkSession, out_dir)


def write_bars_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars written as headerless CSV to a fresh folder and read back."""
    return run_write_bars_csv(read_daily_bars(spark, data_dir), fresh_folder(spark, "bars-csv"))


def run_write_trend_groups_csv(groups: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write trend groups with a header, lists as JSON text; return the file read back as text lists."""
    length = sum(1 for c in groups.columns if c.startswith("year"))
    sinks.write_report_csv(ordering.sort_trend_groups(groups, length), out_dir, mode)
    return sinks.read_report_csv(
        groups.sparkSession, out_dir, schemas.trend_group_schema(length, lists_as_json=True)
    )


def write_trend_groups_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive-year trend groups written as CSV to a fresh folder and read back."""
    groups = trends.consecutive_trend_groups(read_daily_bars(spark, data_dir), since=2000, length=3)
    return run_write_trend_groups_csv(groups, fresh_folder(spark, "trend-groups-csv"))


def staged_table_name() -> str:
    """A catalog table name of its own for each staging run."""
    return "staged_daily_bars_" + uuid.uuid4().hex[:12]


def stage_bars_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily bars as a catalog table, read them back by name, then drop the table.

    Each run stages under a name of its own, so it saves once and drops
    only its own table; ``sinks.stage_table`` skips the save for a table that
    already exists. The table's files lie in the shared folder and stay there,
    so the returned DataFrame outlives the table.
    """
    path = fresh_folder(spark, "staged-bars")
    with sinks.staged_table(read_daily_bars(spark, data_dir), staged_table_name(), path=path) as staged:
        return staged


# Expected-result SQL (DuckDB dialect): writing bars to CSV or to a catalog table
# and reading them back gives the input bars unchanged.
BARS_ROUND_TRIP_SQL = "SELECT " + ", ".join(schemas.BAR_COLUMNS) + " FROM daily_bars"
