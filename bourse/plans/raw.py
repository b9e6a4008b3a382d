"""Jobs over the raw price and company files: reading, cleaning, merging, auditing.

The ``run_*`` functions take explicit input and output paths; the others
take a SparkSession and a data folder holding ``price_rows.parquet`` and
``listings.parquet`` (the raw files as text columns).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from bourse import schemas
from bourse.operators import cleaning, industry, suspects, trends, yearly
from bourse.plans.reports import ANNUAL_TREND_SQL, CONSECUTIVE_TREND_GROUPS_SQL, INDUSTRY_ANNUAL_TREND_SQL
from bourse.session import fresh_folder
from bourse.sources import tables

log = logging.getLogger(__name__)


def read_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price rows as text, NA tokens turned into nulls."""
    return tables.read_raw_prices(spark, tables.raw_prices_path(data_dir))


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw company rows as text, NA tokens turned into nulls."""
    return tables.read_raw_listings(spark, tables.raw_listings_path(data_dir))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price rows, typed."""
    return cleaning.clean_prices(read_raw_prices(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows with a ticker, exchange and name."""
    return cleaning.clean_listings(read_raw_listings(spark, data_dir))


def rejected_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price rows that cleaning removes, as they arrived."""
    raw = spark.read.parquet(tables.raw_prices_path(data_dir)).select(*schemas.PRICE_COLUMNS)
    return cleaning.rejected_price_rows(raw)


def suspect_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean price rows that can hardly be right, with the reasons."""
    return suspects.suspect_price_rows(clean_prices(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and rows read, per raw input."""
    return cleaning.cleaning_audit(read_raw_prices(spark, data_dir), read_raw_listings(spark, data_dir))


def keep_listed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean price rows whose ticker has a valid company row."""
    return cleaning.keep_listed_tickers(clean_prices(spark, data_dir), read_raw_listings(spark, data_dir))


def unlisted_price_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers of clean price rows that no valid company row names."""
    return cleaning.unlisted_price_tickers(clean_prices(spark, data_dir), read_raw_listings(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with more than one valid company row."""
    return cleaning.duplicate_listings(read_raw_listings(spark, data_dir))


@dataclass
class MergeResult:
    """Output of a cleaning run: the bars table and the audit, both read back."""

    bars: DataFrame
    audit: DataFrame
    bars_path: str
    audit_path: str


def run_clean_and_merge(
    spark: SparkSession, prices_path: str, listings_path: str, out_dir: str, mode: str = "errorifexists"
) -> MergeResult:
    """Clean both raw inputs, merge them and write ``daily_bars`` and ``cleaning_audit``.

    The inputs are CSV files with a header or parquet tables of text
    columns. The bars are written as a parquet table under ``out_dir`` and
    read back, so reports that follow read compact typed columns and do not
    repeat the cleaning. The audit counts are observed during the scans the
    merge does anyway (prices while the bars are written, companies while
    they are materialized for the join); the audit is written next to the
    bars and logged.
    """
    prices = tables.read_raw_prices(spark, prices_path)
    companies = tables.read_raw_listings(spark, listings_path)
    bars_path = f"{out_dir.rstrip('/')}/daily_bars"
    audit_path = f"{out_dir.rstrip('/')}/cleaning_audit"
    observed = {"price_rows": Observation("price_rows"), "listings": Observation("listings")}
    bars = cleaning.clean_and_merge(prices, companies, observed["price_rows"], observed["listings"])
    bars.write.mode(mode).parquet(bars_path)
    if cleaning.clean_listings(companies).isEmpty():
        # Spark skips the scan of the prices when no company is valid, so nothing was observed there.
        counts = [tuple(row) for row in cleaning.cleaning_audit(prices, companies).collect()]
    else:
        counts = [(name, int(o.get["removed"]), int(o.get["total"])) for name, o in observed.items()]
    for name, removed, total in counts:
        log.info("cleaning removed %s of %s rows from %s", removed, total, name)
    audit_schema = "dataset string, removed bigint, total bigint"
    spark.createDataFrame(counts, audit_schema).coalesce(1).write.mode(mode).parquet(audit_path)
    audit = spark.read.schema(audit_schema).parquet(audit_path)
    return MergeResult(spark.read.parquet(bars_path), audit, bars_path, audit_path)


def _merge_into_fresh_folder(spark: SparkSession, data_dir: str, purpose: str) -> MergeResult:
    return run_clean_and_merge(
        spark,
        tables.raw_prices_path(data_dir),
        tables.raw_listings_path(data_dir),
        fresh_folder(spark, purpose),
    )


def clean_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily bars from the raw files, written as a table and read back."""
    return _merge_into_fresh_folder(spark, data_dir, "clean-and-merge").bars


def annual_trend_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge the raw files, then the per stock and year report."""
    return yearly.annual_trend(_merge_into_fresh_folder(spark, data_dir, "annual-from-raw").bars)


def industry_trend_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge the raw files, then the per industry and year report."""
    return industry.industry_annual_trend(_merge_into_fresh_folder(spark, data_dir, "industry-from-raw").bars)


def trend_groups_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge the raw files, then groups with equal trends three years from 2000."""
    bars = _merge_into_fresh_folder(spark, data_dir, "trend-groups-from-raw").bars
    return trends.consecutive_trend_groups(bars, since=2000, length=3)


# Expected-result SQL (DuckDB dialect) over views ``price_rows`` and ``listings``.
# Dates are checked by rebuilding a zero-padded ISO text and casting it.

NA_TOKENS_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)
_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN {NA_TOKENS_SQL} THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_DECIMAL_RE}') AND isfinite(TRY_CAST({c} AS DOUBLE)) "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST("
        f"split_part({c}, '-', 1) || '-' || lpad(split_part({c}, '-', 2), 2, '0') || '-' || "
        f"lpad(split_part({c}, '-', 3), 2, '0') AS DATE) END"
    )


RAW_PRICES_SQL = "SELECT " + ", ".join(f"{_na(c)} AS {c}" for c in schemas.PRICE_COLUMNS) + " FROM price_rows"
RAW_LISTINGS_SQL = "SELECT " + ", ".join(f"{_na(c)} AS {c}" for c in schemas.COMPANY_COLUMNS) + " FROM listings"

PARSED_PRICES_SQL = f"""
SELECT r.*, ticker AS t_ticker, {_num("open")} AS t_open, {_num("close")} AS t_close,
       {_num("adj_close")} AS t_adj_close, {_num("low")} AS t_low, {_num("high")} AS t_high,
       {_num("volume")} AS t_volume_num, {_date("date")} AS t_date
FROM ({RAW_PRICES_SQL}) r
"""

VALID_PRICE_SQL = """coalesce(
  t_ticker IS NOT NULL AND t_adj_close IS NOT NULL AND t_date IS NOT NULL
  AND t_open >= 0 AND t_close >= 0 AND t_low >= 0 AND t_high >= 0 AND t_volume_num >= 0, FALSE)"""

CLEAN_PRICES_SQL = f"""
SELECT t_ticker AS ticker, t_open AS open, t_close AS close, t_adj_close AS adj_close,
       t_low AS low, t_high AS high, CAST(trunc(t_volume_num) AS BIGINT) AS volume, t_date AS date
FROM ({PARSED_PRICES_SQL}) p WHERE {VALID_PRICE_SQL}
"""

SUSPECT_PRICE_ROWS_SQL = f"""
WITH clean AS (
    {CLEAN_PRICES_SQL}
), days AS (
    SELECT ticker, date, min(close) AS least, max(close) AS greatest FROM clean GROUP BY ALL
), around AS (
    SELECT ticker, date, lag(least) OVER w AS l1, lead(least) OVER w AS l2, lag(greatest) OVER w AS g1, lead(greatest) OVER w AS g2
    FROM days WINDOW w AS (PARTITION BY ticker ORDER BY date)
), judged AS (
    SELECT c.*, list_filter([
        CASE WHEN low > high OR open < low OR open > high OR close < low OR close > high THEN 'range' END,
        CASE WHEN (close > 2 * g1 AND close > 2 * g2) OR (close < l1 / 2 AND close < l2 / 2) THEN 'spike' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM clean c JOIN around USING (ticker, date)
)
SELECT * FROM judged WHERE len(reasons) > 0
"""

CLEAN_LISTINGS_SQL = f"""
SELECT * FROM ({RAW_LISTINGS_SQL}) c
WHERE ticker IS NOT NULL AND exchange IS NOT NULL AND name IS NOT NULL
"""

REJECTED_PRICE_ROWS_SQL = f"""
WITH raw AS (
  SELECT *, {", ".join(f"{_na(c)} AS n_{c}" for c in schemas.PRICE_COLUMNS)} FROM price_rows
), parsed AS (
  SELECT *, n_ticker AS t_ticker, {_num("n_open")} AS t_open, {_num("n_close")} AS t_close,
         {_num("n_adj_close")} AS t_adj_close, {_num("n_low")} AS t_low, {_num("n_high")} AS t_high,
         {_num("n_volume")} AS t_volume_num, {_date("n_date")} AS t_date
  FROM raw
)
SELECT {", ".join(schemas.PRICE_COLUMNS)} FROM parsed WHERE NOT {VALID_PRICE_SQL}
"""

CLEANING_AUDIT_SQL = f"""
SELECT 'price_rows' AS dataset, CAST(count(*) FILTER (WHERE NOT {VALID_PRICE_SQL}) AS BIGINT) AS removed,
       CAST(count(*) AS BIGINT) AS total
FROM ({PARSED_PRICES_SQL}) p
UNION ALL
SELECT 'listings', CAST(count(*) FILTER (WHERE NOT (ticker IS NOT NULL AND exchange IS NOT NULL
       AND name IS NOT NULL)) AS BIGINT), CAST(count(*) AS BIGINT)
FROM ({RAW_LISTINGS_SQL}) c
"""

CLEAN_AND_MERGE_SQL = f"""
SELECT p.*, c.exchange, c.name, c.sector, c.industry
FROM ({CLEAN_PRICES_SQL}) p JOIN ({CLEAN_LISTINGS_SQL}) c ON p.ticker = c.ticker
"""

KEEP_LISTED_TICKERS_SQL = f"""
SELECT * FROM ({CLEAN_PRICES_SQL}) p
WHERE p.ticker IN (SELECT ticker FROM ({CLEAN_LISTINGS_SQL}) c)
"""

UNLISTED_PRICE_TICKERS_SQL = f"""
SELECT ticker, CAST(count(*) AS BIGINT) AS price_rows, min(date) AS first_date, max(date) AS last_date
FROM ({CLEAN_PRICES_SQL}) p
WHERE p.ticker NOT IN (SELECT ticker FROM ({CLEAN_LISTINGS_SQL}) c)
GROUP BY ticker
"""

DUPLICATE_LISTINGS_SQL = f"""
SELECT ticker, CAST(count(*) AS BIGINT) AS rows, list_sort(list(DISTINCT name)) AS names
FROM ({CLEAN_LISTINGS_SQL}) c GROUP BY ticker HAVING count(*) >= 2
"""


def _over_merged_bars(report_sql: str) -> str:
    return f"WITH daily_bars AS ({CLEAN_AND_MERGE_SQL}) SELECT * FROM ({report_sql}) r"


ANNUAL_TREND_FROM_RAW_SQL = _over_merged_bars(ANNUAL_TREND_SQL)
INDUSTRY_TREND_FROM_RAW_SQL = _over_merged_bars(INDUSTRY_ANNUAL_TREND_SQL)
TREND_GROUPS_FROM_RAW_SQL = _over_merged_bars(CONSECUTIVE_TREND_GROUPS_SQL)
