"""Cleaning the raw price and company files and merging them into daily bars.

Inputs are the raw text tables with NA tokens already turned into nulls
(see ``bourse.sources.tables``). A price row is valid when no field is
null, the date is a real ``yyyy-M-d`` calendar date, and open, close, low,
high and volume are finite decimals >= 0; ``adj_close`` only has to be a
finite decimal. A company row is valid when ticker, exchange and name are
present. Nothing is de-duplicated: repeated rows stay, and a ticker with two
company rows pairs each of its prices with both.

Validity is one null-safe boolean per row, so the kept rows, the rejected
rows and the audit counts are three projections of the same expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bourse import schemas
from bourse.functions.rows import keep_rows
from bourse.functions.text import (
    decimal_or_null,
    finite_or_null,
    null_if_na,
    parse_decimal,
    parse_loose_date,
    parse_truncated_long,
)
from bourse.operators.joins import join_measured, materialize_side

NUMBER_FIELDS = ["open", "close", "adj_close", "low", "high"]
NON_NEGATIVE = ["open", "close", "low", "high"]


def typed_price_columns() -> list[Column]:
    """The raw price fields parsed to their types; unparseable fields become null."""
    cols = [F.col("ticker")]
    for c in NUMBER_FIELDS:
        cols.append(parse_decimal(F.col(c)).alias(c))
    cols.append(parse_truncated_long(F.col("volume")).alias("volume"))
    cols.append(parse_loose_date(F.col("date")).alias("date"))
    return cols


def parse_price_fields(prices: DataFrame) -> DataFrame:
    """The raw price columns plus every field parsed once, as ``_n_*`` columns.

    Later projections test and pick these columns instead of parsing again.
    """
    parsed = [decimal_or_null(F.col(c)).alias(f"_n_{c}") for c in NUMBER_FIELDS + ["volume"]]
    parsed.append(parse_truncated_long(F.col("volume")).alias("_n_volume_long"))
    parsed.append(parse_loose_date(F.col("date")).alias("_n_date"))
    return prices.select(*[F.col(c) for c in prices.columns], *parsed)


def price_row_is_valid() -> Column:
    """Never-null validity of a price row, over the columns of ``parse_price_fields``."""
    conditions = [F.col("ticker").isNotNull(), finite_or_null(F.col("_n_adj_close")).isNotNull()]
    for c in NON_NEGATIVE + ["volume"]:
        n = F.col(f"_n_{c}")
        conditions.append((n >= 0) & (n < float("inf")))
    conditions.append(F.col("_n_volume_long").isNotNull())
    conditions.append(F.col("_n_date").isNotNull())
    return F.coalesce(reduce(lambda a, b: a & b, conditions), F.lit(False))


def typed_price_row() -> Column:
    """The typed price row as a struct, over the columns of ``parse_price_fields``."""
    return F.struct(
        F.col("ticker"),
        *[F.col(f"_n_{c}").alias(c) for c in NUMBER_FIELDS],
        F.col("_n_volume_long").alias("volume"),
        F.col("_n_date").alias("date"),
    )


def company_row_is_valid() -> Column:
    return (
        F.col("ticker").isNotNull() & F.col("exchange").isNotNull() & F.col("name").isNotNull()
    )


def drop_incomplete_prices(prices: DataFrame) -> DataFrame:
    """Drop raw price rows with a null in any column, ``adj_close`` included."""
    return prices.na.drop("any", subset=schemas.PRICE_COLUMNS)


def coerce_price_types(prices: DataFrame) -> DataFrame:
    """Parse the raw fields and drop rows where a required field fails to parse."""
    return prices.select(*typed_price_columns()).na.drop("any", subset=schemas.PRICE_COLUMNS)


def drop_negative_prices(prices: DataFrame) -> DataFrame:
    """Keep typed rows whose open, close, low, high and volume are all >= 0."""
    cond = reduce(lambda a, b: a & b, [F.col(c) >= 0 for c in NON_NEGATIVE + ["volume"]])
    return prices.where(cond)


def clean_prices(prices: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Valid raw price rows, typed: prices double, volume bigint, date a date.

    Parsing and validity are one projection, so each field is parsed once.
    With an ``observation``, the rows read (``total``) and removed
    (``removed``) are counted during the same scan, so an audit needs no
    second pass over the input.
    """
    parsed = observe_audit(parse_price_fields(prices), observation, price_row_is_valid())
    return keep_rows(parsed, typed_price_row(), price_row_is_valid())


def rejected_price_rows(raw_text: DataFrame, tokens=None) -> DataFrame:
    """Raw price rows that are not valid, with their original text.

    ``raw_text`` is the input before NA tokens are nulled. Validity is tested
    on the nulled values while the original text is returned, so together
    with ``clean_prices`` the rows account for every input row once.
    """
    nulled = [null_if_na(F.col(c), tokens).alias(c) for c in schemas.PRICE_COLUMNS]
    both = parse_price_fields(raw_text.select(F.struct(*schemas.PRICE_COLUMNS).alias("_raw"), *nulled))
    return keep_rows(both, F.col("_raw"), ~price_row_is_valid())


def drop_incomplete_companies(companies: DataFrame) -> DataFrame:
    """Company rows with a ticker, exchange and name; other columns unchanged."""
    return companies.where(company_row_is_valid())


def clean_listings(companies: DataFrame) -> DataFrame:
    return drop_incomplete_companies(companies).select(*schemas.COMPANY_COLUMNS)


def cleaning_audit(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Rows removed and rows read, per raw input.

    Counted before the merge: valid prices whose ticker has no company are
    not "removed" here; ``unlisted_price_tickers`` reports them.
    """

    def audit(df: DataFrame, name: str, valid: Column) -> DataFrame:
        return (
            df.select(valid.alias("_valid"))
            .agg(F.count_if(~F.col("_valid")).alias("removed"), F.count(F.lit(1)).alias("total"))
            .select(F.lit(name).alias("dataset"), "removed", "total")
        )

    return audit(parse_price_fields(prices), "price_rows", price_row_is_valid()).unionByName(
        audit(companies, "listings", company_row_is_valid())
    )


def keep_listed_tickers(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """Clean price rows whose ticker has a valid company row, without company columns.

    A semi join: a ticker with two company rows still keeps each price once.
    """
    tickers = clean_listings(companies).select("ticker").distinct()
    side, small = materialize_side(tickers)
    if small:
        side = F.broadcast(side)
    return clean.join(side, "ticker", "left_semi")


def observe_audit(df: DataFrame, observation: Observation | None, valid: Column) -> DataFrame:
    """Count rows read (``total``) and invalid (``removed``) while ``df`` is computed."""
    if observation is None:
        return df
    return df.observe(observation, F.count_if(~valid).alias("removed"), F.count(F.lit(1)).alias("total"))


def merge_companies(
    clean: DataFrame, companies: DataFrame, companies_observation: Observation | None = None
) -> DataFrame:
    """Inner join of clean prices with every valid company row of the same ticker."""
    listed = clean_listings(observe_audit(companies, companies_observation, company_row_is_valid()))
    return join_measured(clean, listed, "ticker", "inner").select(*schemas.BAR_COLUMNS)


def clean_and_merge(
    prices: DataFrame,
    companies: DataFrame,
    observation: Observation | None = None,
    companies_observation: Observation | None = None,
) -> DataFrame:
    """Typed daily bars from the raw (NA-nulled) price and company rows.

    Filters and parsing run inside the scan stage; the company side is
    measured and broadcast when small, so the prices are not shuffled.
    The observations collect the audit counts of prices and companies
    during the scans the merge does anyway.
    """
    return merge_companies(clean_prices(prices, observation), companies, companies_observation)


def unlisted_price_tickers(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """Tickers of clean price rows that match no valid company ticker exactly.

    Such rows vanish silently in the merge. Reports how many rows and their
    first and last date.
    """
    tickers = clean_listings(companies).select("ticker").distinct()
    traded = clean.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return traded.join(tickers, "ticker", "left_anti")


def duplicate_listings(companies: DataFrame) -> DataFrame:
    """Tickers with two or more valid company rows, and their distinct names."""
    return (
        clean_listings(companies)
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("rows") >= 2)
    )
