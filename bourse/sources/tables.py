"""Readers for the four inputs of the library.

A data folder holds one parquet table per input: ``daily_bars`` (merged,
typed bars), ``price_rows`` and ``listings`` (raw text as read from the price
and company CSV files) and ``bar_lines`` (one raw line of the headerless bars
file per row). The raw inputs can also be read from CSV files directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import schemas
from bourse.functions.text import null_if_na


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged bars, columns in the declared order."""
    return read_table(spark, data_dir, "daily_bars").select(*schemas.BAR_COLUMNS)


def null_na_tokens(df: DataFrame, tokens=None) -> DataFrame:
    """Turn every whole-value NA token into null, in every column."""
    return df.select(*[null_if_na(F.col(c), tokens).alias(c) for c in df.columns])


def read_raw_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a raw CSV file by its header with every column as text.

    No type inference and no trimming: each value passes as written, quoted
    fields lose their quotes and doubled quotes become one. The header names
    the columns; ``columns`` picks and orders them.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(path)
    )
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def _raw_source(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select(*[F.col(c).cast("string").alias(c) for c in columns])
    return read_raw_csv(spark, path, columns)


def read_raw_prices(spark: SparkSession, path: str, tokens=None) -> DataFrame:
    """Raw price rows as text with NA tokens turned into nulls.

    ``path`` is a CSV file or folder with a header, or a parquet table of the
    same text columns.
    """
    return null_na_tokens(_raw_source(spark, path, schemas.PRICE_COLUMNS), tokens)


def read_raw_listings(spark: SparkSession, path: str, tokens=None) -> DataFrame:
    """Raw company rows as text with NA tokens turned into nulls."""
    return null_na_tokens(_raw_source(spark, path, schemas.COMPANY_COLUMNS), tokens)


def raw_prices_path(data_dir: str) -> str:
    return table_path(data_dir, "price_rows")


def raw_listings_path(data_dir: str) -> str:
    return table_path(data_dir, "listings")
