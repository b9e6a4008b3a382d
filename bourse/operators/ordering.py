"""Report orderings and column layouts.

Sorting is always the last step of a report: a global sort range-partitions
its input, so it is applied only where a written report needs an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_annual_report(df: DataFrame, by: str = "year") -> DataFrame:
    """By year, then ticker and name; or by ticker, name and year."""
    if by == "year":
        return df.orderBy("year", "ticker", "name")
    if by == "ticker":
        return df.orderBy("ticker", "name", "year")
    raise ValueError("by must be 'year' or 'ticker'")


def sort_industry_report(df: DataFrame, by: str = "year", change: str = "industry_pct_change") -> DataFrame:
    """Industry report order; nulls first in every key.

    ``by="year"``: year, sector, change descending, industry.
    ``by="sector"``: sector, change descending, industry, year.
    ``by="change"``: change descending, sector, industry, year descending.
    """
    desc = F.col(change).desc_nulls_first()
    if by == "year":
        return df.orderBy(F.col("year").asc_nulls_first(), F.col("sector").asc_nulls_first(), desc, F.col("industry").asc_nulls_first())
    if by == "sector":
        return df.orderBy(F.col("sector").asc_nulls_first(), desc, F.col("industry").asc_nulls_first(), "year")
    if by == "change":
        return df.orderBy(desc, F.col("sector").asc_nulls_first(), F.col("industry").asc_nulls_first(), F.col("year").desc())
    raise ValueError("by must be 'year', 'sector' or 'change'")


def sort_trend_groups(df: DataFrame, length: int = 3) -> DataFrame:
    """By first year, first trend descending, then the rest of the signature ascending."""
    rest = []
    for i in range(2, length + 1):
        rest += [f"year{i}", f"trend{i}"]
    return df.orderBy("year1", F.desc("trend1"), *rest)


def select_report_columns(df: DataFrame, columns) -> DataFrame:
    """Pick, rename and order report columns.

    ``columns`` is a list of names or ``(source, alias)`` pairs; a source
    ending in ``.*`` flattens a struct.
    """
    cols = []
    for c in columns:
        if isinstance(c, tuple):
            cols.append(F.col(c[0]).alias(c[1]))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
