"""Groups of companies whose yearly trends matched.

A company is a distinct (ticker, name). Its trend for a year is the 2-place
percent change rounded again to a whole percent, halves to even. A
signature is a run of (year, trend) pairs; companies sharing a signature
form a group. Groups are found by aggregating on the signature, never by
comparing companies pairwise.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.numeric import whole_trend
from bourse.operators.yearly import annual_trend
from bourse.session import reliable_checkpoint

COMPANY = ["ticker", "name"]


def yearly_trends(bars: DataFrame, since: int | None = None) -> DataFrame:
    """One row per (ticker, name, year) with ``pct_change`` and ``trend``.

    ``since`` keeps bars dated on or after 1 January of that year; the filter
    is on ``date`` so it reaches the parquet scan.
    """
    if since is not None:
        bars = bars.where(F.col("date") >= F.lit(datetime.date(since, 1, 1)))
    return with_trend(annual_trend(bars).select(*COMPANY, "year", "pct_change"))


def with_trend(years: DataFrame, pct: str = "pct_change") -> DataFrame:
    """Add ``trend``: the 2-place change rounded again to a whole percent, halves to even."""
    return years.withColumn("trend", whole_trend(F.col(pct)))


def signature_columns(length: int) -> list[str]:
    cols = []
    for i in range(1, length + 1):
        cols += [f"year{i}", f"trend{i}"]
    return cols


def trend_windows(trends: DataFrame, length: int = 3, consecutive: bool = False) -> DataFrame:
    """Slide over each company's observed years and emit one signature per position.

    A company with n observed years gives n - length + 1 windows. Windows
    holding a null trend are dropped; with ``consecutive`` the years must
    also follow each other without a gap.
    """
    w = Window.partitionBy(*COMPANY).orderBy("year")
    cols = []
    for i in range(length):
        year = F.col("year") if i == 0 else F.lead("year", i).over(w)
        trend = F.col("trend") if i == 0 else F.lead("trend", i).over(w)
        cols += [year.alias(f"year{i + 1}"), trend.alias(f"trend{i + 1}")]
    windows = trends.select(*COMPANY, *cols)
    keep = F.lit(True)
    for i in range(1, length + 1):
        keep = keep & F.col(f"year{i}").isNotNull() & F.col(f"trend{i}").isNotNull()
        if consecutive and i > 1:
            keep = keep & (F.col(f"year{i}") == F.col("year1") + (i - 1))
    return windows.where(keep)


def group_by_signature(windows: DataFrame, signature, min_size: int = 2) -> DataFrame:
    """Members of each signature, sorted by ticker then name; groups of one dropped.

    Tickers and names come from one sorted list of structs, so they stay
    aligned by position.
    """
    signature = list(signature)
    return (
        windows.groupBy(*signature)
        .agg(F.sort_array(F.collect_list(F.struct(*COMPANY))).alias("_members"))
        .where(F.size("_members") >= min_size)
        .select(
            *signature,
            F.col("_members.ticker").alias("tickers"),
            F.col("_members.name").alias("names"),
        )
    )


def three_year_trend(bars: DataFrame) -> DataFrame:
    """Groups whose trends matched over three successive observed years, gaps allowed."""
    windows = trend_windows(yearly_trends(bars), 3, consecutive=False)
    return group_by_signature(windows, signature_columns(3))


def consecutive_trend_groups(bars: DataFrame, since: int = 2000, length: int = 3) -> DataFrame:
    """Groups with the same trend for ``length`` consecutive calendar years from ``since``."""
    windows = trend_windows(yearly_trends(bars, since), length, consecutive=True)
    return group_by_signature(windows, signature_columns(length))


def trend_segments(trends: DataFrame) -> DataFrame:
    """Each company's maximal spans of consecutive years with a known trend.

    Consecutive years share ``year - row_number``; one row per span with the
    trends as a list in year order.
    """
    known = trends.where(F.col("trend").isNotNull())
    w = Window.partitionBy(*COMPANY).orderBy("year")
    return (
        known.withColumn("_span", F.col("year") - F.row_number().over(w))
        .groupBy(*COMPANY, "_span")
        .agg(F.min("year").alias("start_year"), F.sort_array(F.collect_list(F.struct("year", "trend"))).alias("_years"))
        .select(*COMPANY, "start_year", F.col("_years.trend").alias("trends"))
    )


def maximal_trend_runs(bars: DataFrame, since: int = 2000, min_years: int = 3) -> DataFrame:
    """Groups sharing one trend sequence over a maximal run of consecutive years.

    A run is a span of at least ``min_years`` consecutive years from
    ``since`` and a trend per year; its group is every company with exactly
    those trends in those years. A run is reported when its group has two or
    more companies and extending the span by a year on either side would lose
    at least one of them. A longer run of a smaller group is its own row, so
    one company can be in several rows.

    Every sub-span of every company's spans is a candidate key
    ``(start, end, trends)``; one aggregation gathers the sorted members of
    each key (a list bounded by the companies that share it). A key is not
    maximal when a key one year longer has as many members, which is an
    equi-join from each longer key to its two shorter parents.

    The groups are checkpointed, so spans are expanded and members gathered once.
    """
    segments = trend_segments(yearly_trends(bars, since))
    n = F.size("trends")
    spans = (
        segments.where(n >= min_years)
        .withColumn("_i", F.explode(F.sequence(F.lit(0), n - min_years)))
        .withColumn("_j", F.explode(F.sequence(F.col("_i") + (min_years - 1), n - 1)))
        .select(
            *COMPANY,
            (F.col("start_year") + F.col("_i")).cast("int").alias("start_year"),
            (F.col("start_year") + F.col("_j")).cast("int").alias("end_year"),
            F.slice("trends", F.col("_i") + 1, F.col("_j") - F.col("_i") + 1).alias("trends"),
        )
        .withColumn("_key", F.array_join(F.col("trends").cast("array<string>"), ","))
    )
    key = ["start_year", "end_year", "_key"]
    groups = (
        spans.groupBy(*key)
        .agg(
            F.first("trends").alias("trends"),
            F.sort_array(F.collect_list(F.struct(*COMPANY))).alias("_members"),
        )
        .withColumn("_n", F.size("_members"))
        .where(F.col("_n") >= 2)
    )
    groups = reliable_checkpoint(groups)
    longer = groups.where(F.col("end_year") - F.col("start_year") + 1 > min_years)
    # The parent without the first year and the parent without the last year.
    parents = longer.select(
        (F.col("start_year") + 1).alias("start_year"),
        "end_year",
        F.regexp_replace("_key", r"^[^,]*,", "").alias("_key"),
        "_n",
    ).unionByName(
        longer.select(
            "start_year",
            (F.col("end_year") - 1).alias("end_year"),
            F.regexp_replace("_key", r",[^,]*$", "").alias("_key"),
            "_n",
        )
    )
    return groups.join(parents, [*key, "_n"], "left_anti").select(
        "start_year",
        "end_year",
        (F.col("end_year") - F.col("start_year") + 1).cast("int").alias("years"),
        "trends",
        F.col("_members.ticker").alias("tickers"),
        F.col("_members.name").alias("names"),
    )
