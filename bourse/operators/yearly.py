"""Per stock and year statistics over daily bars.

Every report starts from one aggregate per group and calendar year. The
first and last close of a group come from the minimum and maximum of
``struct(date, close)``: the earliest date wins, and on a repeated date the
smallest close (for the first) or the largest close (for the last). That is
exact without de-duplicating and without a window, so each report needs one
shuffle of partial aggregates instead of shuffling every bar into a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.numeric import pct_change, round2
from bourse.operators.joins import join_measured
from bourse.session import reliable_checkpoint


def year_of(date: Column) -> Column:
    return F.year(date).cast("int")


def with_year(bars: DataFrame) -> DataFrame:
    """Add the calendar year of ``date`` as an int column ``year``."""
    return bars.withColumn("year", year_of(F.col("date")))


def endpoint_aggregates() -> list[Column]:
    """Aggregates holding the year's first and last (date, close)."""
    return [
        F.min(F.struct("date", "close")).alias("_first"),
        F.max(F.struct("date", "close")).alias("_last"),
    ]


def endpoint_columns() -> list[Column]:
    return [F.col("_first.close").alias("first_close"), F.col("_last.close").alias("last_close")]


def year_endpoints(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """First and last close per ``keys`` and calendar year."""
    keys = list(keys)
    return (
        bars.groupBy(*keys, year_of(F.col("date")).alias("year"))
        .agg(*endpoint_aggregates())
        .select(*keys, "year", *endpoint_columns())
    )


def _per_year(bars: DataFrame, keys, aggregates, columns) -> DataFrame:
    keys = list(keys)
    return bars.groupBy(*keys, year_of(F.col("date")).alias("year")).agg(*aggregates).select(*keys, "year", *columns)


def year_price_range(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """Lowest low and highest high per ``keys`` and year, to 2 places."""
    return _per_year(
        bars,
        keys,
        [F.min("low").alias("_low"), F.max("high").alias("_high")],
        [round2(F.col("_low")).alias("min_low"), round2(F.col("_high")).alias("max_high")],
    )


def year_mean_volume(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """Mean daily volume per ``keys`` and year, to 2 places; repeated bars count."""
    return _per_year(bars, keys, [F.avg("volume").alias("_v")], [round2(F.col("_v")).alias("mean_volume")])


def year_total_volume(bars: DataFrame, keys=("ticker",)) -> DataFrame:
    """Total volume per ``keys`` and year."""
    return _per_year(bars, keys, [F.sum("volume").alias("total_volume")], ["total_volume"])


def year_attributes(bars: DataFrame) -> DataFrame:
    """One name, sector and industry per ticker-year: those of its earliest bar.

    Ties on the earliest date take the smallest (name, sector, industry).
    """
    return _per_year(
        bars,
        ["ticker"],
        [F.min(F.struct("date", "name", "sector", "industry")).alias("_a")],
        [F.col("_a.name").alias("name"), F.col("_a.sector").alias("sector"), F.col("_a.industry").alias("industry")],
    )


def ticker_year_attributes(bars: DataFrame) -> DataFrame:
    """``year_attributes`` with how many names and how many (sector, industry) pairs the year's bars have.

    Both counts are 1 when the stock kept its name and industry all year.
    """
    return _per_year(
        bars,
        ["ticker"],
        [
            F.min(F.struct("date", "name", "sector", "industry")).alias("_a"),
            F.size(F.collect_set("name")).cast("bigint").alias("names"),
            F.size(F.collect_set(F.struct("sector", "industry"))).cast("bigint").alias("industries"),
        ],
        [F.col(f"_a.{c}").alias(c) for c in ("name", "sector", "industry")] + [F.col("names"), F.col("industries")],
    )


def annual_risk(bars: DataFrame) -> DataFrame:
    """Per (ticker, name, year): trading days, volatility of the daily changes and the deepest fall.

    A day's close is its largest one. Changes from a close of 0 or less don't
    count. The windows hold the days of one stock and year.
    """
    days = bars.groupBy("ticker", "name", year_of(F.col("date")).alias("year"), "date").agg(F.max("close").alias("close"))
    in_order = Window.partitionBy("ticker", "name", "year").orderBy("date")
    before = F.lag("close").over(in_order)
    earlier, above_zero = in_order.rowsBetween(Window.unboundedPreceding, -1), F.when(F.col("close") > 0, F.col("close"))
    # The deepest fall to a close is that from the highest one before; to a negative close, from the lowest.
    start = F.when(F.col("close") < 0, F.min(above_zero).over(earlier)).otherwise(F.max(above_zero).over(earlier))
    change = lambda earlier: F.when(earlier > 0, (F.col("close") - earlier) / earlier * 100)
    moves = days.select("ticker", "name", "year", change(before).alias("change"), change(start).alias("fall"))
    return moves.groupBy("ticker", "name", "year").agg(
        F.count(F.lit(1)).cast("int").alias("trading_days"),
        round2(F.when(F.count("change") > 1, F.stddev_samp("change"))).alias("volatility"),
        round2(F.least(F.coalesce(F.min("fall"), F.lit(0.0)), F.lit(0.0))).alias("worst_fall"),
    )


def trend_persistence(years: DataFrame) -> DataFrame:
    """How each fifth of the stocks, by their change of the year before, did in a year.

    ``years`` has the columns of ``annual_trend``. Fifth 1 holds the weakest
    stocks of the year before and ties share a fifth. Stocks with equal changes
    are counted first, so only the different changes of a year are put in order.
    """
    changes = years.where("pct_change is not null").select("ticker", "name", "year", "pct_change")
    earlier = changes.select("ticker", "name", (F.col("year") + 1).alias("year"), F.col("pct_change").alias("before"))
    pairs = reliable_checkpoint(changes.join(earlier, ["ticker", "name", "year"]))
    in_year = Window.partitionBy("year")
    smaller = in_year.orderBy("before").rowsBetween(Window.unboundedPreceding, -1)
    below, stocks = F.coalesce(F.sum("ties").over(smaller), F.lit(0)), F.sum("ties").over(in_year)
    values = pairs.groupBy("year", "before").agg(F.count(F.lit(1)).alias("ties"))
    fifth_of = values.select("year", "before", (1 + F.floor(5 * below / stocks)).cast("int").alias("fifth"))
    return join_measured(pairs, fifth_of, ["year", "before"]).groupBy("year", "fifth").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.median("pct_change").alias("median_change"),
        F.count_if(F.col("pct_change") > 0).alias("risers"),
    )


def with_pct_change(years: DataFrame, first: str = "first_close", last: str = "last_close") -> DataFrame:
    """Add ``pct_change`` from a first and a last close column."""
    return years.withColumn("pct_change", pct_change(F.col(first), F.col(last)))


def attach_year_endpoints(bars: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Join each (ticker, year) endpoint row back onto the bars of that year.

    ``endpoints`` has one row per (ticker, year). It is broadcast when it
    measures small, else shuffle-joined with skew splitting.
    """
    return join_measured(with_year(bars), endpoints, ["ticker", "year"], "inner")


def annual_trend(bars: DataFrame) -> DataFrame:
    """One row per (ticker, name, year): change, lowest low, highest high, mean volume.

    Every bar counts, repeats included. The change runs from the year's first
    to its last close, so a year with a single bar gives 0.
    """
    return (
        bars.groupBy("ticker", "name", year_of(F.col("date")).alias("year"))
        .agg(
            *endpoint_aggregates(),
            F.min("low").alias("_low"),
            F.max("high").alias("_high"),
            F.avg("volume").alias("_volume"),
        )
        .select(
            "ticker",
            "name",
            "year",
            pct_change(F.col("_first.close"), F.col("_last.close")).alias("pct_change"),
            round2(F.col("_low")).alias("min_low"),
            round2(F.col("_high")).alias("max_high"),
            round2(F.col("_volume")).alias("mean_volume"),
        )
    )


def ticker_years(bars: DataFrame, keys=("ticker", "sector", "industry")) -> DataFrame:
    """One row per ``keys`` and year: first and last close, change, total volume.

    This is the shared input of the industry, sector and trend reports. Null
    sectors and industries are kept as part of the key.
    """
    keys = list(keys)
    return (
        bars.groupBy(*keys, year_of(F.col("date")).alias("year"))
        .agg(*endpoint_aggregates(), F.sum("volume").alias("total_volume"))
        .select(
            *keys,
            "year",
            *endpoint_columns(),
            pct_change(F.col("_first.close"), F.col("_last.close")).alias("pct_change"),
            "total_volume",
        )
    )


def collect_year_series(rows: DataFrame, keys, fields) -> DataFrame:
    """Per ``keys``: the rows' ``fields`` as one list of structs in year order."""
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("year", *fields))).alias("history")
    )


def stock_history(bars: DataFrame) -> DataFrame:
    """One row per (ticker, name) with its yearly statistics as a list in year order."""
    yearly = annual_trend(bars)
    return collect_year_series(
        yearly, ["ticker", "name"], ["pct_change", "min_low", "max_high", "mean_volume"]
    )


def bars_with_year_endpoints(bars: DataFrame) -> DataFrame:
    """Every bar with the first and last close of its (ticker, year).

    The endpoints are aggregated with partial aggregation and joined back.
    The endpoint table has one row per ticker-year, so it is broadcast only
    when it measures small; otherwise a shuffle join with skew splitting
    spreads a hot ticker over several tasks. A window over (ticker, year)
    would instead send every bar of a hot ticker-year to one task.
    """
    endpoints = year_endpoints(bars, ["ticker"])
    return attach_year_endpoints(bars, endpoints).select(*bars.columns, "year", "first_close", "last_close")


def year_window() -> Window:
    return Window.partitionBy("ticker", "year").orderBy("date", "close")


def with_first_close(bars: DataFrame) -> DataFrame:
    """Window form: the year's first close on every bar (smallest close on a tied date).

    The window sends every bar of a (ticker, year) to one task; on data where
    one ticker holds a large share of the bars prefer
    ``bars_with_year_endpoints``, which aggregates first and joins back.
    """
    return with_year(bars).withColumn("first_close", F.first("close").over(year_window()))


def with_last_close(bars: DataFrame, frame: str = "full") -> DataFrame:
    """Window form: the year's last close on every bar.

    ``frame="full"`` looks at the whole year; ``frame="running"`` uses the
    default running frame and so returns the close of the current row's
    date, which is rarely what a report wants. Like ``with_first_close``, it
    puts a whole (ticker, year) in one task.
    """
    w = year_window()
    if frame == "full":
        w = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    elif frame != "running":
        raise ValueError("frame must be 'full' or 'running'")
    return with_year(bars).withColumn("last_close", F.last("close").over(w))


def ticker_year_coverage(bars: DataFrame) -> DataFrame:
    """Per (ticker, name): first and last year, years with bars, years missing between, bars.

    One aggregation; the set of years a stock traded holds at most a few
    dozen values, and partial aggregation keeps one row per stock and task.
    """
    year = year_of(F.col("date"))
    return (
        bars.groupBy("ticker", "name")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.size(F.collect_set(year)).alias("years"),
            F.count(F.lit(1)).alias("bars"),
        )
        .select(
            "ticker",
            "name",
            "first_year",
            "last_year",
            "years",
            (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("int").alias("missing_years"),
            "bars",
        )
    )


def duplicate_bar_days(bars: DataFrame) -> DataFrame:
    """Ticker days with two or more bars: how many, distinct closes, distinct names.

    One aggregation on (ticker, date). Map-side partial aggregation turns the
    repeats of a day within a task into one row holding a count and the sets
    of its closes and names, so a ticker whose days repeat many times sends
    one small row per day and task through the shuffle. The sets hold the
    distinct values of a single day.
    """
    return (
        bars.groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.size(F.collect_set("close")).cast("bigint").alias("closes"),
            F.size(F.collect_set("name")).cast("bigint").alias("names"),
        )
        .where(F.col("bars") >= 2)
    )
