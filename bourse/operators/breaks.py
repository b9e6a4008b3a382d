"""Finds the months in which a stock's price trend changed.

A stock's monthly changes are cut into stretches so that the changes of each lie
close to their mean, at a price for every cut. The cheapest way to cut the first
``n`` changes extends that of fewer, so it is found from left to right.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.monthly import first_day, month_closes

MIN_STRETCH = 12


def cut_stretches(changes: np.ndarray, shortest: int = MIN_STRETCH) -> list[int]:
    """Where the later stretches start, at the least possible cost.

    The cost is the squared differences from each stretch's mean, plus
    ``2 * ln(n)`` times the variance of all ``n`` changes for each cut.
    """
    n = len(changes)
    if n < 2 * shortest or np.ptp(changes) == 0:
        return []
    centred = changes - changes.mean()
    price = 2 * math.log(n) * centred.var()
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    costs, cuts = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    costs[0] = -price
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = costs[starts] + spread + price
        cuts[end] = total.argmin()
        costs[end] = total[cuts[end]]
    found, end = [], cuts[n]
    while end:
        found.append(int(end))
        end = cuts[end]
    return found[::-1]


def _breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for ticker, series in zip(batch.column(0).to_pylist(), batch.column(1)):
            months, changes = (series.values.field(k).to_numpy() for k in ("month", "change"))
            cuts = cut_stretches(changes)
            borders = [0, *cuts, len(changes)]
            means = [float(changes[a:b].mean()) for a, b in zip(borders, borders[1:])] if cuts else []
            rows += [(ticker, int(months[cut]), *pair) for cut, pair in zip(cuts, zip(means, means[1:]))]
        types = {"ticker": pa.string(), "number": pa.int32(), "mean_before": pa.float64(), "mean_after": pa.float64()}
        yield pa.record_batch([pa.array([row[k] for row in rows], t) for k, t in enumerate(types.values())], list(types))


def trend_breaks(bars: DataFrame) -> DataFrame:
    """One row per ticker and cut: ``month``, the first day of the month that opens the later stretch, and both means.

    Changes run from each monthly close to the next one, even across months
    without bars. Closes not above 0 are ignored. Stretches have 12 changes at least.
    """
    months = month_closes(bars.where("close > 0"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("month"))
    changes = months.select("ticker", F.struct("month", ((F.col("close") - before) / before * 100).alias("change")).alias("value"))
    series = changes.where("value.change is not null").groupBy("ticker").agg(F.sort_array(F.collect_list("value")).alias("series"))
    found = series.mapInArrow(_breaks, "ticker string, number int, mean_before double, mean_after double")
    return found.select("ticker", first_day(F.col("number")).alias("month"), "mean_before", "mean_after")
