"""For each stock and year, the one whose price curve has the most similar shape.

Two curves of twelve months are matched by time warping: their months are paired
in order so that the paired values are as close as possible, at most
``MONTHS_APART`` apart. All pairs of two blocks of curves are matched at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.blocks import block_pairs, sides_of
from bourse.operators.monthly import month_end_values
from bourse.session import reliable_checkpoint

MONTHS = 12
MONTHS_APART = 2
BLOCK_CURVES = 500
PLACES = 6


def warped_distances(curves: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The distance of each row of ``curves`` to each row of ``others``: the root of the least sum of squared differences."""
    best: dict[tuple[int, int], np.ndarray] = {}
    for i in range(MONTHS):
        for j in range(max(0, i - MONTHS_APART), min(MONTHS, i + MONTHS_APART + 1)):
            cost = (curves[:, i, None] - others[None, :, j]) ** 2
            before = [best[step] for step in ((i - 1, j - 1), (i - 1, j), (i, j - 1)) if step in best]
            best[i, j] = cost + np.minimum.reduce(before) if before else cost
        best = {step: sums for step, sums in best.items() if step[0] == i}
    return np.sqrt(best[MONTHS - 1, MONTHS - 1])


def _nearest_in_blocks(table: pa.Table) -> pa.Table:
    table = table.sort_by("ticker")
    tickers = np.array(table["ticker"].to_pylist(), object)
    curves = table["curve"].combine_chunks().flatten().to_numpy().reshape(-1, MONTHS)
    rows = []
    for own, other in sides_of(table):
        found = np.round(warped_distances(curves[own], curves[other]), PLACES)
        found[own[:, None] == other] = np.inf
        nearest = found.argmin(axis=1)  # the first one, so the smallest ticker of those at the same distance
        rows += [(tickers[own[i]], tickers[other[k]], found[i, k]) for i, k in enumerate(nearest) if found[i, k] < np.inf]
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate([pa.string(), pa.string(), pa.float64()])]
    years = pa.array([table["year"][0].as_py()] * len(rows), pa.int32())
    return pa.table([years, *columns], ["year", "ticker", "peer", "distance"])


def similar_price_curves(bars: DataFrame, block_curves: int = BLOCK_CURVES) -> DataFrame:
    """One row per year and ticker whose curve has another to compare with: ``peer`` and ``distance``, to 6 places.

    A curve has the twelve month-end closes of a year, divided by their mean.
    Tickers with fewer, with all twelve equal or with a mean not above 0 have
    none. On a tie the smallest ticker is the peer.
    """
    values = month_end_values(bars).select("ticker", F.year("month_end").alias("year"), F.struct("month_end", "close").alias("value"))
    years = values.groupBy("year", "ticker").agg(
        F.sort_array(F.collect_list("value"))["close"].alias("closes"), F.avg("value.close").alias("mean")
    )
    whole = (F.size("closes") == MONTHS) & (F.col("mean") > 0) & (F.array_min("closes") < F.array_max("closes"))
    curves = years.where(whole).select("year", "ticker", F.transform("closes", lambda close: close / F.col("mean")).alias("curve"))
    found = block_pairs(reliable_checkpoint(curves), ["year"], "ticker", block_curves).applyInArrow(
        _nearest_in_blocks, "year int, ticker string, peer string, distance double"
    )
    nearest = F.min(F.struct("distance", "peer")).alias("_nearest")
    return found.groupBy("year", "ticker").agg(nearest).select("year", "ticker", "_nearest.peer", "_nearest.distance")
