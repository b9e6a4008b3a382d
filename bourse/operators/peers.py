"""For each stock, the one of its industry whose monthly changes moved most like its own.

Stocks are compared in pairs of blocks: two matrices of monthly changes, whose
products give the correlations of all pairs at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.blocks import block_pairs, sides_of
from bourse.operators.monthly import month_changes
from bourse.session import reliable_checkpoint

BLOCK_STOCKS = 500
MIN_MONTHS = 12
PLACES = 4
MEMBER = ["sector", "industry", "ticker"]


def correlations(changes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``changes`` with each row of ``others``, and the number of months both have.

    Missing changes are NaN. So is the correlation where there are fewer than
    ``MIN_MONTHS`` common months or one side's changes are all equal there.
    """
    sides = []
    for side in (changes, others):
        known = ~np.isnan(side)
        mean = np.where(known, side, 0).sum(axis=1, keepdims=True) / np.maximum(known.sum(axis=1, keepdims=True), 1)
        sides.append((np.where(known, side - mean, 0), known.astype(float)))
    (x, in_x), (y, in_y) = sides
    months = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    squares_x, squares_y = months * (x**2 @ in_y.T), months * (in_x @ (y**2).T)
    spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (months * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    found[months < MIN_MONTHS] = np.nan
    # Where hardly any spread is left, the sums can't tell equal changes from nearly equal ones.
    unclear = (months >= MIN_MONTHS) & ((spread_x <= 1e-8 * squares_x) | (spread_y <= 1e-8 * squares_y))
    for i, j in zip(*np.nonzero(unclear)):
        common = ~np.isnan(changes[i]) & ~np.isnan(others[j])
        a, b = changes[i][common], others[j][common]
        found[i, j] = np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return found, months.astype(np.int32)


def _best_in_blocks(table: pa.Table) -> pa.Table:
    """The best peer of each stock among the stocks of the other block, or of its own if there is just one."""
    table = table.sort_by("ticker")
    tickers = np.array(table["ticker"].to_pylist(), object)
    lists = table["changes"].combine_chunks()
    months, values = lists.flatten().field("month").to_numpy(), lists.flatten().field("change").to_numpy()
    matrix = np.full((len(tickers), np.ptp(months) + 1), np.nan)
    matrix[np.repeat(np.arange(len(tickers)), lists.value_lengths().to_numpy()), months - months.min()] = values
    rows = []
    for own, other in sides_of(table):
        found, common = correlations(matrix[own], matrix[other])
        found[own[:, None] == other] = np.nan
        found = np.where(np.isnan(found), -np.inf, np.round(found, PLACES))
        best = found.argmax(axis=1)  # the first one, so the smallest ticker of those with the same correlation
        rows += [(tickers[own[i]], tickers[other[k]], found[i, k] + 0.0, common[i, k]) for i, k in enumerate(best) if found[i, k] > -np.inf]
    named = [pa.array([table[c][0].as_py()] * len(rows), pa.string()) for c in ("sector", "industry")]
    types = [pa.string(), pa.string(), pa.float64(), pa.int32()]
    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
    return pa.table([*named, *columns], [*MEMBER, "peer", "correlation", "months"])


def closest_industry_peer(bars: DataFrame, block_stocks: int = BLOCK_STOCKS) -> DataFrame:
    """One row per (sector, industry, ticker) that can be compared: ``peer``, ``correlation`` and ``months``.

    The correlation is that of the monthly percent changes in the months that both
    stocks have, at least 12, to 4 places. The greatest one wins, on a tie the
    smallest ticker. Bars without an industry are left out; a null sector is one of
    its own. Repeated bars and company names don't matter.
    """
    changes = month_changes(bars.where("industry is not null"), MEMBER)
    series = reliable_checkpoint(changes.groupBy(*MEMBER).agg(F.collect_list(F.struct("month", "change")).alias("changes")))
    found = block_pairs(series, ["sector", "industry"], "ticker", block_stocks).applyInArrow(
        _best_in_blocks, "sector string, industry string, ticker string, peer string, correlation double, months int"
    )
    best = F.min(F.struct((-F.col("correlation")).alias("_order"), "peer", "correlation", "months")).alias("_best")
    return found.groupBy(*MEMBER).agg(best).select(*MEMBER, "_best.peer", "_best.correlation", "_best.months")
