"""Compares every row of a group with every other one, without a task for the whole group or a row for each pair.

A group is cut into blocks of bounded size, and each pair of blocks is looked at
by itself. A row takes part once for each block of its group, and only the best
matches leave a pair of blocks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from bourse.operators.joins import join_measured


def block_pairs(rows: DataFrame, group: list[str], id_col: str, block_rows: int) -> GroupedData:
    """``rows`` grouped by ``group`` and pair of blocks, for a function that gets a table and calls ``sides_of``.

    Null is a value of its own in the columns ``group``. ``id_col`` chooses a row's block.
    """
    sizes = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(
        F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks")
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    placed = join_measured(rows, sizes, same).withColumn("_block", F.pmod(F.xxhash64(id_col), "_blocks").cast("int"))
    paired = placed.select(*rows.columns, "_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
    return paired.groupBy(*group, F.least("_block", "_other").alias("_one"), F.greatest("_block", "_other").alias("_two"))


def sides_of(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """The row numbers to compare: those of one block with those of the other, both ways, or a block with itself."""
    blocks, others = table["_block"].to_numpy(), table["_other"].to_numpy()
    if (blocks == others).all():
        rows = np.arange(len(blocks))
        return [(rows, rows)]
    one, two = (np.flatnonzero(blocks == block) for block in (blocks[0], others[0]))
    return [(one, two), (two, one)] if len(two) else []
