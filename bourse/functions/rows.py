"""Keeping or dropping rows on a condition computed from parsed values.

A plain ``filter`` over parsed columns is pushed below the projection that
parses them, and the optimizer then substitutes every parsed column into the
condition: a regular expression, a cast or a CSV parse runs once per mention
instead of once per row. ``keep_rows`` computes the values and the condition
together in one projection (where common subexpressions are shared) and
expands the kept rows with ``inline`` over a zero- or one-element array, which
the optimizer does not push through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_rows(df: DataFrame, row: Column, keep: Column) -> DataFrame:
    """The fields of the struct ``row`` as columns, for the rows where ``keep`` is true."""
    staged = df.select(row.alias("_row"), keep.alias("_keep"))
    empty = F.array().cast(T.ArrayType(staged.schema["_row"].dataType))
    return staged.select(F.inline(F.when(F.col("_keep"), F.array("_row")).otherwise(empty)))
