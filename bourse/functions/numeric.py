"""Arithmetic shared by the reports: rounding, percent change and trend buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(value: Column) -> Column:
    """Round a double to 2 places, halves away from zero.

    The rounding is done on ``value * 100`` as a binary double, the way most
    SQL engines round doubles, so reports agree across engines. Adding 0.0
    turns a negative zero into a plain zero.
    """
    return F.round(value * 100, 0) / 100 + F.lit(0.0)


def pct_change(first: Column, last: Column) -> Column:
    """Percent change ``(last - first) / first * 100`` to 2 places.

    Null when ``first`` is zero or null: a listing that starts at a price of
    zero has no defined relative change.
    """
    return F.when(first != 0, round2((last - first) / first * 100))


def whole_trend(pct: Column) -> Column:
    """Bucket a 2-place percent change to a whole percent, halves to even.

    The change is rounded twice (2 places first, then to an integer), so
    1.496 becomes 1.5 and then 2, while 2.5 becomes 2 and 3.5 becomes 4.
    """
    return F.bround(pct, 0).cast("long")
