"""Joins of a large table with a side whose size is not known in advance.

The side is checkpointed to the shared folder, which also cuts its lineage, and
its size is observed during that same job. It is broadcast only when it fits the session's
``spark.sql.autoBroadcastJoinThreshold``; otherwise the join is a shuffle
join and adaptive execution splits skewed keys on the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.session import reliable_checkpoint

_FIXED_WIDTH = 8  # bytes per non-string field, a generous bound for numbers and dates


def _parse_bytes(text: str) -> int:
    text = text.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes; -1 disables broadcasting."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10m"))


def _size_aggregates(df: DataFrame) -> list:
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"b{i}") for i, c in enumerate(strings)]
    return aggs


def _bytes_from(df: DataFrame, stats: dict) -> int:
    strings = [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fixed = len(df.schema.fields) - len(strings)
    string_bytes = sum(int(v) for k, v in stats.items() if k != "rows")
    return int(stats["rows"]) * (fixed * _FIXED_WIDTH + 4 * len(strings)) + string_bytes


def materialize_side(side: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``side`` and say whether it is small enough to broadcast.

    The size is observed while the rows are written, so materializing and
    measuring is one job. Spark removes the files once the join is no longer used.
    """
    observed = Observation("side_size")
    written = reliable_checkpoint(side.observe(observed, *_size_aggregates(side)))
    limit = broadcast_limit(side.sparkSession)
    return written, limit >= 0 and _bytes_from(side, observed.get) <= limit


def join_measured(large: DataFrame, side: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``large`` with ``side``, broadcasting ``side`` only if it measures small."""
    side, small = materialize_side(side)
    if small:
        side = F.broadcast(side)
    return large.join(side, on, how)
