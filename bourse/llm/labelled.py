"""A bounded number of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1_000_000


def choose_labels(labels: DataFrame, limit: int, id_col: str = "doc_id") -> DataFrame:
    """About ``limit`` rows of ``labels``, chosen by a hash of their ids; all of them if there are fewer.

    The result is small enough to be broadcast, so that only the chosen rows'
    texts have to be looked at and none has to be moved.
    """
    share = min(1.0, limit / max(1, labels.count()))
    return F.broadcast(labels.where(F.pmod(F.xxhash64(id_col), F.lit(PARTS)) < int(PARTS * share)))
