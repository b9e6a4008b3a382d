"""Exact duplicates: texts that are identical after lower-casing A to Z.

Documents are grouped by the first 128 bits of a content hash together with the
text itself, so equal hashes of different texts never meet in one group. Spark
aggregates within each task first: a text with millions of copies reaches the
shuffle once per task.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.session import reliable_checkpoint

HASH_HEX_DIGITS = 32  # 128 bits


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def leading_bits(sha256: Column) -> Column:
    return F.substring(sha256, 1, HASH_HEX_DIGITS)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    group_key: Callable[[Column], Column] = leading_bits,
) -> DataFrame:
    """One row per document with the copy that stays of its group.

    Columns: the id, ``keep_id`` (the ``keep`` = "smallest" or "largest" id of
    the group), ``group_size``, ``kept`` and ``text_sha256`` of the folded text.
    A null text counts as an empty one. Rows that repeat an id and its text
    share one decision. Other columns are ignored. An empty table gives no rows.

    ``group_key`` shortens the SHA-256 to the hash that groups are shuffled by.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    folded = docs.select(F.col(id_col).alias("id"), fold_ascii_case(F.col(text_col)).alias("folded"))
    with_sha = folded.withColumn("sha", F.sha2("folded", 256))
    with_key = with_sha.withColumn("key", group_key(F.col("sha")))

    def texts_of(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", "folded").agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    groups = reliable_checkpoint(texts_of(with_key).drop("folded"))
    collided = groups.groupBy("key").count().where("count > 1").select("key")
    members = with_key.select("id", "sha", "key").join(groups, "key")
    if not collided.isEmpty():
        # Different texts under one key: those documents are matched by their whole text.
        told_apart = with_key.join(collided, "key", "left_semi")
        members = members.join(collided, "key", "left_anti").unionByName(
            told_apart.join(texts_of(told_apart), ["key", "folded"]).drop("folded")
        )
    return members.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
