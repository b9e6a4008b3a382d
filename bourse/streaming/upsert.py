"""Replacing rows of a partitioned parquet table from a micro-batch.

A streaming aggregation in update mode emits, per micro-batch, the full
current value of every group that changed. ``upsert_partitions`` merges
those rows into a table partitioned by a coarse column (the year): it reads
only the touched partitions, drops the rows being replaced, adds the new
ones, materializes the result with a reliable checkpoint (so the write does
not read the partitions it replaces) and then swaps the touched partitions
with a dynamic partition overwrite. Replaying a micro-batch after a failure
writes the same partitions again, so the table stays exact. Checkpoint files
are removed by Spark once unused when
``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import reliable_checkpoint


def read_if_exists(spark, path: str, schema=None):
    """The parquet table at ``path``, or None when nothing has been written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column (years) of a micro-batch."""
    return [r[0] for r in df.select(column).distinct().collect()]


def upsert_partitions(updates: DataFrame, path: str, key, partition_col: str) -> list:
    """Replace the rows of ``updates`` (matched on ``key``) in the table at ``path``.

    ``key`` columns may hold nulls; they are matched as one struct, so nulls
    match nulls. Returns the partition values that were rewritten.
    """
    spark = updates.sparkSession
    key = list(key)
    # The micro-batch is read several times below. Materializing it once (one
    # row per changed group) runs the stateful plan once and cuts its lineage.
    updates = reliable_checkpoint(updates)
    values = touched_values(updates, partition_col)
    if values:
        _merge_into(spark, updates, path, key, partition_col, values)
    return values


def ensure_table(spark, path: str, schema, partition_col: str) -> None:
    """Create an empty table at ``path`` unless one is there; an existing table is left alone."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition_col).parquet(path)


def _merge_into(spark, updates: DataFrame, path: str, key: list, partition_col: str, values: list) -> None:
    ensure_table(spark, path, updates.schema, partition_col)
    existing = spark.read.schema(updates.schema).parquet(path)
    old = existing.where(F.col(partition_col).isin(values)).select(*updates.columns)
    new_keys = updates.select(F.struct(*key).alias("_k"))
    merged = (
        old.withColumn("_k", F.struct(*key))
        .join(new_keys, "_k", "left_anti")
        .drop("_k")
        .unionByName(updates)
    )
    replace_partitions(reliable_checkpoint(merged), path, partition_col)
