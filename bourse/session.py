"""Session settings and the shared working folder.

Jobs that must materialize data (checkpoints, staged outputs, streaming
state) write under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only a local-mode session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "bourse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on.

    ``conf`` adds or overrides Spark settings, e.g.
    ``{"spark.sql.shuffle.partitions": "2000"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (one row per ticker-year) kept on local disk, not the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update({k: str(v) for k, v in (conf or {}).items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialized data.

    That is the folder the cluster names in ``spark.checkpoint.dir``, or the
    checkpoint folder set on the SparkContext. When neither is set and the
    session runs in local mode, a private folder is made and set as the
    checkpoint folder. On a cluster a missing setting is an error: a
    machine-local folder would be invisible to the other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors before running this job"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bourse-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{checkpoint_root(spark)}/bourse/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = "materialized"):
    """Write ``df`` as a parquet table in a fresh shared folder and read it back.

    Cuts the lineage in one job: later actions read the written files, which
    survive the loss of the executors that computed them (unlike a cache or
    a local checkpoint). The folder stays after the job, so its results can be
    looked at; tables that only the job itself needs take ``reliable_checkpoint``.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df):
    """Checkpoint ``df`` to the shared checkpoint folder and cut its lineage.

    The input is computed once. Unlike ``materialize``, the files belong to
    Spark, which removes them once the result is no longer used when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
