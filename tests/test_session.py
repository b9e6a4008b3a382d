"""The checkpoint folder of a local session, and what jobs leave in the shared folder."""

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
from bourse.session import checkpoint_root, materialize, reliable_checkpoint
root = checkpoint_root(spark)
assert root == checkpoint_root(spark)
assert reliable_checkpoint(spark.range(5)).count() == 5
assert materialize(spark.range(7)).count() == 7
print("ROOT", root)
spark.stop()
"""


def test_local_session_without_checkpoint_setting():
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="bourse-empty-conf-"),
               PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, env=env, timeout=300,
                          check=False)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "ROOT " in done.stdout


CLEANUP_SCRIPT = """
import gc, os, sys, time
from bourse.operators.joins import join_measured
from bourse.session import build_session
folder = sys.argv[1]
spark = build_session(master="local[2]", conf={"spark.checkpoint.dir": folder})
files = lambda: sum(len(names) for _, _, names in os.walk(folder))
joined = join_measured(spark.range(100), spark.range(50), "id")
assert joined.count() == 50 and files() > 0
del joined
for _ in range(60):
    gc.collect()
    spark._jvm.System.gc()
    if files() == 0:
        break
    time.sleep(0.5)
print("LEFT", files())
spark.stop()
"""


def test_join_leaves_no_files_once_unused(scratch_dir):
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", CLEANUP_SCRIPT, scratch_dir], capture_output=True, text=True, env=env,
                          timeout=300, check=False)
    assert "LEFT 0" in done.stdout, done.stderr[-2000:]
