"""The command line runs a cleaning job and a report in a process of its own."""

import csv
import glob
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run(
        [sys.executable, "-m", "bourse", *args], capture_output=True, text=True, env=env, timeout=600, check=False
    )


def test_clean_then_report(small_dir, scratch_dir):
    done = run(
        "clean",
        "--prices", f"{small_dir}/price_rows.parquet",
        "--listings", f"{small_dir}/listings.parquet",
        "--out", f"{scratch_dir}/clean",
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "price_rows: removed" in done.stdout and "listings: removed" in done.stdout
    assert glob.glob(f"{scratch_dir}/clean/daily_bars/*.parquet")

    done = run("annual-report", "--lines", f"{small_dir}/bar_lines.parquet", "--out", f"{scratch_dir}/annual")
    assert done.returncode == 0, done.stderr[-2000:]
    part = sorted(glob.glob(f"{scratch_dir}/annual/part-*.csv"))[0]
    with open(part, newline="", encoding="utf-8") as handle:
        header = next(csv.reader(handle))
    assert header == ["ticker", "name", "year", "pct_change", "min_low", "max_high", "mean_volume"]

    again = run("annual-report", "--lines", f"{small_dir}/bar_lines.parquet", "--out", f"{scratch_dir}/annual")
    assert again.returncode != 0
