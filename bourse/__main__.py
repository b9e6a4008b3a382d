"""Command line: run a cleaning or report job with explicit input and output paths.

    python -m bourse clean --prices P --listings L --out DIR
    python -m bourse annual-report --lines IN --out DIR
    python -m bourse industry-report --lines IN --out DIR
    python -m bourse three-year-report --lines IN --out DIR
    python -m bourse consecutive-report --lines IN --out DIR
    python -m bourse history-report --lines IN --out DIR
    python -m bourse stream-annual   --bars DIR --root DIR [--once]
    python -m bourse stream-industry --bars DIR --root DIR [--once]
    python -m bourse stream-groups   --bars DIR --root DIR [--once]
    python -m bourse stream-merge    --prices DIR --listings L --root DIR [--once]

``--lines`` is a folder of headerless bar CSV text or a parquet table with a
``line`` column. ``--mode overwrite`` replaces an existing output folder;
the default fails instead. Spark settings come from spark-submit or
``spark-defaults.conf``; shared intermediate data goes to
``spark.checkpoint.dir``. A stream keeps its progress and output tables
under ``--root`` and resumes from there; ``--once`` processes the files
present and stops.
"""

from __future__ import annotations

import argparse
import sys

from bourse import schemas, streaming
from bourse.plans import files, raw
from bourse.sources import tables
from bourse.session import build_session

REPORTS = {
    "annual-report": files.run_annual_trend_report,
    "industry-report": files.run_industry_trend_report,
    "three-year-report": files.run_three_year_trend_report,
    "consecutive-report": files.run_consecutive_trend_report,
    "history-report": files.run_stock_history_report,
}

STREAMS = {
    "stream-annual": streaming.start_annual_trend,
    "stream-industry": streaming.start_industry_trend,
    "stream-groups": streaming.start_trend_groups,
    "stream-merge": streaming.start_incremental_merge,
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="bourse", description="Yearly share-price reports on Spark")
    sub = parser.add_subparsers(dest="job", required=True)
    clean = sub.add_parser("clean", help="clean and merge the raw price and company files")
    clean.add_argument("--prices", required=True)
    clean.add_argument("--listings", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--mode", default="errorifexists")
    for name in REPORTS:
        report = sub.add_parser(name, help=f"write the {name.replace('-', ' ')} from bar lines")
        report.add_argument("--lines", required=True)
        report.add_argument("--out", required=True)
        report.add_argument("--mode", default="errorifexists")
    for name in STREAMS:
        stream = sub.add_parser(name, help=f"run the {name} job over arriving files")
        stream.add_argument("--prices" if name == "stream-merge" else "--bars", required=True)
        if name == "stream-merge":
            stream.add_argument("--listings", required=True)
        stream.add_argument("--root", required=True)
        stream.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session(f"bourse-{args.job}")
    if args.job == "clean":
        result = raw.run_clean_and_merge(spark, args.prices, args.listings, args.out, args.mode)
        for row in result.audit.collect():
            print(f"{row['dataset']}: removed {row['removed']} of {row['total']} rows")
    elif args.job in STREAMS:
        paths = streaming.StreamPaths(args.root)
        if args.job == "stream-merge":
            prices = streaming.read_file_stream(spark, args.prices, schemas.RAW_PRICES)
            companies = tables.read_raw_listings(spark, args.listings)
            query = streaming.start_incremental_merge(prices, companies, paths, available_now=args.once)
        else:
            bars = streaming.read_file_stream(spark, args.bars, schemas.BARS)
            query = STREAMS[args.job](bars, paths, available_now=args.once)
        query.awaitTermination()
    else:
        REPORTS[args.job](spark, args.lines, args.out, args.mode)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
