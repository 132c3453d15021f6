"""Command line for the nightly run and single queries.

    spark-submit --py-files revlens.zip revlens/cli.py nightly --input /data/exports --output /data/reports
    python -m revlens.cli query commission_report --input /data/exports --output /data/out/commission

``nightly`` runs ingest and the three reports and prints the rows written per
report. ``query`` runs one job of :mod:`revlens.plans` and writes its result
as parquet (or CSV with ``--csv``) into a new folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from revlens.plans import commission, ingest, leads, marketing, nightly, reports, snapshot, streaming

PLAN_MODULES = (ingest, commission, marketing, leads, reports, snapshot, streaming)


def find_job(name: str):
    """The ``(spark, data_dir)`` job of that name."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("nightly", help="ingest the exports and write the three reports")
    run.add_argument("--input", required=True, help="folder holding <table>.parquet or <table>.csv")
    run.add_argument("--output", required=True, help="reports folder; each run gets its own subfolder")
    run.add_argument("--format", default=None, choices=["parquet", "csv"],
                     help="format of the exports; found in the folder when not given")
    one = sub.add_parser("query", help="run one query and write its result")
    one.add_argument("name")
    one.add_argument("--input", required=True)
    one.add_argument("--output", required=True, help="new folder for the result")
    one.add_argument("--csv", action="store_true", help="write CSV with a header instead of parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"revlens-{args.command}").getOrCreate()
    if args.command == "nightly":
        result = nightly.run_reports(spark, args.input, args.output, fmt=args.format)
        for row in result.collect():
            print(f"{row.Report}\t{row.RowsWritten}")
        print(nightly.latest_published_run(spark, args.output))
        return 0
    df = find_job(args.name)(spark, args.input)
    writer = df.write.mode("errorifexists")
    if args.csv:
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
