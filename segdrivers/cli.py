"""Command line: run the whole driver study on a survey export.

    python -m segdrivers.cli study --input TABLES_DIR --output OUT_DIR [--master local[8]]

Reads survey_responses (declared schema) from TABLES_DIR, keeps current
versions, runs the ten study runs (nine segments and the whole-table top-five
refit), and writes four Parquet tables under OUT_DIR: dictionary,
coefficients, metrics and ranking. A rerun replaces them.
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="segdrivers")
    sub = parser.add_subparsers(dest="command", required=True)
    study = sub.add_parser("study", help="run the segmented driver study and write its tables")
    study.add_argument("--input", required=True, help="folder holding survey_responses.parquet")
    study.add_argument("--output", required=True, help="folder for the result tables")
    study.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from segdrivers.plans.drivers import run_driver_study
    from segdrivers.session import build_session

    spark = build_session(master=args.master) if args.master else SparkSession.builder.getOrCreate()
    metrics = run_driver_study(spark, args.input, args.output)
    metrics.orderBy("segment", "model").show(40, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
