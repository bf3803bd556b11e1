"""Run one job from the command line.

    python -m tickframe JOB TABLES [--out PATH] [--format parquet|csv] [--show N]
                                   [--master local[8]] [--store DIR]

JOB is a job name such as ``build_feature_table`` or ``sector_valuation_study``
(``python -m tickframe --list`` prints them); TABLES is the folder holding the
raw tables.  The result is written to PATH (a new folder) or shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickframe.plans import (
    correlation_study,
    failures,
    features,
    prices,
    reference,
    statement_history,
    strategy,
    valuation_study,
    walk_forward,
)
from tickframe.session import STORE_CONF, build_session
from tickframe.streaming import jobs as streaming

MODULES = [prices, reference, features, strategy, correlation_study, valuation_study,
           statement_history, walk_forward, failures, streaming]


def available_jobs() -> dict:
    """Every ``<name>_query(spark, tables)`` function of the job modules."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_query") and not attr.startswith("_"):
                found[attr[: -len("_query")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m tickframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--store")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing TABLES; see --list")
    extra = {STORE_CONF: args.store} if args.store else None
    owned = SparkSession.getActiveSession() is None
    spark = build_session(args.master, extra=extra)
    result = jobs[args.job](spark, args.tables)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
