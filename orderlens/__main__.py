"""Command line: ``python -m orderlens <command> ...`` (run through spark-submit
on a cluster).

Commands:
  load-raw SOURCE DEST [--format csv]     copy the nine source tables into a raw area
  build RAW DEST [--as-of DATE]           stage, test and store the marts
  load-days SOURCE DEST FROM TO           load whole purchase days into a day-partitioned area
  refresh RAW DEST DAY [DAY ...]          refresh stored marts after changed purchase days
  report NAME RAW [--out PATH]            print (or store as Parquet) one report, e.g.
                                          delays_by_customer_state
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from orderlens.plans import build, incremental, jobs
from orderlens.plans.models import raw_tables
from orderlens.schemas import STAGED_SOURCES
from orderlens.sources.loading import load_raw

# Reports the command line can run by name: every job of (spark, root).
REPORTS = sorted(name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
                 and getattr(jobs, name).__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description="Order-fulfillment analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("load-raw")
    p.add_argument("source")
    p.add_argument("dest")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p = sub.add_parser("build")
    p.add_argument("raw")
    p.add_argument("dest")
    p.add_argument("--as-of", default=None)
    p = sub.add_parser("load-days")
    p.add_argument("source")
    p.add_argument("dest")
    p.add_argument("first_day")
    p.add_argument("last_day")
    p = sub.add_parser("refresh")
    p.add_argument("raw")
    p.add_argument("dest")
    p.add_argument("days", nargs="+")
    p.add_argument("--as-of", default=None)
    p = sub.add_parser("report")
    p.add_argument("name", choices=REPORTS)
    p.add_argument("raw")
    p.add_argument("--out", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlens-{args.command}").getOrCreate()
    if args.command == "load-raw":
        result = load_raw(spark, args.source, args.dest, source_format=args.format)
    elif args.command == "build":
        result = build.build_marts(spark, args.raw, args.dest, args.as_of)
    elif args.command == "load-days":
        result = incremental.load_increment(spark, args.source, args.dest, args.first_day, args.last_day)
    elif args.command == "refresh":
        result = incremental.refresh_marts(raw_tables(spark, args.raw, STAGED_SOURCES), args.dest, args.days,
                                           args.as_of)
    else:
        result = getattr(jobs, args.name)(spark, args.raw)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            return 0
    result.show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
