"""Command line for the datamart's store-building jobs.

    spark-submit creditmart/__main__.py backfill --sources DIR --root DIR --start 2023-01-01 --end 2024-12-01
    spark-submit creditmart/__main__.py refresh --sources DIR --root DIR --snapshot 2024-06-01
    spark-submit creditmart/__main__.py requests --sources DIR --root DIR [--table PATH]

The session comes from the submitting cluster (``getOrCreate``); nothing here
sets cluster configuration.  Row counts per store and month are printed
after each job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from creditmart.plans import backfill as bf
from creditmart.plans.warehouse import Warehouse
from creditmart.sources import readers


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Parse the command line."""
    parser = argparse.ArgumentParser(prog="creditmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("backfill", "refresh", "requests"):
        p = sub.add_parser(name)
        p.add_argument("--sources", required=True, help="folder holding the raw source tables")
        p.add_argument("--root", required=True, help="folder holding the stores")
        if name == "backfill":
            p.add_argument("--start", required=True)
            p.add_argument("--end", required=True)
            p.add_argument("--fresh", action="store_true", help="start a new run instead of resuming")
            p.add_argument("--stores", nargs="*", help="limit the run to these stores")
        elif name == "refresh":
            p.add_argument("--snapshot", required=True)
        else:
            p.add_argument("--table", help="request table (default: backfill_requests in --sources)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one store-building job and print rows per store and month."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"creditmart-{args.command}").getOrCreate()
    if args.command == "backfill":
        bf.backfill(spark, args.sources, args.root, args.start, args.end, resume=not args.fresh, stores=args.stores)
    elif args.command == "refresh":
        bf.refresh_snapshot(spark, args.sources, args.root, args.snapshot)
    else:
        table = (spark.read.parquet(args.table) if args.table
                 else readers.read_table(spark, args.sources, "backfill_requests"))
        bf.serve_requests(spark, args.sources, args.root, table)
    Warehouse(spark, args.root, args.sources).store_counts().orderBy("store", "snapshot_date").show(1000, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
