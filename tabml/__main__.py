"""Command-line runner: ``python -m tabml run <job> <data_dir> [--show N | --write PATH]``.

``list`` prints the job names.  ``run`` shows the first rows of a job's
result, or writes the whole result as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabml")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--write", help="write the result as Parquet to this new folder instead")
    run.add_argument("--master", default=None, help="Spark master when no session exists")
    args = parser.parse_args(argv)

    from tabml.plans.catalog import jobs

    catalog = jobs()
    if args.command == "list":
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'python -m tabml list'")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tabml {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = catalog[args.job](spark, args.data_dir)
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
