"""Command line: list the ready-made queries or run one over a folder of tables.

    python -m bucketwise list
    python -m bucketwise run customer_revenue /data/retail --out /data/reports/customer_revenue
    python -m bucketwise run agg_sum_by_key /data/retail --show 20

``run`` writes the full result as Parquet with ``--out`` (the folder must not
exist yet) or prints its first rows with ``--show``. Session settings come from
spark-submit or spark-defaults; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import sys

from bucketwise.plans import queries


def available() -> dict:
    """Query name -> function of (spark, tables_folder)."""
    suffix = "_query"
    return {
        name[: -len(suffix)]: fn
        for name, fn in vars(queries).items()
        if name.endswith(suffix) and callable(fn) and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bucketwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    table = available()
    if args.command == "list":
        print("\n".join(sorted(table)))
        return 0
    if args.query not in table:
        parser.error(f"unknown query {args.query!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"bucketwise-{args.query}").getOrCreate()
    result = table[args.query](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
