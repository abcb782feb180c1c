"""Command line: list the jobs, or run one over a folder of tables.

    python -m dwkeeper list
    python -m dwkeeper run row_count_monitor /data/warehouse_ops --day 2026-10-25 --out /data/out/monitor

A job's result is written as Parquet to ``--out`` (or shown when no output
folder is given). Jobs that write tables add them to the lasting warehouse in the
folder ``--warehouse``; without it they go under the session's ``spark.checkpoint.dir``
and later runs don't see them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from dataclasses import replace

from dwkeeper.config import DEFAULT_RUN
from dwkeeper.plans import loads, reports, upkeep
from dwkeeper.streaming import monitors


def jobs() -> dict:
    """Every job taking ``(spark, tables_dir, run)``, by name."""
    found = {}
    for module in (reports, loads, upkeep, monitors):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


#: Rows printed when no output folder is given.
SHOWN_ROWS = 50


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dwkeeper")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--day", help="monitored day, yyyy-MM-dd")
    run.add_argument("--warehouse", help="folder of the lasting warehouse that the job reads and adds to")
    run.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    run.add_argument("--out", help="folder to write the result to as Parquet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m dwkeeper list'")
    from pyspark.sql import SparkSession

    from dwkeeper.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"dwkeeper-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    config = DEFAULT_RUN if not args.day else DEFAULT_RUN.for_day(dt.date.fromisoformat(args.day))
    config = replace(config, warehouse=args.warehouse)
    fn = available[args.job]
    result = fn(spark, args.tables_dir, config) if "run" in inspect.signature(fn).parameters else \
        fn(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(SHOWN_ROWS, truncate=False)
        more = result.count() - SHOWN_ROWS
        if more > 0:
            print(f"{more} more rows; --out writes them all")
    return 0


if __name__ == "__main__":
    sys.exit(main())
