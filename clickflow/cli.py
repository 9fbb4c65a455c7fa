"""Command line: run one log job and write its result as Parquet.

    spark-submit -m clickflow <job> <source_dir> <output_dir>
    python -m clickflow --list
    python -m clickflow line_table <text_dir> <tables_dir>/visit_log.parquet
    python -m clickflow merge_daily_category_counts <source_dir> <output_dir> --target <table_dir>

``line_table`` turns the text files of one log into the table that the other
jobs read. ``--target`` names the lasting table that a merge adds to.

Jobs are the ``<job>_from_logs(spark, source_dir)`` functions of
:mod:`clickflow.plans`. The session is taken as configured by the launcher
(master, memory, ``spark.checkpoint.dir``); nothing here changes it.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

import clickflow.plans

SUFFIX = "_from_logs"


def available_jobs() -> dict[str, Callable]:
    """Every job of the plan modules, by name."""
    jobs: dict[str, Callable] = {}
    for info in pkgutil.iter_modules(clickflow.plans.__path__):
        module = importlib.import_module(f"clickflow.plans.{info.name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.endswith(SUFFIX) and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                jobs[attr[: -len(SUFFIX)]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, run the named job and write its result; returns the exit status."""
    parser = argparse.ArgumentParser(prog="clickflow", description="Run a clickflow log job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding visit_log, ad_log and app_log")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--target", help="folder of the table that a merge job keeps up to date")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if not (args.job and args.source_dir and args.output_dir):
        parser.error("job, source_dir and output_dir are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    options = {"target_dir": args.target} if args.target else {}
    if not options.keys() <= inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} keeps no table, so it takes no --target")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir, **options)
    result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
