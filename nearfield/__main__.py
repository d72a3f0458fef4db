"""Run a batch job from the command line and write its result as Parquet.

    python -m nearfield nearest_site /data/tables /data/out/nearest_site
    spark-submit --py-files nearfield.zip -m nearfield ...   (on a cluster)

The job name is any function of ``(spark, tables_dir)`` in the plan
modules; ``--list`` prints them.  The session is the one ``spark-submit``
provides, or a local one when run directly.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from nearfield.plans import counts, delivery, files, matching, records, reports, sites

PLAN_MODULES = [matching, records, sites, reports, counts, delivery, files]


def batch_jobs() -> dict:
    """Public functions of ``(spark, tables_dir)`` in the plan modules."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m nearfield", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (overwritten)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name}: {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not (args.tables_dir and args.output):
        parser.error("tables_dir and output are required")
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
