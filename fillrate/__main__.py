"""Command line: run one job over a folder of input tables.

    python -m fillrate bath_productivity_report /data/wetbench --out /data/out/report
    python -m fillrate report_from_csv /data/csv --out /data/out/report
    python -m fillrate report_from_extracts /data/extracts --capacity /data/bath_capacity.parquet
    python -m fillrate --list

Without ``--out`` the first rows are shown.  The Spark session comes from
the usual ``spark-submit`` / ``SPARK_*`` settings; ``spark.checkpoint.dir``
should name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fillrate.plans import folder, jobs
from fillrate.schemas import BATH_CAPACITY
from fillrate.sources.tables import conform
from fillrate.streaming import jobs as streaming_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, folder, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="fillrate", description="Run a fillrate job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables or files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--capacity", help="Parquet table of bath capacities, for the jobs that read raw files")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    if args.capacity and "capacity" not in inspect.signature(found[args.job]).parameters:
        parser.error(f"{args.job} takes no --capacity")
    spark = SparkSession.builder.appName(f"fillrate-{args.job}").getOrCreate()
    options = {"capacity": conform(spark.read.parquet(args.capacity), BATH_CAPACITY)} if args.capacity else {}
    result = found[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
