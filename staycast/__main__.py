"""Run one job from the command line and write its result as Parquet.

    python -m staycast weekly_panel_build /data/tables /data/out/panel --countries DE,FR
    python -m staycast --list

Jobs are the functions of ``staycast.plans`` that take (spark, data_dir). Job
arguments that take a list of countries accept a comma-separated value.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from staycast.plans import comparison_jobs, feed_jobs, geo_jobs, import_jobs, model_jobs, panel_jobs, report_jobs
from staycast.session import build_session

MODULES = [import_jobs, panel_jobs, feed_jobs, geo_jobs, report_jobs, model_jobs, comparison_jobs]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m staycast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--countries", help="comma-separated countries, for jobs that take them")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    fn = available[args.job]
    kwargs = {}
    if args.countries and "countries" in inspect.signature(fn).parameters:
        kwargs["countries"] = [c.strip() for c in args.countries.split(",") if c.strip()]
    existing = SparkSession.getActiveSession()
    spark = existing or build_session(args.master)
    fn(spark, args.data_dir, **kwargs).write.mode("overwrite").parquet(args.output)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
