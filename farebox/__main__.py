"""Run one job from the command line, locally or through ``spark-submit``.

    python -m farebox JOB ROOT [--out FOLDER] [--rows N]
    python -m farebox --list
    spark-submit --py-files farebox.zip farebox/__main__.py JOB ROOT --out FOLDER

``JOB`` is the name of a job in ``farebox.plans`` (``cab_monthly_metrics``,
``tip_trend``, ...) or ``farebox.streaming.jobs``; ``ROOT`` is the data folder.
Jobs that write their own outputs (partials, reports, partitioned tables) are
given ``--out`` as their ``out`` folder; the result of any other job is written
there as Parquet. Without ``--out`` the first ``--rows`` rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from farebox.plans import all_services, cab, etl, market, model, pandemic, per_trip, quality, ride_hail, stats, trip_model, zones
from farebox.streaming import jobs as streams

JOB_MODULES = [all_services, cab, etl, market, model, pandemic, per_trip, quality, ride_hail, stats, trip_model, zones, streams]


def available_jobs() -> dict[str, Callable]:
    """Every public function of the job modules that takes ``(spark, root, ...)``."""
    found = {}
    for mod in JOB_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def run(spark: SparkSession, job: str, root: str, out: str | None = None, rows: int = 20) -> None:
    """Run ``job`` over ``root``; write to ``out`` or show ``rows`` rows."""
    jobs = available_jobs()
    if job not in jobs:
        raise SystemExit(f"unknown job {job!r}; known jobs: {', '.join(sorted(jobs))}")
    fn = jobs[job]
    takes_out = "out" in inspect.signature(fn).parameters
    result = fn(spark, root, out=out) if takes_out and out else fn(spark, root)
    if out and not takes_out:
        result.write.mode("overwrite").parquet(out)
    elif not out:
        result.show(rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox", description="Run one farebox job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, e.g. cab_monthly_metrics")
    parser.add_argument("root", nargs="?", help="data folder holding the tables or the monthly files")
    parser.add_argument("--out", help="output folder (the job's own outputs, or the result as Parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when there is no --out")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(available_jobs())))
        return
    if not args.job or not args.root:
        parser.error("a job and a data folder are required (or --list)")
    spark = SparkSession.builder.appName(f"farebox-{args.job}").getOrCreate()
    run(spark, args.job, args.root, args.out, args.rows)


if __name__ == "__main__":
    main()
