"""Plan shape of every batch job: one scan per trip table, no Python in the
plan, and no join that pairs rows without a key.

These are the properties that keep the jobs fast on large inputs: a job that
rescans trips, evaluates Python per row or forms a product of two inputs
would still give right answers on small tables, so only the plan shows it.
"""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from farebox.plans import all_services, cab, etl, market, model, pandemic, quality, ride_hail, stats, zones

MODULES = [all_services, cab, etl, market, pandemic, quality, ride_hail, stats, zones, model]

# Nodes that evaluate Python rows, or join without an equality key.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

# Jobs that fit a model (their plan reads a checkpointed table, not the trips).
FITTED = {"cab_amount_model", "cab_amount_model_error"}


def _jobs():
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in FITTED:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                yield name, fn


JOBS = sorted(_jobs())


def test_every_plan_module_contributes_jobs():
    names = {n for n, _ in JOBS}
    assert {"cab_monthly_metrics", "tip_trend", "demand_displacement", "duplicate_trips_report"} <= names
    assert len(names) >= 70


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_scans_each_trip_table_once_without_python_or_products(spark, small, name, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"(\w+_trips)\.parquet", plan)
    assert all(scans.count(t) == 1 for t in set(scans)), (name, scans)
    assert not [k for k in FORBIDDEN if k in plan], name


def test_flagship_pushes_time_bounds_and_prunes_columns(spark, small):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cab.cab_monthly_metrics(spark, small).explain("formatted")
    plan = buf.getvalue()
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2017-01-01T00:00)" in plan
    assert "LessThanOrEqual(lpep_dropoff_datetime,2023-12-31T00:00)" in plan
    reads = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(reads) == 2
    assert not [r for r in reads if "VendorID" in r or "store_and_fwd_flag" in r or "payment_type" in r]


def test_file_month_limits_reach_the_scan(spark, small):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        ride_hail.daily_tips(spark, small).explain("formatted")
        pandemic.period_stats(spark, small).explain("formatted")
    pushed = [line for line in buf.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2 and all("source_month" in line for line in pushed), pushed
