"""Approximate jobs against brute-force answers computed in the test."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from farebox.plans import quality, ride_hail, stats
from farebox.operators.cleaning import clean_cab_trips
from farebox.sources.cab import read_cab_trips
from tests.conftest import duck_rows


def _rank_ok(sorted_vals: np.ndarray, value, q: float) -> bool:
    n = len(sorted_vals)
    target = math.ceil(q * n)
    positions = np.nonzero(sorted_vals == value)[0] + 1
    return positions.size > 0 and np.min(np.abs(positions - target)) <= 0.01 * n


def test_trip_time_quantiles_within_rank_tolerance(spark, medium):
    got = {r["vendor_id"]: r for r in ride_hail.approx_trip_time_quantiles(spark, medium).collect()}
    t = pq.read_table(os.path.join(medium, "ride_hail_trips.parquet"), columns=["vendor_id", "trip_time"]).to_pandas()
    t = t[t.vendor_id.isin(["HV0002", "HV0003", "HV0004", "HV0005"]) & t.trip_time.notna()]
    assert set(got) == set(t.vendor_id)
    for vid, grp in t.groupby("vendor_id"):
        vals = np.sort(grp.trip_time.to_numpy())
        r = got[vid]
        assert r["trips"] == len(vals)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[name], q), (vid, name)


def test_cab_fare_quantiles_within_rank_tolerance(spark, medium):
    got = {(r["service"], r["year"]): r for r in stats.approx_cab_fare_quantiles(spark, medium).collect()}
    for service, table in [("yellow", "yellow_trips"), ("green", "green_trips")]:
        t = pq.read_table(os.path.join(medium, f"{table}.parquet"), columns=["fare_amount", "source_month"]).to_pandas()
        t = t[t.fare_amount.notna()]
        t["year"] = [d.year for d in t.source_month]
        for year, grp in t.groupby("year"):
            vals = np.sort(grp.fare_amount.to_numpy())
            r = got[(service, year)]
            assert r["trips"] == len(vals) and r["p50"] <= r["p90"] <= r["p99"]
            for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
                assert _rank_ok(vals, r[name], q), (service, year, name)


def test_distinct_routes_are_exact(spark, medium):
    got = {(r["service"], r["source_month"].isoformat()): (r["trips"], r["routes"]) for r in quality.approx_distinct_routes(spark, medium).collect()}
    _, exact = duck_rows(medium, """
        SELECT 'yellow', source_month, count(*), count(DISTINCT (PULocationID, DOLocationID)) FROM yellow_trips GROUP BY 1, 2
        UNION ALL SELECT 'green', source_month, count(*), count(DISTINCT (PULocationID, DOLocationID)) FROM green_trips GROUP BY 1, 2
        UNION ALL SELECT 'ride_hail', source_month, count(*), count(DISTINCT (start_zone, drop_zone)) FROM ride_hail_trips GROUP BY 1, 2""")
    assert len(exact) == len(got)
    for service, month, trips, routes in exact:
        assert got[(service, month)] == (trips, routes)


def test_raw_amount_density_close_to_exact(spark, small):
    got = stats.approx_amount_density_raw(spark, small).toPandas()
    clean = clean_cab_trips(read_cab_trips(spark, small))
    vals = clean.filter("total_amount > 0 AND total_amount <= 200").select("service", "total_amount").toPandas()
    for service, grp in vals.groupby("service"):
        v = grp.total_amount.to_numpy()
        n, s = len(v), v.std(ddof=1)
        bw = s * n ** (-0.2)
        x = np.linspace(0, 200, 200)
        exact = np.exp(-0.5 * ((x[:, None] - v[None, :]) / bw) ** 2).sum(axis=1) / (n * bw * math.sqrt(2 * math.pi))
        g = got[got.service == service].sort_values("point")
        assert list(g.point) == list(range(200))
        assert np.allclose(g.x.to_numpy(), x)
        assert np.max(np.abs(g.density.to_numpy() - exact)) <= 0.02 * exact.max()


def test_monthly_density_integrates_to_about_one(spark, small):
    d = stats.cab_amount_density(spark, small).toPandas()
    for (_, _), g in d.groupby(["service", "measure"]):
        g = g.sort_values("point")
        area = np.trapezoid(g.density.to_numpy(), g.x.to_numpy())
        assert area == pytest.approx(1.0, abs=0.02)


def test_wait_time_counts_means_and_quantiles(spark, medium):
    got = {(r["company"], r["start_zone"], r["hour"]): r for r in ride_hail.ride_hail_wait_time(spark, medium).collect()}
    t = pq.read_table(
        os.path.join(medium, "ride_hail_trips.parquet"),
        columns=["vendor_id", "start_zone", "request_datetime", "pickup_datetime"],
    ).to_pandas()
    companies = {"HV0002": "juno", "HV0003": "uber", "HV0004": "via", "HV0005": "lyft"}
    t = t[t.vendor_id.isin(list(companies))].copy()
    t["wait"] = (t.pickup_datetime - t.request_datetime).dt.total_seconds()
    t = t[t.wait >= 0]
    t["company"] = t.vendor_id.map(companies)
    t["hour"] = t.request_datetime.dt.hour
    groups = t.groupby(["company", "start_zone", "hour"])
    assert len(got) == groups.ngroups
    for key, grp in groups:
        r = got[key]
        vals = np.sort(grp.wait.to_numpy())
        assert r["trips"] == len(vals)
        assert math.isclose(r["avg_wait"], vals.mean(), rel_tol=1e-9)
        assert r["p50_wait"] <= r["p90_wait"]
        for q, name in [(0.5, "p50_wait"), (0.9, "p90_wait")]:
            assert _rank_ok(vals, r[name], q), (key, name)


def test_wait_time_on_odd_rows(spark):
    import datetime as dt
    import tempfile

    from farebox.sources.ride_hail import RIDE_HAIL_SCHEMA

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2021, 5, 3, 8, 0, 0)

    def trip(vendor, zone, wait_s, request=t0):
        return {"vendor_id": vendor, "request_datetime": request, "pickup_datetime": request + dt.timedelta(seconds=wait_s),
                "dropoff_datetime": request + dt.timedelta(seconds=wait_s + 600), "start_zone": zone, "drop_zone": 1,
                "trip_miles": 1.0, "trip_time": 600, "base_passenger_fare": 10.0, "tolls": 0.0, "tips": 0.0,
                "driver_pay": 8.0, "shared_request_flag": "N", "shared_match_flag": "N", "wav_request_flag": "N",
                "source_month": dt.date(2021, 5, 1)}

    rows = [
        trip("HV0003", 7, 120), trip("HV0003", 7, 120),  # an exact repeat counts twice
        trip("HV0003", 7, 300),
        trip("HV0003", 7, -30),  # picked up before the request: a clock error, left out
        trip("HV0003 ", 7, 60), trip("hv0005", 7, 60), trip("HV0001", 7, 60),  # not one of the four companies
        trip("HV0005", None, 0),  # no pickup zone: its own group
        trip("HV0005", 7, 90, request=t0 + dt.timedelta(hours=15, minutes=59, seconds=59)),  # request hour 23
    ]
    spark.createDataFrame([tuple(r[f.name] for f in RIDE_HAIL_SCHEMA) for r in rows], RIDE_HAIL_SCHEMA).write.parquet(
        f"{root}/ride_hail_trips.parquet"
    )
    got = {(r["company"], r["start_zone"], r["hour"]): r for r in ride_hail.ride_hail_wait_time(spark, root).collect()}
    assert set(got) == {("uber", 7, 8), ("lyft", None, 8), ("lyft", 7, 23)}
    uber = got[("uber", 7, 8)]
    assert (uber["trips"], uber["avg_wait"], uber["p50_wait"], uber["p90_wait"]) == (3, 180.0, 120, 300)
    assert (got[("lyft", None, 8)]["trips"], got[("lyft", None, 8)]["p90_wait"]) == (1, 0)
    assert got[("lyft", 7, 23)]["avg_wait"] == 90.0
