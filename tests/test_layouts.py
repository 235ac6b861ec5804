"""Jobs give the same answers on a folder of tables and on a folder of monthly files.

The monthly layout is written here from the small tables: one file per
service and month named ``{service}_tripdata_{yyyy}-{MM}.parquet``, without a
``source_month`` column, with the integer/double drift that delivered files
show in alternate months, and with the ride-hail licence and zone columns
under the names the city publishes.
"""

from __future__ import annotations

import contextlib
import io
import json
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from farebox.plans import cab, etl, market, pandemic, quality, ride_hail, stats
from farebox.sources.monthly import RIDE_HAIL_FILE_NAMES
from farebox.streaming import jobs as streams
from tests.conftest import rows_of

# (table, file prefix, column whose type drifts, type in alternate months)
TRIP_TABLES = [
    ("yellow_trips", "yellow", "passenger_count", pa.int64()),
    ("green_trips", "green", "passenger_count", pa.float64()),
    ("ride_hail_trips", "fhvhv", "trip_time", pa.float64()),
]

SIDE_TABLES = ["zone_lookup", "zone_names", "zone_shapes", "daily_cases"]


def _write_monthly_layout(src: str, dest: str) -> None:
    to_file_names = {v: k for k, v in RIDE_HAIL_FILE_NAMES.items()}
    for table, prefix, drift_col, drift_type in TRIP_TABLES:
        t = pq.read_table(os.path.join(src, f"{table}.parquet"))
        for i, month in enumerate(sorted(pc.unique(t["source_month"]).to_pylist())):
            part = t.filter(pc.equal(t["source_month"], pa.scalar(month, t["source_month"].type)))
            part = part.drop_columns(["source_month"])
            if i % 2:
                j = part.column_names.index(drift_col)
                part = part.set_column(j, drift_col, pc.cast(part[drift_col], drift_type))
            if prefix == "fhvhv":
                part = part.rename_columns([to_file_names.get(c, c) for c in part.column_names])
            pq.write_table(part, os.path.join(dest, f"{prefix}_tripdata_{month:%Y-%m}.parquet"))
    for table in SIDE_TABLES:
        pq.write_table(pq.read_table(os.path.join(src, f"{table}.parquet")), os.path.join(dest, f"{table}.parquet"))


@pytest.fixture(scope="module")
def monthly_root(small) -> str:
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_monthly_layout(small, dest)
    return dest


JOBS = [
    cab.cab_monthly_metrics,
    cab.cab_rate_code_metrics,
    cab.cab_payment_mix,
    cab.cab_zone_pair_flows,
    ride_hail.tip_trend,
    ride_hail.shared_trips_per_company,
    ride_hail.trip_duration_by_zone,
    ride_hail.top_pickup_zones,
    pandemic.demand_displacement,
    pandemic.yearly_avg_fare,
    market.zone_activity_scorecard,
    quality.source_coverage,
    quality.stray_trips_report,
    quality.duplicate_trips_report,
    stats.cab_metric_correlations,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_monthly_files_give_the_table_results(spark, small, monthly_root, job):
    assert rows_of(job(spark, monthly_root)) == rows_of(job(spark, small))


def test_monthly_read_widens_drifting_types_and_renames_ride_hail_columns(spark, monthly_root):
    from farebox.sources.tables import read_table

    yellow = dict(read_table(spark, monthly_root, "yellow_trips").dtypes)
    rides = dict(read_table(spark, monthly_root, "ride_hail_trips").dtypes)
    assert yellow["passenger_count"] == "double" and yellow["source_month"] == "date"
    assert {"vendor_id", "start_zone", "drop_zone"} <= set(rides) and "hvfhs_license_num" not in rides


def test_month_limited_jobs_open_only_their_monthly_files(spark, monthly_root):
    def months_read(df):
        return sorted({re.search(r"_tripdata_(\d{4}-\d{2})", f).group(1) for f in df.inputFiles()})

    spring = months_read(pandemic.demand_displacement(spark, monthly_root))
    assert spring and set(spring) <= {"2019-03", "2019-04", "2019-05", "2020-03", "2020-04", "2020-05"}
    assert months_read(pandemic.fare_by_hour_weekday(spark, monthly_root)) == ["2021-04"]
    assert {m[:4] for m in months_read(ride_hail.daily_tips(spark, monthly_root))} == {"2019"}
    assert min(months_read(cab.cab_zone_metrics_by_source(spark, monthly_root))) >= "2019-01"


def _write_delivered_side_files(src: str, dest: str) -> None:
    lookup = pq.read_table(os.path.join(src, "zone_lookup.parquet")).to_pandas()
    lookup.to_csv(os.path.join(dest, "taxi_zone_lookup.csv"), index=False)
    cases = pq.read_table(os.path.join(src, "daily_cases.parquet")).to_pandas()
    cases["CASE_COUNT"] = cases["CASE_COUNT"].astype("Int64")  # whole numbers, blank when missing
    cases["PROBABLE_CASE_COUNT"] = 0  # the published file carries more columns after the first two
    cases.to_csv(os.path.join(dest, "cases-by-day.csv"), index=False)
    shapes = pq.read_table(os.path.join(src, "zone_shapes.parquet")).to_pylist()
    features = [
        {"type": "Feature", "properties": {"location_id": r["location_id"], "zone": r["zone"]}, "geometry": r["geometry"]}
        for r in shapes
    ]
    with open(os.path.join(dest, "taxi_zones.geojson"), "w", encoding="utf-8") as f:
        json.dump({"type": "FeatureCollection", "features": features}, f, indent=1)
    pq.write_table(pq.read_table(os.path.join(src, "zone_names.parquet")), os.path.join(dest, "zone_names.parquet"))


@pytest.fixture(scope="module")
def delivered_root(small) -> str:
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_monthly_layout(small, dest)
    for table in SIDE_TABLES:
        os.remove(os.path.join(dest, f"{table}.parquet"))
    _write_delivered_side_files(small, dest)
    return dest


SIDE_JOBS = [
    pandemic.fares_with_cases,
    pandemic.monthly_cases,
    market.borough_monthly_pickups,
    market.zone_activity_scorecard,
    ride_hail.top_shared_zone,
    ride_hail.longest_trip_zone_overall,
    cab.cab_zone_map_metrics,
]


@pytest.mark.parametrize("job", SIDE_JOBS, ids=[j.__name__ for j in SIDE_JOBS])
def test_delivered_side_files_give_the_table_results(spark, small, delivered_root, job):
    assert rows_of(job(spark, delivered_root)) == rows_of(job(spark, small))


@pytest.fixture(scope="module")
def curated_root(spark, small) -> str:
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cab.cab_trip_ingest(spark, small, out=os.path.join(dest, "cab_trips.parquet"))
    etl.ride_hail_time_etl(spark, small, out=os.path.join(dest, "ride_hail_trips.parquet"))
    for table in SIDE_TABLES:
        pq.write_table(pq.read_table(os.path.join(small, f"{table}.parquet")), os.path.join(dest, f"{table}.parquet"))
    return dest


CURATED_JOBS = [
    streams.stream_cab_monthly_metrics,
    streams.stream_tip_trend,
    streams.stream_zone_hourly_pickups,
    cab.cab_monthly_metrics,
    cab.cab_rate_code_metrics,
    cab.cab_zone_map_metrics,
    cab.cab_payment_mix,
    pandemic.demand_displacement,
    pandemic.yearly_avg_fare,
    market.monthly_tip_share_of_fare,
    ride_hail.tip_trend,
    ride_hail.tips_per_zone,
    stats.cab_metric_correlations,
]


@pytest.mark.parametrize("job", CURATED_JOBS, ids=[j.__name__ for j in CURATED_JOBS])
def test_ingested_tables_give_the_table_results(spark, small, curated_root, job):
    assert rows_of(job(spark, curated_root)) == rows_of(job(spark, small))


def test_ingested_tables_are_pruned_by_service_and_month(spark, curated_root):
    def partition_filters(df):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain("formatted")
        return [line for line in buf.getvalue().splitlines() if line.startswith("PartitionFilters")]

    spring = partition_filters(pandemic.period_stats(spark, curated_root))
    assert len(spring) == 1 and "service" in spring[0] and "2019-03-01" in spring[0] and "2018" not in spring[0]
    tips = partition_filters(ride_hail.daily_tips(spark, curated_root))
    assert len(tips) == 1 and ">= 2019-01-01" in tips[0] and "< 2020-01-01" in tips[0]


def test_displacement_skips_and_reports_an_absent_spring_file(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_monthly_layout(small, folder)
    os.remove(os.path.join(folder, "yellow_tripdata_2019-04.parquet"))  # this month's file was never delivered
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = pandemic.demand_displacement(spark, folder, out=out)
    assert result.count() > 0
    missing = [r["source_month"] for r in spark.read.csv(f"{out}/missing_months", header=True, inferSchema=True).collect()]
    assert [str(m) for m in missing] == ["2019-04-01"]
    stats = {r["period"]: r["trips"] for r in spark.read.csv(f"{out}/period_stats", header=True, inferSchema=True).collect()}
    full = {r["period"]: r["trips"] for r in pandemic.period_stats(spark, small).collect()}
    assert stats["after"] == full["after"] and stats["before"] < full["before"]
