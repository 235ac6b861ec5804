"""Sources and sinks: type drift, kept 'NA' strings, and written outputs read back."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.plans import cab, etl, pandemic
from farebox.sources.cab import scan_cab_files
from farebox.sources.cases import read_cases_csv
from farebox.sources.sinks import check_row_counts, write_partitioned
from farebox.sources.zones import read_zone_geojson, read_zone_lookup_csv
from tests.conftest import rows_of


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_scan_tolerates_type_drift_between_files(spark, small):
    d = scratch()
    y = spark.read.parquet(os.path.join(small, "yellow_trips.parquet"))
    a = y.filter("source_month < DATE '2019-01-01'").withColumn("passenger_count", F.col("passenger_count").cast("bigint"))
    b = y.filter("source_month >= DATE '2019-01-01'")
    a.write.parquet(f"{d}/a")
    b.write.parquet(f"{d}/b")
    out = scan_cab_files(spark, [f"{d}/a", f"{d}/b"], "yellow")
    assert dict(out.dtypes)["passenger_count"] == "double"
    assert out.count() == y.count()


def test_zone_csv_keeps_na_strings(spark):
    d = scratch()
    with open(f"{d}/zones.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n264,Unknown,NA,N/A\n265,,Outside,\n")
    rows = {r["LocationID"]: r for r in read_zone_lookup_csv(spark, f"{d}/zones.csv").collect()}
    assert rows[264]["Zone"] == "NA" and rows[264]["service_zone"] == "N/A"


def test_geojson_geometry_stays_text(spark):
    d = scratch()
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"location_id": "1", "zone": "Newark Airport"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}}]}
    with open(f"{d}/zones.geojson", "w") as f:
        json.dump(doc, f, indent=2)
    r = read_zone_geojson(spark, f"{d}/zones.geojson").first()
    assert r["location_id"] == "1" and json.loads(r["geometry"])["type"] == "Polygon"


def test_cases_csv_declared_schema(spark):
    d = scratch()
    with open(f"{d}/cases.csv", "w") as f:
        f.write("date_of_interest,CASE_COUNT\n02/29/2020,1\n03/01/2020,\n03/02/2020,5\n")
    df = read_cases_csv(spark, f"{d}/cases.csv")
    assert df.dtypes == [("date_of_interest", "string"), ("CASE_COUNT", "bigint")]
    got = {(r["year"], r["month"]): (r["monthly_cases"], r["days"]) for r in pandemic.cases_by_month(df).collect()}
    assert got == {(2020, 2): (1, 1), (2020, 3): (5, 2)}


def test_dynamic_overwrite_replaces_only_rerun_months(spark):
    d = scratch()
    df = spark.createDataFrame([("a", 1), ("b", 2)], "m STRING, v INT")
    write_partitioned(df, d, ["m"])
    write_partitioned(spark.createDataFrame([("a", 9)], "m STRING, v INT"), d, ["m"])
    assert sorted(tuple(r) for r in spark.read.parquet(d).select("m", "v").collect()) == [("a", 9), ("b", 2)]


def test_row_count_check_fails_on_difference(spark):
    a = spark.createDataFrame([("x",), ("x",)], "k STRING")
    with pytest.raises(RuntimeError):
        check_row_counts(a, a.limit(1), ["k"])
    check_row_counts(a, a, ["k"])


def test_monthly_report_files(spark, small):
    d = scratch()
    result = cab.cab_monthly_metrics(spark, small, out=d)
    finals = sorted(glob.glob(f"{d}/final/service=*/*.csv"))
    assert len(finals) == 2
    for path in finals:
        lines = open(path).read().splitlines()
        assert lines[0].startswith("month_year,")
        labels = [ln.split(",")[0] for ln in lines[1:]]
        assert labels == sorted(labels)
    assert glob.glob(f"{d}/partials/service=yellow/source_month=*/*.csv")
    assert rows_of(result) == rows_of(cab.cab_monthly_metrics(spark, small))


def test_ingest_rerun_replaces_months(spark, small):
    d = scratch()
    first = cab.cab_trip_ingest(spark, small, out=d).count()
    second = cab.cab_trip_ingest(spark, small, out=d).count()
    assert first == second == cab.cab_trip_ingest(spark, small).count()
    recorded = spark.read.csv(f"{d}/_row_counts", header=True, inferSchema=True).collect()
    assert recorded and all(r["input_rows"] == r["output_rows"] for r in recorded)
    assert sum(r["input_rows"] for r in recorded) == first


def test_vendor_split_has_every_company_month(spark, small):
    d = scratch()
    out = etl.ride_hail_vendor_split(spark, small, out=d)
    months = {r[0] for r in spark.read.parquet(os.path.join(small, "ride_hail_trips.parquet")).select("source_month").distinct().collect()}
    for company in ("juno", "uber", "via", "lyft"):
        for m in months:
            assert os.path.isdir(f"{d}/company={company}/source_month={m.isoformat()}"), (company, m)
    assert out.count() == etl.ride_hail_vendor_split(spark, small).count()


def test_time_etl_gzip_and_absent_months(spark, small):
    d = scratch()
    out = etl.ride_hail_time_etl(spark, small, out=d, months=["2019-02-01", "2019-11-01"])
    assert glob.glob(f"{d}/source_month=2019-02-01/*.gz.parquet")
    absent = spark.read.csv(f"{d}/_absent_months", header=True).collect()
    assert [r[0] for r in absent] == ["2019-11-01"]
    assert out.count() == spark.read.parquet(os.path.join(small, "ride_hail_trips.parquet")).filter("source_month = DATE '2019-02-01'").count()


def test_displacement_job_writes_all_reports(spark, small):
    d = scratch()
    result = pandemic.demand_displacement(spark, small, out=d)
    for name in ("displacement", "period_stats", "period_comparison", "missing_months"):
        assert glob.glob(f"{d}/{name}/*.csv"), name
    assert rows_of(result) == rows_of(pandemic.demand_displacement(spark, small))
