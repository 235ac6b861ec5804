"""Jobs over all services: SQL, written outputs, reruns, and rules that the tables don't reach."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_cab_trips
from farebox.plans import all_services, etl, quality, trip_model, zones
from farebox.sources.cab import read_cab_trips
from farebox.sources.files import read_vendor_store
from farebox.sources.monthly import month_range
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (all_services.unified_trips, all_services.UNIFIED_TRIPS_SQL),
    (all_services.route_comparison, all_services.ROUTE_COMPARISON_SQL),
    (all_services.daily_demand_anomalies, all_services.DAILY_DEMAND_ANOMALIES_SQL),
    (all_services.cases_trips_lag, all_services.CASES_TRIPS_LAG_SQL),
    (etl.ride_hail_company_report, etl.RIDE_HAIL_COMPANY_REPORT_SQL),
    (zones.zone_master, zones.ZONE_MASTER_SQL),
    (quality.cab_cleaning_audit, quality.CAB_CLEANING_AUDIT_SQL),
]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_jobs_match_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert_matches_sql(job(spark, folder), folder, sql)


def test_unified_table_replaces_single_months(spark, small):
    root, out = scratch(), scratch()
    rides = spark.read.parquet(f"{small}/ride_hail_trips.parquet")
    for fleet in ("yellow", "green"):
        spark.read.parquet(f"{small}/{fleet}_trips.parquet").write.parquet(f"{root}/{fleet}_trips.parquet")
    odd_id = F.when(F.col("source_month") == "2019-03-01", "HV 9/x ").otherwise(F.col("vendor_id"))
    rides.withColumn("vendor_id", odd_id).write.parquet(f"{root}/ride_hail_trips.parquet")
    first = all_services.unified_trips(spark, root, out)
    assert rows_of(first) == rows_of(all_services.unified_trips(spark, root))
    assert os.path.isdir(f"{out}/service=yellow/source_month=2019-03-01")
    # The licence ids of March are corrected, and April loses its ride-hail trips; only March is ingested again.
    rides.filter("source_month <> DATE '2019-04-01'").write.mode("overwrite").parquet(f"{root}/ride_hail_trips.parquet")
    again = all_services.unified_trips(spark, root, out, months=[dt.date(2019, 3, 1)])
    assert rows_of(again) == rows_of(all_services.unified_trips(spark, small))


def test_company_report_opens_only_its_files(spark, small):
    store = scratch()
    etl.ride_hail_vendor_split(spark, small, out=store)
    alone = read_vendor_store(spark, store, ["via"])
    assert alone.inputFiles() and all("/company=via/" in path for path in alone.inputFiles())
    whole = etl.report_from_store(spark, store)
    assert rows_of(etl.report_from_store(spark, store, ["via"])) == rows_of(whole.filter("company = 'via'"))


def test_vendor_split_empties_months_that_lost_their_trips(spark, small):
    root, store = scratch(), scratch()
    rides = spark.read.parquet(f"{small}/ride_hail_trips.parquet")
    etl.ride_hail_vendor_split(spark, small, out=store)
    rides.filter("vendor_id <> 'HV0005'").write.parquet(f"{root}/ride_hail_trips.parquet")
    etl.ride_hail_vendor_split(spark, root, out=store)
    report = {(r.company, r.source_month): r.trips for r in etl.report_from_store(spark, store).collect()}
    assert {n for (company, _), n in report.items() if company == "lyft"} == {0}
    assert sum(report.values()) == rides.filter("vendor_id IN ('HV0002', 'HV0003', 'HV0004')").count()


def test_company_report_of_an_empty_table(spark, small):
    root, out = scratch(), scratch()
    spark.read.parquet(f"{small}/ride_hail_trips.parquet").limit(0).write.parquet(f"{root}/ride_hail_trips.parquet")
    assert etl.ride_hail_company_report(spark, root, out).count() == 0
    assert glob.glob(f"{out}/report/*.csv")


def test_days_are_filled_between_the_first_and_the_last(spark):
    day = dt.date(2020, 1, 1)
    rows = [("a", day + dt.timedelta(k), k + 10, day, day + dt.timedelta(5)) for k in (-3, 1, 4, 9)] + [("b", None, 7, day, day + dt.timedelta(1))]
    counts = spark.createDataFrame(rows, "service string, day date, trips long, first date, last date")
    found = sorted(tuple(r) for r in all_services.every_day(counts).collect())
    assert found == [("a", day + dt.timedelta(k), {1: 11, 4: 14}.get(k, 0)) for k in range(6)] + [("b", day + dt.timedelta(k), 0) for k in range(2)]


def test_median_of_an_even_number_of_trips(spark, small):
    found = {(r.start_zone, r.drop_zone, r.year): r.cab_fare for r in all_services.route_comparison(spark, small).collect()}
    fares: dict = {}
    for r in all_services.unified_trips(spark, small).filter("fare > 0 AND seconds > 0 AND service IN ('yellow', 'green')").collect():
        fares.setdefault((r.start_zone, r.drop_zone, r.pickup_datetime.year), []).append(r.fare)
    for route, fare in found.items():
        ordered = sorted(fares[route])
        assert fare == pytest.approx((ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]) / 2)


def test_zone_master_reads_csv_files(spark, small):
    root = scratch()
    spark.read.parquet(f"{small}/zone_lookup.parquet").write.parquet(f"{root}/zone_lookup.parquet")
    for table in ("zone_names", "zone_shapes"):
        spark.read.parquet(f"{small}/{table}.parquet").toPandas().to_csv(f"{root}/{table}.csv", index=False)
    assert rows_of(zones.zone_master(spark, root)) == rows_of(zones.zone_master(spark, small))
    assert rows_of(zones.zone_shapes_load(spark, root)) == rows_of(zones.zone_shapes_load(spark, small))


def test_audit_keeps_removed_trips_with_their_reason(spark, small):
    out = scratch()
    report = quality.cab_cleaning_audit(spark, small, out)
    removed = spark.read.parquet(f"{out}/removed/yellow")
    assert {"tpep_pickup_datetime", "tolls_amount", "outcome"} <= {*removed.columns}
    counts = {(r.source_month, r.outcome): r.trips for r in report.filter("service = 'yellow' AND outcome <> 'clean'").collect()}
    assert {(r.source_month, r.outcome): r["count"] for r in removed.groupBy("source_month", "outcome").count().collect()} == counts
    clean = report.filter("outcome = 'clean'").agg(F.sum("trips")).first()[0]
    assert clean == clean_cab_trips(read_cab_trips(spark, small)).count()


def test_trip_model_beats_the_mean_and_scores_new_trips(spark, medium):
    out = scratch()
    report = trip_model.trip_amount_model(spark, medium, out).collect()
    assert {(r.service, r.split) for r in report} == {(s, p) for s in ("yellow", "green") for p in ("train", "test")}
    assert all(r.rmse < r.baseline_rmse for r in report)
    predictions = spark.read.parquet(f"{out}/predictions")
    assert predictions.count() == sum(r.trips for r in report if r.split == "test")
    saved = PipelineModel.load(f"{out}/model/green")
    new = clean_cab_trips(read_cab_trips(spark, medium, ["green"], month_range("2021-01", "2021-03"))).drop("total_amount", "fare_amount", "tip_amount")
    scored = trip_model.predict_amounts(saved, new).filter("pickup_datetime >= TIMESTAMP_NTZ '2020-01-01'")
    stored = predictions.filter("service = 'green' AND source_month BETWEEN DATE '2021-01-01' AND DATE '2021-03-31'")
    assert rows_of(scored.select("pickup_datetime", "prediction")) == rows_of(stored.select("pickup_datetime", "prediction"))
