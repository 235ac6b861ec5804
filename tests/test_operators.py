"""Operators on rows built by the tests: cleaning bounds, the two-level
combination, joins, pivots, shares and top rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.operators import (
    bounded_broadcast,
    clean_cab_trips,
    pivot_fixed,
    positive_trips,
    share_of_total,
    top_per_group,
    with_zones,
)
from farebox.plans.cab import combine_monthly, monthly_metrics_by_source
from farebox.plans.zones import dedup_zone_names, typed_shapes, validate_unique_ids

CAB_SCHEMA = (
    "service STRING, source_month DATE, pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, "
    "PULocationID INT, DOLocationID INT, trip_distance DOUBLE, RatecodeID INT, fare_amount DOUBLE, "
    "tip_amount DOUBLE, total_amount DOUBLE, passenger_count DOUBLE"
)


def trip(month, pu, minutes, dist=1.0, total=10.0, fare=8.0, tip=1.0, pax=1.0, rate=1, pu_zone=1):
    p = pu
    return ("yellow", month, p, p + dt.timedelta(minutes=minutes), pu_zone, 2, dist, rate, fare, tip, total, pax)


def test_clean_keeps_bounds_and_drops_dirt(spark):
    m = dt.date(2019, 1, 1)
    rows = [
        trip(m, dt.datetime(2017, 1, 1, 0, 0), 10),  # starts exactly at the lower bound: kept
        trip(m, dt.datetime(2023, 12, 30, 23, 50), 10),  # ends exactly at the upper bound: kept
        trip(m, dt.datetime(2023, 12, 30, 23, 55), 10),  # ends after midnight of 2023-12-31: dropped
        trip(m, dt.datetime(2009, 1, 1, 10, 0), 10),  # stray old pickup: dropped
        trip(m, dt.datetime(2019, 1, 5, 10, 0), 0),  # zero duration: null speed, dropped
        trip(m, dt.datetime(2019, 1, 5, 10, 0), 1, dist=5.0),  # 300 mph: dropped
        trip(m, dt.datetime(2019, 1, 5, 10, 0), 10, pax=None),  # incomplete: dropped
        trip(m, dt.datetime(2019, 1, 5, 10, 0), 10),  # repeated row: both count
        trip(m, dt.datetime(2019, 1, 5, 10, 0), 10),
    ]
    df = spark.createDataFrame(rows, CAB_SCHEMA)
    assert clean_cab_trips(df).count() == 4


def test_positive_trips_drop_untipped(spark):
    m = dt.date(2019, 1, 1)
    df = spark.createDataFrame(
        [trip(m, dt.datetime(2019, 1, 5), 10, tip=0.0), trip(m, dt.datetime(2019, 1, 5), 10, tip=None),
         trip(m, dt.datetime(2019, 1, 5), 10)],
        CAB_SCHEMA,
    )
    assert positive_trips(df).count() == 1


def test_combination_is_unweighted_and_sums_durations(spark):
    # One big file and one file holding a single stray row of the same pickup month.
    jan, feb = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    rows = [trip(jan, dt.datetime(2019, 1, 10, 8, 0), 10, total=10.0) for _ in range(9)]
    rows.append(trip(feb, dt.datetime(2019, 1, 20, 8, 0), 20, total=30.0))
    clean = clean_cab_trips(spark.createDataFrame(rows, CAB_SCHEMA))
    r = combine_monthly(monthly_metrics_by_source(clean)).first()
    assert r["month_year"] == "1-2019"
    assert r["avg_total_amount"] == 20.0  # mean of the file means 10 and 30, not 12
    assert r["avg_time_diff"] == 1800.0  # 600 s + 1200 s: the per-file means are summed
    assert r["total_passenger_count"] == 10.0


def test_with_zones_keeps_every_trip_and_na_strings(spark):
    trips = spark.createDataFrame([(1, 264), (264, 999), (None, 1), (1, 1)], "PULocationID INT, DOLocationID INT")
    zones = spark.createDataFrame(
        [(1, "EWR", "Newark Airport", "EWR"), (264, "Unknown", "NA", "N/A")],
        "LocationID INT, Borough STRING, Zone STRING, service_zone STRING",
    )
    out = with_zones(trips, zones).orderBy(F.col("PULocationID").asc_nulls_first(), "DOLocationID").collect()
    assert len(out) == 4
    assert out[3]["PU_zone"] == "NA" and out[3]["PU_service_zone"] == "N/A" and out[3]["DO_zone"] is None
    assert out[0]["PU_borough"] is None and out[0]["DO_borough"] == "EWR"


def test_bounded_broadcast_falls_back_when_large(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in bounded_broadcast(small, max_rows=100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in bounded_broadcast(big, max_rows=100)._jdf.queryExecution().logical().toString().lower()


def test_pivot_fixed_keeps_all_columns(spark):
    df = spark.createDataFrame([(1, 2, 5.0), (1, 3, 6.0), (2, 2, 7.0)], "r INT, c INT, v DOUBLE")
    out = pivot_fixed(df, ["r"], "c", [1, 2, 3], "v").orderBy("r").collect()
    assert [tuple(x) for x in out] == [(1, None, 5.0, 6.0), (2, None, 7.0, None)]


def test_share_of_total_sums_to_one_and_handles_zero(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 0), ("b", 0)], "g STRING, v BIGINT")
    out = {(r["g"], r["v"]): r["share"] for r in share_of_total(df, "v", ["g"]).collect()}
    assert out[("a", 1)] == 0.25 and out[("a", 3)] == 0.75 and out[("b", 0)] is None


def test_top_per_group_breaks_ties_by_lower_id(spark):
    df = spark.createDataFrame([("v", 5, 2.0), ("v", 3, 2.0), ("v", 9, 1.0), ("w", 1, None), ("w", 2, 0.5)], "g STRING, z INT, x DOUBLE")
    out = top_per_group(df.filter(F.col("x").isNotNull()), ["g"], [F.col("x"), -F.col("z")], ["z", "x"])
    assert sorted(tuple(r) for r in out.collect()) == [("v", 3, 2.0), ("w", 2, 0.5)]


def test_zone_names_dedup_takes_first_row(spark):
    names = spark.createDataFrame(
        [(5, 1.0, "b", 56, "Queens"), (2, 2.0, "a ", 56, "Queens"), (3, 3.0, "x", 7, "Bronx")],
        "row_index BIGINT, Shape_Area DOUBLE, zone STRING, LocationId INT, borough STRING",
    )
    out = {r["LocationId"]: tuple(r) for r in dedup_zone_names(names).collect()}
    assert out[56] == (56, "a ", "Queens", 2.0, 2) and out[7][-1] == 1


def test_typed_shapes_drop_non_integer_ids(spark):
    shapes = spark.createDataFrame(
        [(" 12 ", "z", "POLYGON ((0 0, 1 0, 1 1, 0 0))"), ("12a", "z", "g"), ("", "z", "g"), ("7", "y", "g")],
        "location_id STRING, zone STRING, geometry STRING",
    )
    assert sorted(r["location_id"] for r in typed_shapes(shapes).collect()) == [7, 12]


def test_validate_unique_ids_rejects_repeats_and_nulls(spark):
    import pytest

    with pytest.raises(ValueError):
        validate_unique_ids(spark.createDataFrame([(1,), (1,)], "LocationID INT"), "LocationID")
    with pytest.raises(ValueError):
        validate_unique_ids(spark.createDataFrame([(1,), (None,)], "LocationID INT"), "LocationID")


def test_reports_come_back_in_report_order(spark, small):
    from farebox.plans import cab, model, ride_hail

    monthly = [(r["service"], r["month_year"]) for r in cab.cab_monthly_metrics(spark, small).collect()]
    assert monthly == sorted(monthly) and len(monthly) > 12
    codes = [(r["service"], r["RatecodeID"]) for r in cab.cab_rate_code_metrics(spark, small).collect()]
    assert codes == sorted(codes, key=lambda k: (k[0], -1 if k[1] is None else k[1]))
    dated = [(r["service"], r["month_start"]) for r in cab.cab_monthly_chronological(spark, small).collect()]
    assert dated == sorted(dated, key=lambda k: (k[0], k[1] is not None, k[1]))
    growth = [(r["company"], r["month_start"]) for r in ride_hail.shared_company_growth(spark, small).collect()]
    assert growth == sorted(growth)
    preds = [r["service"] for r in model.cab_amount_model(spark, small).collect()]
    assert preds == sorted(preds)
