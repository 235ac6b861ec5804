"""Column expressions on rows built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions import (
    company_display_name,
    company_of,
    day_name,
    is_listed_vendor,
    is_shared,
    month_label,
    month_name,
    month_start_from_label,
    round_half_away,
    tip_class,
    trip_seconds,
    trip_speed,
    weekday,
)


def test_trip_seconds_is_wall_clock_and_ignores_session_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 14, 1, 50), dt.datetime(2021, 3, 14, 3, 10))],
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(trip_seconds("a", "b")).first()[0] == 4800
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_trip_seconds_may_be_zero_or_negative(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 10, 0, 5), dt.datetime(2020, 1, 1, 10, 0, 5)),
         (dt.datetime(2020, 1, 1, 10, 0, 5), dt.datetime(2020, 1, 1, 10, 0, 0))],
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
    )
    assert [r[0] for r in df.select(trip_seconds("a", "b")).collect()] == [0, -5]


def test_trip_speed_null_on_zero_or_null_seconds(spark):
    df = spark.createDataFrame([(2.0, 0), (2.0, None), (-1.0, -1800), (3.0, 3600)], "d DOUBLE, s BIGINT")
    assert [r[0] for r in df.select(trip_speed("d", "s")).collect()] == [None, None, 2.0, 3.0]


def test_month_label_is_unpadded_and_parses_back(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 31, 23, 59),), (dt.datetime(2023, 12, 1),)], "t TIMESTAMP_NTZ")
    rows = df.select(month_label("t").alias("m")).select("m", month_start_from_label("m")).collect()
    assert [tuple(r) for r in rows] == [("1-2019", dt.date(2019, 1, 1)), ("12-2023", dt.date(2023, 12, 1))]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (20.244999999999997,), (2.675,), (None,)], "x DOUBLE")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [1.01, -1.01, 20.25, 2.68, None]


def test_weekday_names_and_month_names(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 0, 0),), (dt.datetime(2023, 1, 7, 23, 0),)], "t TIMESTAMP_NTZ")
    rows = df.select(weekday("t").alias("w")).select("w", day_name("w")).collect()
    assert [tuple(r) for r in rows] == [(1, "Sunday"), (7, "Saturday")]
    m = spark.range(1, 13).select(month_name("id")).collect()
    assert m[0][0] == "January" and m[11][0] == "December"


def test_shared_flag_truth_table(spark):
    # (request, match) -> shared; null never equals 'Y' and lower case does not count
    cases = [("Y", None, True), ("N", None, False), (None, "Y", True), (None, None, False), ("y", "N", False), ("N", "Y", True)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "shared_request_flag STRING, shared_match_flag STRING")
    assert [r[0] for r in df.select(is_shared()).collect()] == [c[2] for c in cases]


def test_tip_class(spark):
    df = spark.createDataFrame([(1.5,), (0.0,), (-2.0,), (None,)], "tips DOUBLE")
    assert [r[0] for r in df.select(tip_class()).collect()] == ["tipped", "untipped", None, None]


def test_vendor_ids_compare_exactly(spark):
    ids = ["HV0002", "HV0003", "HV0003 ", "hv0005", "HV0001", None, "HV0005"]
    df = spark.createDataFrame([(v,) for v in ids], "vendor_id STRING")
    rows = df.select(is_listed_vendor(), company_of(), company_display_name()).collect()
    assert [tuple(r) for r in rows] == [
        (True, "juno", "Juno"), (True, "uber", "Uber"), (False, None, None), (False, None, None),
        (False, None, None), (None, None, None), (True, "lyft", "Lyft"),
    ]
    assert spark.createDataFrame([("HV0004",)], "vendor_id STRING").select(F.col("vendor_id")).first()[0] == "HV0004"


def test_in_months_covers_runs_across_years_and_gaps(spark):
    import datetime as dt

    from farebox.sources.monthly import in_months, months_of_years, next_month

    assert next_month(dt.date(2019, 12, 1)) == dt.date(2020, 1, 1)
    assert len(months_of_years([2019, 2019, 2021])) == 24
    days = [dt.date(2019, 10, 31), dt.date(2019, 11, 1), dt.date(2019, 12, 15), dt.date(2020, 1, 31),
            dt.date(2020, 2, 1), dt.date(2020, 3, 31), dt.date(2020, 4, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    months = [dt.date(2019, 11, 1), dt.date(2019, 12, 1), dt.date(2020, 1, 1), dt.date(2020, 3, 1)]
    kept = sorted(r["d"] for r in df.filter(in_months("d", months)).collect())
    assert kept == [dt.date(2019, 11, 1), dt.date(2019, 12, 15), dt.date(2020, 1, 31), dt.date(2020, 3, 31)]
    assert df.filter(in_months("d", [])).count() == 0
