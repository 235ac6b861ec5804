"""Streams over files that arrive in two steps, with restarts in between."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from farebox.plans import cab, ride_hail
from farebox.streaming import jobs
from tests.conftest import rows_of


def _arrive(spark, src_root: str, dst_root: str, table: str, cond) -> None:
    spark.read.parquet(os.path.join(src_root, f"{table}.parquet")).filter(cond).write.mode("append").parquet(
        os.path.join(dst_root, f"{table}.parquet")
    )


def test_ingest_and_counters_resume_without_loss_or_doubling(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = F.col("source_month") < F.lit("2021-01-01").cast("date")
    _arrive(spark, small, root, "ride_hail_trips", early)

    first = jobs.stream_ride_hail_ingest(spark, root).count()
    assert first == ride_hail.listed(spark, root).count()

    _arrive(spark, small, root, "ride_hail_trips", ~early)
    full_ingest = jobs.stream_ride_hail_ingest(spark, root)
    again = jobs.stream_ride_hail_ingest(spark, root)
    batch = ride_hail.listed(spark, small).select(*full_ingest.columns)
    assert rows_of(full_ingest) == rows_of(batch)
    assert rows_of(again) == rows_of(batch)


def test_running_counters_equal_batch_after_two_arrivals(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = F.col("source_month") < F.lit("2020-06-01").cast("date")
    _arrive(spark, small, root, "ride_hail_trips", early)
    jobs.stream_tip_trend(spark, root).count()
    jobs.stream_zone_hourly_pickups(spark, root).count()
    _arrive(spark, small, root, "ride_hail_trips", ~early)

    tips = jobs.stream_tip_trend(spark, root)
    batch = ride_hail.tip_trend(spark, small).filter((F.col("tip_count") + F.col("without_tip_count")) > 0)
    listed_months = ride_hail.listed(spark, small).select("company", F.year("source_month").alias("year"), F.month("source_month").alias("month")).distinct()
    batch_all = ride_hail.tip_trend(spark, small).join(listed_months, ["company", "year", "month"], "left_semi")
    assert rows_of(tips) == rows_of(batch_all)
    assert batch.count() <= tips.count()

    hourly = jobs.stream_zone_hourly_pickups(spark, root)
    rides = spark.read.parquet(os.path.join(small, "ride_hail_trips.parquet")).filter(F.col("pickup_datetime").isNotNull())
    expected = rides.groupBy("start_zone", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    assert rows_of(hourly) == rows_of(expected)


def test_cab_stream_equals_weighted_batch(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = F.col("source_month") < F.lit("2019-01-01").cast("date")
    for t in ("yellow_trips", "green_trips"):
        _arrive(spark, small, root, t, early)
    jobs.stream_cab_monthly_metrics(spark, root).count()
    for t in ("yellow_trips", "green_trips"):
        _arrive(spark, small, root, t, ~early)
    got = jobs.stream_cab_monthly_metrics(spark, root)
    want = cab.cab_monthly_metrics_weighted(spark, small)
    assert rows_of(got) == rows_of(want)


def test_replaced_month_counts_once(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(root, "ride_hail_trips.parquet")
    rides = spark.read.parquet(os.path.join(small, "ride_hail_trips.parquet"))
    rides.write.partitionBy("source_month").parquet(table)
    jobs.stream_tip_trend(spark, root).count()
    jobs.stream_zone_hourly_pickups(spark, root).count()
    jobs.stream_ride_hail_ingest(spark, root).count()

    month = rides.filter("vendor_id = 'HV0003'").agg(F.max("source_month")).first()[0]
    again = rides.filter((F.col("source_month") == F.lit(month)) & (F.col("vendor_id") != "HV0003"))
    again.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_month").parquet(table)

    now = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(table).write.parquet(os.path.join(now, "ride_hail_trips.parquet"))
    for job in (jobs.stream_tip_trend, jobs.stream_zone_hourly_pickups, jobs.stream_ride_hail_ingest):
        assert rows_of(job(spark, root)) == rows_of(job(spark, now))
    ingested = jobs.stream_ride_hail_ingest(spark, root)
    assert rows_of(ingested) == rows_of(ride_hail.listed(spark, root).select(*ingested.columns))


def test_files_dated_long_ago_count(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = F.col("source_month") < F.lit("2021-01-01").cast("date")
    _arrive(spark, small, root, "ride_hail_trips", early)
    jobs.stream_shared_trips_per_company(spark, root).count()
    table = os.path.join(root, "ride_hail_trips.parquet")
    known = set(os.listdir(table))
    _arrive(spark, small, root, "ride_hail_trips", ~early)
    for name in set(os.listdir(table)) - known:
        then = os.path.getmtime(os.path.join(table, name)) - 30 * 86400
        os.utime(os.path.join(table, name), (then, then))
    assert rows_of(jobs.stream_shared_trips_per_company(spark, root)) == rows_of(jobs.stream_shared_trips_per_company(spark, small))


def test_second_store_holds_all_trips(spark, small):
    stores = [os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store") for _ in range(2)]
    first, second = (jobs.stream_ride_hail_ingest(spark, small, out) for out in stores)
    assert rows_of(first) == rows_of(second)


def test_changed_rule_starts_fresh_state(spark, small):
    def count(least):
        return jobs.sums_by_month(
            "rule_check", [small], jobs.ride_hail_stream(spark, small),
            lambda months: jobs.read_ride_hail(spark, small, months).filter(F.col("trip_time") > least), ["vendor_id"],
        )

    rides = jobs.read_ride_hail(spark, small)
    for least in (0, 900, 10**9):
        want = rides.filter(F.col("trip_time") > least).groupBy("source_month", "vendor_id").agg(F.count(F.lit(1)).alias("trips"))
        assert rows_of(count(least)) == rows_of(want)


def test_changed_ingest_rule_starts_fresh_state(spark, small, monkeypatch):
    used, split = [], jobs.ride_hail_vendor_split
    monkeypatch.setattr(jobs, "for_arrived_months", lambda stream, checkpoint, renew: used.append(checkpoint))
    for rule in ("true", "true", "company = 'uber'"):
        monkeypatch.setattr(jobs, "ride_hail_vendor_split", lambda *args, rule=rule: split(*args).filter(rule))
        jobs.stream_ride_hail_ingest(spark, small)
    assert used[0] == used[1] != used[2]
