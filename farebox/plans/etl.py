"""Ride-hail ETL: calendar columns per trip, stored per source month, and the
split of each month's trips into one store per company.

Both writers replace only the source months present in their input (dynamic
partition overwrite) and check the written row counts against the input.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.calendar import weekday
from farebox.functions.vendors import LISTED_VENDORS, company_of, is_listed_vendor, is_shared
from farebox.sources.files import read_vendor_store, stored_months
from farebox.sources.monthly import as_month
from farebox.sources.ride_hail import RIDE_HAIL_COLUMNS, read_ride_hail
from farebox.sources.sinks import check_row_counts, compare_counts, write_empty_parts, write_partitioned, write_report_csv
from farebox.streaming.state import job_folder

# Calendar columns added to every ride-hail trip, from the pickup wall clock.
CALENDAR_COLUMNS = ["year", "month", "monthday", "weekday", "hour", "date"]


def with_calendar(df: DataFrame, ts_col: str = "pickup_datetime") -> DataFrame:
    """Add pickup ``year``, ``month``, ``monthday``, ``weekday`` (1 = Sunday), ``hour`` and ``date``."""
    t = F.col(ts_col)
    return df.withColumns(
        {
            "year": F.year(t),
            "month": F.month(t),
            "monthday": F.dayofmonth(t),
            "weekday": weekday(t),
            "hour": F.hour(t),
            "date": F.to_date(t),
        }
    )


def _absent_months(spark: SparkSession, rides: DataFrame, months: Sequence[str] | None) -> DataFrame:
    """The requested months without rows; without a request, the gaps between the first and last month."""
    if months is None:
        span = F.sequence(F.min("source_month"), F.max("source_month"), F.expr("INTERVAL 1 MONTH"))
        wanted = rides.agg(span.alias("m")).select(F.explode("m").alias("source_month"))
    else:
        wanted = spark.createDataFrame([(m,) for m in months], "m STRING").select(F.col("m").cast("date").alias("source_month"))
    return wanted.join(rides.select("source_month").distinct(), "source_month", "left_anti")


def ride_hail_time_etl(
    spark: SparkSession, root: str, out: str | None = None, months: Sequence[str] | None = None
) -> DataFrame:
    """Every ride-hail trip, unchanged, with pickup calendar columns.

    With ``out``, writes one gzip-compressed Parquet folder per source month
    (rerunning replaces only those months), skips months without rows (of the requested ``months``, or
    between the first and the last) and lists them in ``out/_absent_months``, and checks the
    per-month row counts of what was written.
    """
    chosen = None if months is None else [as_month(m) for m in months]
    rides = read_ride_hail(spark, root, chosen)
    result = with_calendar(rides)
    if out is None:
        return result
    write_partitioned(result, out, ["source_month"], compression="gzip")
    write_report_csv(_absent_months(spark, rides, months), f"{out.rstrip('/')}/_absent_months")
    written = spark.read.parquet(out)
    this_run = written.join(rides.select("source_month").distinct(), "source_month", "left_semi")
    check_row_counts(rides, this_run, ["source_month"], record=f"{out.rstrip('/')}/_row_counts")
    cols = [n for n, _ in RIDE_HAIL_COLUMNS] + CALENDAR_COLUMNS
    return written.select(*cols)


def ride_hail_vendor_split(
    spark: SparkSession, root: str, out: str | None = None, months: Sequence[dt.date] | None = None
) -> DataFrame:
    """Trips of the four known companies, unchanged, with the lower-case ``company``.

    Other licence ids (case or space variants, unlisted ids, null) are dropped.
    With ``out``, writes the trips partitioned by company and source month,
    gives every company an (empty) output for every source month present, and
    checks that kept plus dropped rows equal the input rows of every month.
    ``months`` limits the split to those source months and leaves the others as stored.
    """
    all_rides = read_ride_hail(spark, root, months)
    columns = ["company", *[n for n, _ in RIDE_HAIL_COLUMNS]]
    kept = all_rides.filter(is_listed_vendor()).select(company_of().alias("company"), *columns[1:])
    if out is None:
        return kept
    out = out.rstrip("/")
    counted = all_rides.groupBy("source_month", company_of().alias("company")).agg(F.count(F.lit(1)).alias("n")).collect()  # five a month at most
    write_partitioned(kept, out, ["company", "source_month"])
    months_read = {row.source_month for row in counted}
    with_trips = {(row.company, row.source_month) for row in counted}
    without = sorted({(c, m) for c in LISTED_VENDORS.values() for m in months_read} - with_trips)
    write_empty_parts(kept.drop("company", "source_month").limit(0), [f"{out}/company={c}/source_month={m}" for c, m in without])
    written = read_vendor_store(spark, out)
    totals = spark.createDataFrame([(r.source_month, r.company, r.n) for r in counted], "source_month DATE, company STRING, n BIGINT")
    stored = written.filter(F.col("source_month").isin(months_read)).groupBy("source_month").agg(F.count(F.lit(1)).alias("n"))
    dropped = totals.filter("company IS NULL").select("source_month", "n")
    compare_counts(
        totals.groupBy("source_month").agg(F.sum("n").alias("input_rows")),
        stored.unionByName(dropped).groupBy("source_month").agg(F.sum("n").alias("output_rows")),
        ["source_month"],
        record=f"{out}/_row_counts",
    )
    return written.select(*columns)


def report_from_store(spark: SparkSession, store: str, companies: Sequence[str] | None = None) -> DataFrame:
    """Trips, sharing, tipping and money of each company and source month in the per-company store.

    With ``companies`` only their files are read, and the rows are the same as in
    the full report. Months without trips have counts and sums of 0 and no mean.
    """
    tips = F.col("tips")
    months = spark.createDataFrame(stored_months(spark, store, companies), "company STRING, source_month DATE")
    found = read_vendor_store(spark, store, companies).groupBy("company", "source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(is_shared()).alias("shared_trips"),
        F.count_if(tips > 0).alias("tipped_trips"),
        F.count_if(tips == 0).alias("untipped_trips"),
        F.sum("base_passenger_fare").alias("fares"),
        F.sum("tips").alias("tips"),
        F.sum("driver_pay").alias("driver_pay"),
        F.avg("trip_time").alias("avg_trip_time"),
    )
    return months.join(found, ["company", "source_month"], "left").na.fill(0, found.columns[2:-1])


def ride_hail_company_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the trips into the per-company store, then report every company's months from the store alone.

    The store is ``out/store`` and the report one headed CSV file in ``out/report``. Without
    ``out``, both go to a new folder under ``spark.checkpoint.dir``.
    """
    out = out or job_folder(spark, "ride_hail_company_report", root, uuid.uuid4().hex)
    ride_hail_vendor_split(spark, root, out=f"{out}/store")
    report = report_from_store(spark, f"{out}/store")
    write_report_csv(report, f"{out}/report", sort_by=["company", "source_month"])
    return report


RIDE_HAIL_TIME_ETL_SQL = """
SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(day(pickup_datetime) AS INTEGER) AS monthday, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(pickup_datetime AS DATE) AS date
FROM ride_hail_trips"""

RIDE_HAIL_VENDOR_SPLIT_SQL = """
SELECT CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END AS company, *
FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')"""

RIDE_HAIL_COMPANY_REPORT_SQL = """
WITH cells AS (
    SELECT company, source_month, vendor_id
    FROM (VALUES ('juno', 'HV0002'), ('uber', 'HV0003'), ('via', 'HV0004'), ('lyft', 'HV0005')) v(company, vendor_id),
         (SELECT DISTINCT source_month FROM ride_hail_trips)
)
SELECT c.company, c.source_month, count(r.vendor_id) AS trips,
       count(*) FILTER (r.shared_request_flag = 'Y' OR r.shared_match_flag = 'Y') AS shared_trips,
       count(*) FILTER (r.tips > 0) AS tipped_trips, count(*) FILTER (r.tips = 0) AS untipped_trips,
       coalesce(sum(r.base_passenger_fare), 0) AS fares, coalesce(sum(r.tips), 0) AS tips,
       coalesce(sum(r.driver_pay), 0) AS driver_pay, avg(r.trip_time) AS avg_trip_time
FROM cells c LEFT JOIN ride_hail_trips r ON r.vendor_id = c.vendor_id AND r.source_month = c.source_month
GROUP BY ALL"""
