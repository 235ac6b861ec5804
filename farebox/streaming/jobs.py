"""Streaming jobs over arriving trip files.

Every job runs its stream to the end of the files present
(``trigger(availableNow=True)``) and returns the resulting table. Its
checkpoint and output live under ``spark.checkpoint.dir`` in a folder keyed by the
input and by the job's own rules, so a rerun reads only new files and a changed rule
starts afresh.

The stream tells which source months have new files. Those months are then
computed again from the table as it is now, and replace what was stored for them.
So a late file, a month delivered a second time and a batch repeated after a stop
all give the same figures as a batch report over the whole table.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.vendors import company_of, is_listed_vendor, is_shared
from farebox.operators.cleaning import clean_cab_trips
from farebox.plans.etl import ride_hail_vendor_split
from farebox.sources.cab import CAB_COLUMNS, CAB_SERVICES, CAB_TABLE, conform_cab, read_cab_trips
from farebox.sources.monthly import list_paths
from farebox.sources.ride_hail import RIDE_HAIL_COLUMNS, RIDE_HAIL_SCHEMA, read_ride_hail
from farebox.sources.sinks import write_partitioned
from farebox.sources.tables import has_table, table_path
from farebox.streaming.sources import stream_table
from farebox.streaming.state import job_folder


def for_arrived_months(stream: DataFrame, checkpoint: str, renew: Callable[[list[dt.date]], None]) -> None:
    """Run ``stream`` to the end of its input and call ``renew`` with the source months of each batch.

    Only the months reach the driver. ``renew`` must replace what it wrote before,
    since a batch that was interrupted comes again.
    """

    def arrived(batch: DataFrame, _: int) -> None:
        months = sorted(row.source_month for row in batch.distinct().collect())
        if months:
            renew(months)

    writer = stream.select("source_month").filter("source_month IS NOT NULL").writeStream.foreachBatch(arrived)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def rules_of(df: DataFrame) -> str:
    """The plan of ``df`` without its running numbers: the same for the same rules over the same columns."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString())


def sums_by_month(
    job: str, inputs: Sequence[str], stream: DataFrame, current: Callable[[list[dt.date] | None], DataFrame], keys: Sequence, aggs: Sequence = ()
) -> DataFrame:
    """Per ``source_month`` and ``keys``: ``trips`` and ``aggs``, kept current as files arrive.

    ``current`` returns the rows to count from the table as it is now, limited to the given
    months. Each month's groups are one stored partition, which also holds a row
    without ``trips``, so that a month that lost all its rows is replaced as well.
    """
    spark = stream.sparkSession

    def summed(months: list[dt.date] | None = None) -> DataFrame:
        return current(months).groupBy("source_month", *keys).agg(F.count(F.lit(1)).alias("trips"), *aggs)

    every = summed()
    base = job_folder(spark, job, *inputs, rules_of(every), *[str(c) for c in (*keys, *aggs)])
    store = f"{base}/months"

    def renew(months: list[dt.date]) -> None:
        seen = spark.createDataFrame([(m,) for m in months], "source_month DATE")
        write_partitioned(summed(months).unionByName(seen, allowMissingColumns=True), store, ["source_month"], cluster=True)

    for_arrived_months(stream, f"{base}/checkpoint", renew)
    if not list_paths(spark, store):
        return every.limit(0)
    return spark.read.schema(every.schema).parquet(store).filter("trips IS NOT NULL").select(*every.columns)


def ride_hail_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "ride_hail_trips", RIDE_HAIL_SCHEMA)


def stream_ride_hail_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Continuously ingest arriving ride-hail files into the per-company store.

    The store (``out``, or a folder under the checkpoint root) is the one that
    :func:`ride_hail_vendor_split` writes, partitioned by company and source month;
    months with new files are split again and replace their partitions.
    """
    rules = rules_of(ride_hail_vendor_split(spark, root))
    base = job_folder(spark, "ride_hail_store", table_path(root, "ride_hail_trips"), rules, *([out] if out else []))
    store = out or f"{base}/store"
    for_arrived_months(ride_hail_stream(spark, root), f"{base}/checkpoint", lambda months: ride_hail_vendor_split(spark, root, store, months))
    if not list_paths(spark, store):
        return ride_hail_vendor_split(spark, root).limit(0)
    return spark.read.parquet(store).select("company", *[n for n, _ in RIDE_HAIL_COLUMNS])


def company_sums(spark: SparkSession, root: str, job: str, aggs: Sequence) -> DataFrame:
    """Running figures of the four known companies per source month."""
    return sums_by_month(
        job,
        [table_path(root, "ride_hail_trips")],
        ride_hail_stream(spark, root),
        lambda months: read_ride_hail(spark, root, months).filter(is_listed_vendor()),
        [company_of().alias("company")],
        aggs,
    ).withColumns({"year": F.year("source_month"), "month": F.month("source_month")})


def stream_tip_trend(spark: SparkSession, root: str) -> DataFrame:
    """Running tipped (> 0) and untipped (= 0) trip counts per company and source month."""
    counts = [F.count_if(F.col("tips") > 0).alias("tip_count"), F.count_if(F.col("tips") == 0).alias("without_tip_count")]
    return company_sums(spark, root, "tip_trend", counts).select("company", "year", "month", "tip_count", "without_tip_count")


def stream_shared_trips_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Running shared-ride trip counts per company and source month (0 when a company had none shared)."""
    shared = [F.count_if(is_shared()).alias("pickup_count")]
    return company_sums(spark, root, "shared_trips_per_company", shared).select("company", "month", "year", "pickup_count")


def stream_zone_hourly_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickups per pickup zone (all licence ids), late and stray rows counted in their own hour."""

    def pickups(months: list[dt.date] | None) -> DataFrame:
        rides = read_ride_hail(spark, root, months).filter(F.col("pickup_datetime").isNotNull())
        return rides.select("source_month", "start_zone", F.window("pickup_datetime", "1 hour")["start"].alias("window_start"))

    hours = sums_by_month(
        "zone_hourly_pickups", [table_path(root, "ride_hail_trips")], ride_hail_stream(spark, root), pickups, ["start_zone", "window_start"]
    )
    return hours.groupBy("start_zone", "window_start").agg(F.sum("trips").alias("trips"))


def cab_inputs(spark: SparkSession, root: str) -> list[str]:
    """The cab tables a stream reads: the ingested table if present, else both fleets' tables."""
    if has_table(spark, root, CAB_TABLE):
        return [table_path(root, CAB_TABLE)]
    return [table_path(root, t) for t, _ in CAB_SERVICES.values()]


def cab_stream(spark: SparkSession, root: str) -> DataFrame:
    """Both fleets' arriving files as one canonical stream.

    Reads the ingested ``cab_trips`` table when present (canonical types, so
    files of any month share one schema), else each fleet's table.
    """
    if has_table(spark, root, CAB_TABLE):
        ddl = ", ".join(f"{n} {t}" for n, t in CAB_COLUMNS)
        return stream_table(spark, root, CAB_TABLE, ddl).select(*[n for n, _ in CAB_COLUMNS])
    frames = []
    for service, (table, prefix) in CAB_SERVICES.items():
        schema = spark.read.parquet(table_path(root, table)).schema
        frames.append(conform_cab(stream_table(spark, root, table, schema), service, prefix))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_cab_monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Trip-weighted monthly cab metrics kept current as yellow and green files arrive."""
    measures = ("total_amount", "fare_amount", "tip_amount", "passenger_count", "time_diff", "speed")
    files = sums_by_month(
        "cab_monthly_metrics",
        cab_inputs(spark, root),
        cab_stream(spark, root),
        lambda months: clean_cab_trips(read_cab_trips(spark, root, months=months)),
        ["service", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")],
        [F.sum(c).alias(c) for c in measures],
    )
    months = files.groupBy("service", "year", "month").agg(*[F.sum(c).alias(c) for c in ("trips", *measures)])
    mean = {c: (F.col(c) / F.col("trips")).alias(f"avg_{c}") for c in measures}
    return months.select(
        "service", F.concat_ws("-", "month", "year").alias("month_year"), "trips", mean["total_amount"], mean["fare_amount"],
        mean["tip_amount"], F.col("passenger_count").alias("total_passenger_count"), mean["time_diff"], mean["speed"],
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_RIDE_HAIL_INGEST_SQL = """
SELECT CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END AS company, *
FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')"""

STREAM_TIP_TREND_SQL = """
SELECT CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END AS company,
       CAST(year(source_month) AS INTEGER) AS year, CAST(month(source_month) AS INTEGER) AS month,
       count(*) FILTER (WHERE tips > 0) AS tip_count, count(*) FILTER (WHERE tips = 0) AS without_tip_count
FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005') GROUP BY 1, 2, 3"""

STREAM_SHARED_TRIPS_PER_COMPANY_SQL = """
SELECT CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END AS company,
       CAST(month(source_month) AS INTEGER) AS month, CAST(year(source_month) AS INTEGER) AS year,
       count(*) FILTER (WHERE shared_request_flag = 'Y' OR shared_match_flag = 'Y') AS pickup_count
FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005') GROUP BY 1, 2, 3"""

STREAM_ZONE_HOURLY_PICKUPS_SQL = """
SELECT start_zone, date_trunc('hour', pickup_datetime) AS window_start, count(*) AS trips
FROM ride_hail_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""
