"""Cab (yellow and green) reports: monthly metrics, rate codes, pickup zones.

The reports summarise each monthly source file first and then combine the file
summaries (a "two-level" aggregate). Both levels are plain ``groupBy`` calls over
one scan; the first level aggregates partially on every task before its shuffle,
so a file or month holding a large share of all trips costs no more than any other.
The combination deliberately reproduces the established report figures: amount
means are unweighted means of file means, and durations and speeds are *sums*
of file means. ``cab_monthly_metrics_weighted`` gives the true per-trip means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.calendar import month_start_from_label, weekday
from farebox.functions.numeric import round_half_away
from farebox.operators.cleaning import (
    clean_cab_trips,
    plausible_speed,
    positive_trips,
    with_trip_metrics,
    within_dates,
)
from farebox.operators.joins import bounded_broadcast, with_zones
from farebox.operators.reshape import report_order, share_of_total
from farebox.sources.cab import read_cab_trips
from farebox.sources.monthly import month_range
from farebox.sources.sinks import check_row_counts, write_partitioned, write_report_csv
from farebox.sources.zones import read_zone_lookup
from farebox.plans.zones import zone_shapes_load

# ---------------------------------------------------------------- monthly metrics


def monthly_metrics_by_source(clean: DataFrame) -> DataFrame:
    """Per (service, source_month, pickup month label): unrounded means, rounded passenger sum."""
    files = clean.groupBy("service", "source_month", F.year("pickup_datetime").alias("_year"), F.month("pickup_datetime").alias("_month")).agg(
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        round_half_away(F.sum("passenger_count"), 2).alias("total_passenger_count"),
        F.avg("time_diff").alias("avg_time_diff"),
        F.avg("speed").alias("avg_speed"),
    )
    label = F.concat_ws("-", "_month", "_year").alias("month_year")  # formatted once for each month, not for each trip
    return files.select("service", "source_month", label, *files.columns[4:])


def combine_monthly(by_source: DataFrame) -> DataFrame:
    """Combine file summaries per (service, month_year).

    Amount means: unweighted mean of the file means. Passengers, durations and
    speeds: sum over files, rounded to 2 places (the established report figures).
    """
    return by_source.groupBy("service", "month_year").agg(
        F.avg("avg_total_amount").alias("avg_total_amount"),
        F.avg("avg_fare_amount").alias("avg_fare_amount"),
        F.avg("avg_tip_amount").alias("avg_tip_amount"),
        round_half_away(F.sum("total_passenger_count"), 2).alias("total_passenger_count"),
        round_half_away(F.sum("avg_time_diff"), 2).alias("avg_time_diff"),
        round_half_away(F.sum("avg_speed"), 2).alias("avg_speed"),
    )


def cab_monthly_metrics_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per cab source file and pickup month: cleaned trip means and passenger total."""
    return monthly_metrics_by_source(clean_cab_trips(read_cab_trips(spark, root)))


def cab_monthly_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship monthly cab report, one row per service and pickup month.

    With ``out``, writes the per-file partials (``out/partials``, one folder per
    service and source month) and then builds the final report from the written
    partials, which cuts the lineage back to the trip scan; the report is written
    as one headed CSV per service (``out/final``), sorted by ``month_year`` as text.
    """
    by_source = cab_monthly_metrics_by_source(spark, root)
    if out is None:
        return report_order(combine_monthly(by_source), "service", "month_year")
    partials = f"{out.rstrip('/')}/partials"
    write_partitioned(by_source, partials, ["service", "source_month"], fmt="csv", replace_all=True, cluster=True)
    stored = spark.read.csv(
        partials,
        header=True,
        schema="month_year STRING, avg_total_amount DOUBLE, avg_fare_amount DOUBLE, avg_tip_amount DOUBLE, "
        "total_passenger_count DOUBLE, avg_time_diff DOUBLE, avg_speed DOUBLE, service STRING, source_month DATE",
    )
    final = combine_monthly(stored)
    write_report_csv(final, f"{out.rstrip('/')}/final", sort_by=["month_year"], partition_by=["service"])
    return report_order(final, "service", "month_year")


def cab_monthly_metrics_weighted(spark: SparkSession, root: str) -> DataFrame:
    """True per-trip monthly means: independent of how trips are split into files."""
    clean = clean_cab_trips(read_cab_trips(spark, root))
    months = clean.groupBy("service", F.year("pickup_datetime").alias("_year"), F.month("pickup_datetime").alias("_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("fare_amount").alias("avg_fare_amount"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.sum("passenger_count").alias("total_passenger_count"),
        F.avg("time_diff").alias("avg_time_diff"),
        F.avg("speed").alias("avg_speed"),
    )
    return months.select("service", F.concat_ws("-", "_month", "_year").alias("month_year"), *months.columns[3:])


def chronological(monthly: DataFrame) -> DataFrame:
    """Add ``month_start`` from the ``M-yyyy`` label and order by service, then date."""
    cols = [c for c in monthly.columns if c not in ("service", "month_year")]
    out = monthly.select("service", month_start_from_label("month_year").alias("month_start"), "month_year", *cols)
    return report_order(out, "service", "month_start")


def cab_monthly_chronological(spark: SparkSession, root: str) -> DataFrame:
    """The monthly cab report in time order with a real month date (behind the time-series charts)."""
    return chronological(combine_monthly(cab_monthly_metrics_by_source(spark, root)))


# ---------------------------------------------------------------- rate codes


def rate_code_by_source(clean: DataFrame) -> DataFrame:
    """Per (service, source_month, RatecodeID): 2-place rounded means of total, duration, tip."""
    return clean.groupBy("service", "source_month", "RatecodeID").agg(
        round_half_away(F.avg("total_amount"), 2).alias("avg_total_amount"),
        round_half_away(F.avg("time_diff"), 2).alias("avg_time_diff"),
        round_half_away(F.avg("tip_amount"), 2).alias("avg_tip_amount"),
    )


def combine_rate_codes(by_source: DataFrame) -> DataFrame:
    """Per (service, RatecodeID): rounded unweighted mean of the rounded file values."""
    return by_source.groupBy("service", "RatecodeID").agg(
        *[round_half_away(F.avg(c), 2).alias(c) for c in ("avg_total_amount", "avg_time_diff", "avg_tip_amount")]
    )


def cab_rate_code_metrics_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per cab source file and rate code: rounded means of total, trip time and tip."""
    return rate_code_by_source(clean_cab_trips(read_cab_trips(spark, root)))


def cab_rate_code_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per service and rate code (99 kept), combined over source files.

    With ``out``, writes one partial per source file and the final report as
    one headed CSV per service sorted by ``RatecodeID``.
    """
    by_source = cab_rate_code_metrics_by_source(spark, root)
    if out is not None:
        partials = f"{out.rstrip('/')}/partials"
        write_partitioned(by_source, partials, ["service", "source_month"], fmt="csv", replace_all=True, cluster=True)
        by_source = spark.read.csv(
            partials,
            header=True,
            schema="RatecodeID INT, avg_total_amount DOUBLE, avg_time_diff DOUBLE, avg_tip_amount DOUBLE, "
            "service STRING, source_month DATE",
        )
    final = combine_rate_codes(by_source)
    if out is not None:
        write_report_csv(final, f"{out.rstrip('/')}/final", sort_by=["RatecodeID"], partition_by=["service"])
    return report_order(final, "service", "RatecodeID")


def rate_code_tip_share(spark: SparkSession, root: str) -> DataFrame:
    """Each rate code's share of the summed average tips, flagging averages under one dollar."""
    codes = combine_rate_codes(cab_rate_code_metrics_by_source(spark, root)).select(
        "service", "RatecodeID", "avg_tip_amount"
    )
    shared = share_of_total(codes, "avg_tip_amount", ["service"], "tip_share")
    return shared.withColumn("below_one", F.col("avg_tip_amount") < 1).select(
        "service", "RatecodeID", "avg_tip_amount", "tip_share", "below_one"
    )


# ---------------------------------------------------------------- pickup zones

ZONE_START = "2019-01-01 00:00:00"
ZONE_END = "2023-12-31 00:00:00"


def zone_trips(trips: DataFrame, first_year: int = 2019, last_year: int = 2023) -> DataFrame:
    """Positive, plausible trips of source files from ``first_year`` to ``last_year``.

    No completeness check: a null rate code does not drop a row.
    """
    files = trips.filter(
        (F.col("source_month") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))
        & (F.col("source_month") < F.make_date(F.lit(last_year + 1), F.lit(1), F.lit(1)))
    )
    kept = within_dates(files, f"{first_year}-01-01 00:00:00", f"{last_year}-12-31 00:00:00")
    return positive_trips(plausible_speed(with_trip_metrics(kept)))


def zone_by_source(trips: DataFrame) -> DataFrame:
    """Per (service, source_month, PULocationID): 2-place rounded mean tip and duration."""
    return trips.groupBy("service", "source_month", "PULocationID").agg(
        round_half_away(F.avg("tip_amount"), 2).alias("avg_tip_amount"),
        round_half_away(F.avg("time_diff"), 2).alias("avg_time_diff"),
    )


def cab_zone_metrics_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per cab source file from 2019 and pickup zone: rounded mean tip and trip time."""
    files = month_range("2019-01", "2023-12")
    return zone_by_source(zone_trips(read_cab_trips(spark, root, months=files)))


def cab_zone_map_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per pickup zone with a shape: mean of the file values, joined to the zone geometry.

    The zone lookup is not joined (its columns are never read). Shapes join
    after the aggregation, on a few hundred rows. With ``out``, the per-file
    partials are written first (old partials cleared) and the map table, with
    geometry as text, is built from them.
    """
    by_source = cab_zone_metrics_by_source(spark, root)
    if out is not None:
        partials = f"{out.rstrip('/')}/partials"
        write_partitioned(by_source, partials, ["service", "source_month"], fmt="csv", replace_all=True, cluster=True)
        by_source = spark.read.csv(
            partials,
            header=True,
            schema="PULocationID INT, avg_tip_amount DOUBLE, avg_time_diff DOUBLE, service STRING, source_month DATE",
        )
    per_zone = by_source.groupBy("service", "PULocationID").agg(
        F.avg("avg_tip_amount").alias("avg_tip_amount"), F.avg("avg_time_diff").alias("avg_time_diff")
    )
    shapes = bounded_broadcast(
        zone_shapes_load(spark, root).select(F.col("location_id").alias("PULocationID"), "geometry").distinct()
    )
    result = per_zone.join(shapes, "PULocationID", "inner").select(
        "service", "PULocationID", "geometry", "avg_tip_amount", "avg_time_diff"
    )
    if out is not None:
        result.write.mode("overwrite").parquet(f"{out.rstrip('/')}/map")
    return result


# ---------------------------------------------------------------- trip-level tables


def cab_trips_with_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every cab trip with borough, zone and service zone of both ends (no cleaning)."""
    trips = read_cab_trips(spark, root).select(
        "service",
        "source_month",
        "pickup_datetime",
        "dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return with_zones(trips, read_zone_lookup(spark, root))


def cab_trip_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both fleets' trips as one canonical typed table (nothing filtered).

    With ``out``, writes the table partitioned by service and source month
    (rerunning replaces only the months present in the input), then records
    the per-file input and output row counts in ``out/_row_counts`` (a folder
    table reads skip) and fails on any difference. Returns the written table
    when ``out`` is given. Written as ``<folder>/cab_trips.parquet``, it is what
    the cab jobs read from that folder, pruned by service and source month.
    """
    trips = read_cab_trips(spark, root, use_ingested=False)
    if out is None:
        return trips
    write_partitioned(trips, out, ["service", "source_month"])
    written = spark.read.parquet(out)
    check_row_counts(
        trips,
        written.join(trips.select("service", "source_month").distinct(), ["service", "source_month"], "left_semi"),
        ["service", "source_month"],
        record=f"{out.rstrip('/')}/_row_counts",
    )
    return written.select(*trips.columns)


# ---------------------------------------------------------------- congestion


def cab_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per service, pickup weekday (1 = Sunday) and hour: clean trips and their mean speed, duration and distance.

    The same cleaned trips as the monthly report, so the speeds agree with it;
    a profile of congestion over the week. One aggregate over at most
    2 x 7 x 24 groups, combined on every task before the shuffle.
    """
    clean = clean_cab_trips(read_cab_trips(spark, root))
    return clean.groupBy(
        "service", weekday("pickup_datetime").alias("weekday"), F.hour("pickup_datetime").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("speed").alias("avg_speed"),
        F.avg("time_diff").alias("avg_time_diff"),
        F.avg("trip_distance").alias("avg_distance"),
    )


# ---------------------------------------------------------------- payments and flows

# Meter payment codes reported separately; every other non-zero code is "other".
CARD_PAYMENT = 1
CASH_PAYMENT = 2
# Code 0 (and a missing code) means the payment type was not recorded.
UNKNOWN_PAYMENT = 0


def cab_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per cab source file: trips paid by card, cash, other codes or unrecorded, and their shares.

    Raw rows, nothing cleaned, repeated rows counting. ``payment_type`` 1 is
    card, 2 cash, 0 or null unrecorded, and every other code (no charge,
    dispute, voided) is other. Shares are of all the file's rows, so the four
    add up to one. One aggregate with four conditional counts per file: the
    shuffle carries one partial row per file and task.
    """
    pt = F.col("payment_type")
    unknown = pt.isNull() | (pt == UNKNOWN_PAYMENT)
    counts = read_cab_trips(spark, root).groupBy("service", "source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(pt == CARD_PAYMENT).alias("card_trips"),
        F.count_if(pt == CASH_PAYMENT).alias("cash_trips"),
        F.count_if(~unknown & ~pt.isin(CARD_PAYMENT, CASH_PAYMENT)).alias("other_trips"),
        F.count_if(unknown).alias("unknown_trips"),
    )
    kinds = ("card", "cash", "other", "unknown")
    return counts.select(
        "service",
        "source_month",
        "trips",
        *[f"{k}_trips" for k in kinds],
        *[F.try_divide(F.col(f"{k}_trips").cast("double"), F.col("trips").cast("double")).alias(f"{k}_share") for k in kinds],
    )


def cab_zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Pickup-to-dropoff zone flows per service and pickup year, with both zones' names.

    Raw rows, repeated rows counting; a stray clock gives a year of its own. Trips are counted per
    (service, year, pickup zone, dropoff zone) first, which bounds the rows to
    zone pairs and combines a hot pair on every task before the shuffle; only
    then are borough and zone names joined, from the size-checked lookup, to
    the pair counts. Ids missing from the lookup keep null names.
    """
    trips = read_cab_trips(spark, root).filter(F.col("pickup_datetime").isNotNull())
    pairs = trips.groupBy(
        "service", F.year("pickup_datetime").alias("year"), "PULocationID", "DOLocationID"
    ).agg(F.count(F.lit(1)).alias("trips"))
    named = with_zones(pairs, read_zone_lookup(spark, root))
    return named.select(
        "service", "year", "PULocationID", "DOLocationID", "PU_borough", "PU_zone", "DO_borough", "DO_zone", "trips"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _r2(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,9)), 2) AS DOUBLE)"


# Canonical cab trips of both fleets, as SQL over the raw tables.
CAB_TRIPS_CTE = """
cab AS (
    SELECT 'yellow' AS service, source_month, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, CAST(PULocationID AS INTEGER) AS PULocationID,
           CAST(DOLocationID AS INTEGER) AS DOLocationID, trip_distance, CAST(RatecodeID AS INTEGER) AS RatecodeID,
           fare_amount, tip_amount, total_amount, CAST(passenger_count AS DOUBLE) AS passenger_count
    FROM yellow_trips
    UNION ALL
    SELECT 'green', source_month, lpep_pickup_datetime, lpep_dropoff_datetime, CAST(PULocationID AS INTEGER),
           CAST(DOLocationID AS INTEGER), trip_distance, CAST(RatecodeID AS INTEGER), fare_amount, tip_amount,
           total_amount, CAST(passenger_count AS DOUBLE)
    FROM green_trips
),
cab_m AS (
    SELECT *, CAST(floor(epoch(dropoff_datetime)) AS BIGINT) - CAST(floor(epoch(pickup_datetime)) AS BIGINT) AS time_diff
    FROM cab
),
cab_s AS (
    SELECT *, CASE WHEN time_diff <> 0 THEN trip_distance * 3600.0 / time_diff END AS speed FROM cab_m
)"""

# Clean cab trips: complete rows, in-range times, plausible speed.
CLEAN_CAB_CTE = (
    "WITH"
    + CAB_TRIPS_CTE
    + """,
clean AS (
    SELECT * FROM cab_s
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL
      AND DOLocationID IS NOT NULL AND trip_distance IS NOT NULL AND RatecodeID IS NOT NULL
      AND fare_amount IS NOT NULL AND tip_amount IS NOT NULL AND total_amount IS NOT NULL
      AND passenger_count IS NOT NULL
      AND pickup_datetime BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND dropoff_datetime BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND speed > 0 AND speed < 100
)"""
)

MONTHLY_BY_SOURCE_CTE = (
    CLEAN_CAB_CTE
    + f""",
by_source AS (
    SELECT service, source_month, strftime(pickup_datetime, '%-m-%Y') AS month_year,
           avg(total_amount) AS avg_total_amount, avg(fare_amount) AS avg_fare_amount,
           avg(tip_amount) AS avg_tip_amount, {_r2('sum(passenger_count)')} AS total_passenger_count,
           avg(time_diff) AS avg_time_diff, avg(speed) AS avg_speed
    FROM clean GROUP BY 1, 2, 3
),
monthly AS (
    SELECT service, month_year, avg(avg_total_amount) AS avg_total_amount,
           avg(avg_fare_amount) AS avg_fare_amount, avg(avg_tip_amount) AS avg_tip_amount,
           {_r2('sum(total_passenger_count)')} AS total_passenger_count,
           {_r2('sum(avg_time_diff)')} AS avg_time_diff, {_r2('sum(avg_speed)')} AS avg_speed
    FROM by_source GROUP BY 1, 2
)"""
)

CAB_MONTHLY_METRICS_BY_SOURCE_SQL = MONTHLY_BY_SOURCE_CTE + "\nSELECT * FROM by_source"

CAB_MONTHLY_METRICS_SQL = MONTHLY_BY_SOURCE_CTE + "\nSELECT * FROM monthly ORDER BY service, month_year"

CAB_MONTHLY_CHRONOLOGICAL_SQL = (
    MONTHLY_BY_SOURCE_CTE
    + """
SELECT service, CAST(strptime(month_year, '%m-%Y') AS DATE) AS month_start, month_year, avg_total_amount,
       avg_fare_amount, avg_tip_amount, total_passenger_count, avg_time_diff, avg_speed
FROM monthly ORDER BY service, month_start"""
)

CAB_MONTHLY_METRICS_WEIGHTED_SQL = (
    CLEAN_CAB_CTE
    + """
SELECT service, strftime(pickup_datetime, '%-m-%Y') AS month_year, count(*) AS trips,
       avg(total_amount) AS avg_total_amount, avg(fare_amount) AS avg_fare_amount, avg(tip_amount) AS avg_tip_amount,
       sum(passenger_count) AS total_passenger_count, avg(time_diff) AS avg_time_diff, avg(speed) AS avg_speed
FROM clean GROUP BY 1, 2"""
)

RATE_CODE_CTE = (
    CLEAN_CAB_CTE
    + f""",
rc_source AS (
    SELECT service, source_month, RatecodeID, {_r2('avg(total_amount)')} AS avg_total_amount,
           {_r2('avg(time_diff)')} AS avg_time_diff, {_r2('avg(tip_amount)')} AS avg_tip_amount
    FROM clean GROUP BY 1, 2, 3
),
rc AS (
    SELECT service, RatecodeID, {_r2('avg(avg_total_amount)')} AS avg_total_amount,
           {_r2('avg(avg_time_diff)')} AS avg_time_diff, {_r2('avg(avg_tip_amount)')} AS avg_tip_amount
    FROM rc_source GROUP BY 1, 2
)"""
)

CAB_RATE_CODE_METRICS_BY_SOURCE_SQL = RATE_CODE_CTE + "\nSELECT * FROM rc_source"

CAB_RATE_CODE_METRICS_SQL = RATE_CODE_CTE + "\nSELECT * FROM rc ORDER BY service, RatecodeID"

RATE_CODE_TIP_SHARE_SQL = (
    RATE_CODE_CTE
    + """
SELECT service, RatecodeID, avg_tip_amount,
       CASE WHEN sum(avg_tip_amount) OVER (PARTITION BY service) <> 0
            THEN avg_tip_amount / sum(avg_tip_amount) OVER (PARTITION BY service) END AS tip_share,
       avg_tip_amount < 1 AS below_one
FROM rc"""
)

ZONE_CTE = (
    "WITH"
    + CAB_TRIPS_CTE
    + f""",
zt AS (
    SELECT * FROM cab_s
    WHERE source_month >= DATE '2019-01-01' AND source_month < DATE '2024-01-01'
      AND pickup_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND dropoff_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
      AND speed > 0 AND speed < 100 AND trip_distance > 0 AND fare_amount > 0 AND total_amount > 0
      AND passenger_count > 0 AND tip_amount > 0
),
zs AS (
    SELECT service, source_month, PULocationID, {_r2('avg(tip_amount)')} AS avg_tip_amount,
           {_r2('avg(time_diff)')} AS avg_time_diff
    FROM zt GROUP BY 1, 2, 3
)"""
)

CAB_ZONE_METRICS_BY_SOURCE_SQL = ZONE_CTE + "\nSELECT * FROM zs"

CAB_ZONE_MAP_METRICS_SQL = (
    ZONE_CTE
    + """,
shapes AS (
    SELECT TRY_CAST(trim(location_id) AS INTEGER) AS location_id, geometry FROM zone_shapes
    WHERE regexp_full_match(trim(location_id), '[+-]?[0-9]+') AND TRY_CAST(trim(location_id) AS INTEGER) IS NOT NULL
)
SELECT z.service, z.PULocationID, s.geometry, avg(z.avg_tip_amount) AS avg_tip_amount,
       avg(z.avg_time_diff) AS avg_time_diff
FROM zs z JOIN shapes s ON s.location_id = z.PULocationID
GROUP BY z.service, z.PULocationID, s.geometry"""
)

CAB_TRIPS_WITH_ZONES_SQL = """
WITH cab AS (
    SELECT 'yellow' AS service, source_month, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, CAST(PULocationID AS INTEGER) AS PULocationID,
           CAST(DOLocationID AS INTEGER) AS DOLocationID, trip_distance, fare_amount, tip_amount, total_amount
    FROM yellow_trips
    UNION ALL
    SELECT 'green', source_month, lpep_pickup_datetime, lpep_dropoff_datetime, CAST(PULocationID AS INTEGER),
           CAST(DOLocationID AS INTEGER), trip_distance, fare_amount, tip_amount, total_amount
    FROM green_trips
)
SELECT c.*, p.Borough AS PU_borough, p.Zone AS PU_zone, p.service_zone AS PU_service_zone,
       d.Borough AS DO_borough, d.Zone AS DO_zone, d.service_zone AS DO_service_zone
FROM cab c
LEFT JOIN zone_lookup p ON p.LocationID = c.PULocationID
LEFT JOIN zone_lookup d ON d.LocationID = c.DOLocationID"""

CAB_TRIP_INGEST_SQL = """
SELECT 'yellow' AS service, source_month, CAST(CAST(VendorID AS BIGINT) AS VARCHAR) AS VendorID,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS INTEGER) AS RatecodeID,
       CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
       CAST(payment_type AS INTEGER) AS payment_type, fare_amount, tip_amount, total_amount
FROM yellow_trips
UNION ALL
SELECT 'green', source_month, CAST(CAST(VendorID AS BIGINT) AS VARCHAR), lpep_pickup_datetime, lpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS INTEGER), CAST(PULocationID AS INTEGER),
       CAST(DOLocationID AS INTEGER), CAST(payment_type AS INTEGER), fare_amount, tip_amount, total_amount
FROM green_trips"""

CAB_PAYMENT_MIX_SQL = """
WITH t AS (
    SELECT 'yellow' AS service, source_month, CAST(payment_type AS INTEGER) AS pt FROM yellow_trips
    UNION ALL
    SELECT 'green', source_month, CAST(payment_type AS INTEGER) FROM green_trips
),
c AS (
    SELECT service, source_month, count(*) AS trips,
           count(*) FILTER (WHERE pt = 1) AS card_trips, count(*) FILTER (WHERE pt = 2) AS cash_trips,
           count(*) FILTER (WHERE pt NOT IN (0, 1, 2)) AS other_trips,
           count(*) FILTER (WHERE pt IS NULL OR pt = 0) AS unknown_trips
    FROM t GROUP BY 1, 2
)
SELECT service, source_month, trips, card_trips, cash_trips, other_trips, unknown_trips,
       card_trips / trips AS card_share, cash_trips / trips AS cash_share,
       other_trips / trips AS other_share, unknown_trips / trips AS unknown_share
FROM c"""

CAB_ZONE_PAIR_FLOWS_SQL = """
WITH t AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_datetime, CAST(PULocationID AS INTEGER) AS PULocationID,
           CAST(DOLocationID AS INTEGER) AS DOLocationID
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER) FROM green_trips
),
f AS (
    SELECT service, CAST(year(pickup_datetime) AS INTEGER) AS year, PULocationID, DOLocationID, count(*) AS trips
    FROM t
    WHERE pickup_datetime IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT f.service, f.year, f.PULocationID, f.DOLocationID, p.Borough AS PU_borough, p.Zone AS PU_zone,
       d.Borough AS DO_borough, d.Zone AS DO_zone, f.trips
FROM f
LEFT JOIN zone_lookup p ON p.LocationID = f.PULocationID
LEFT JOIN zone_lookup d ON d.LocationID = f.DOLocationID"""

CAB_SPEED_BY_HOUR_SQL = (
    CLEAN_CAB_CTE
    + """
SELECT service, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, avg(speed) AS avg_speed, avg(time_diff) AS avg_time_diff, avg(trip_distance) AS avg_distance
FROM clean GROUP BY 1, 2, 3"""
)
