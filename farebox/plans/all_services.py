"""Jobs over the trips of all services: the unified trip table, prices on the
same routes, unusual days, and ridership after illness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.numeric import safe_ratio
from farebox.operators.joins import bounded_broadcast
from farebox.plans.pandemic import pearson
from farebox.sources.all_trips import UNIFIED_COLUMNS, read_all_trips
from farebox.sources.cab import read_cab_trips
from farebox.sources.cases import read_daily_cases
from farebox.sources.monthly import list_paths
from farebox.sources.ride_hail import read_ride_hail
from farebox.sources.sinks import check_row_counts, write_partitioned

SCHEMA = ", ".join(f"{name} {kind}" for name, kind in UNIFIED_COLUMNS)


def _clear_stale_parts(spark: SparkSession, out: str, stale: DataFrame, empty: DataFrame) -> None:
    """Empty the stored parts (``service``, ``source_month``) that a rerun month no longer has, such as a corrected licence id."""
    cells = {(r.service, r.source_month) for r in stale.collect()}
    for month in {month for _, month in cells}:
        for part in list_paths(spark, f"{out}/service=*/source_month={month}"):
            held = spark.read.schema(SCHEMA).option("basePath", out).parquet(part).select("service").first()
            if held and (held.service, month) in cells:
                empty.write.mode("overwrite").parquet(part)


def unified_trips(spark: SparkSession, root: str, out: str | None = None, months: Sequence[dt.date] | None = None) -> DataFrame:
    """One typed trip table over both cab fleets and all ride-hail companies, repeated rows included.

    With ``out``, writes it partitioned by service and source month. Only
    the months read (``months``, or all) are replaced. The job fails if any part then
    holds more or fewer rows than the input; the counts are kept in ``out/_row_counts``.
    """
    trips = read_all_trips(spark, root, months)
    if out is None:
        return trips
    out, keys = out.rstrip("/"), ["service", "source_month"]
    write_partitioned(trips, out, keys)
    this_run = bounded_broadcast(trips.select("source_month").distinct())

    def stored_keys() -> DataFrame:
        return spark.read.schema(SCHEMA).parquet(out).select(*keys).join(this_run, "source_month", "left_semi")

    stale = stored_keys().distinct().join(trips.select(*keys).distinct(), keys, "left_anti")
    _clear_stale_parts(spark, out, stale, trips.drop(*keys).limit(0))
    check_row_counts(trips, stored_keys(), keys, record=f"{out}/_row_counts")
    return spark.read.schema(SCHEMA).parquet(out).select(*[name for name, _ in UNIFIED_COLUMNS])


def _median(measure: str, kind: str) -> Column:
    return F.expr(f"percentile(value, 0.5D, n) FILTER (WHERE measure = '{measure}' AND kind = '{kind}')")


def route_comparison(spark: SparkSession, root: str) -> DataFrame:
    """What the same route costs and takes by cab and by ride-hail: exact medians per zone pair and pickup year.

    Only trips with a positive fare and duration count, and only routes that both
    kinds served that year are listed. Trips are first counted per distinct fare and
    per distinct duration, so a busy route shuffles its distinct values and
    not its trips, and the medians are taken from those counts.
    """
    trips = read_all_trips(spark, root).filter((F.col("fare") > 0) & (F.col("seconds") > 0))
    kind = F.when(F.col("service").isin("yellow", "green"), "cab").otherwise("ride_hail")
    values = F.create_map(F.lit("fare"), F.col("fare"), F.lit("seconds"), F.col("seconds").cast("double"))
    route = ["start_zone", "drop_zone", "year"]
    counts = (
        trips.select("start_zone", "drop_zone", F.year("pickup_datetime").alias("year"), kind.alias("kind"), F.explode(values).alias("measure", "value"))
        .groupBy(*route, "kind", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    trips_of = {k: F.sum(F.when((F.col("kind") == k) & (F.col("measure") == "fare"), F.col("n"))) for k in ("cab", "ride_hail")}
    medians = counts.groupBy(*route).agg(
        trips_of["cab"].alias("cab_trips"),
        trips_of["ride_hail"].alias("ride_hail_trips"),
        *[_median(measure, k).alias(f"{k}_{measure}") for measure in ("fare", "seconds") for k in ("cab", "ride_hail")],
    )
    return medians.filter("cab_trips IS NOT NULL AND ride_hail_trips IS NOT NULL").select(
        "*", safe_ratio(F.col("ride_hail_fare"), F.col("cab_fare")).alias("fare_ratio"), safe_ratio(F.col("ride_hail_seconds"), F.col("cab_seconds")).alias("time_ratio")
    )


def pickups(spark: SparkSession, root: str) -> DataFrame:
    """``service`` (``yellow``, ``green``, ``ride_hail``), ``source_month`` and pickup time of every trip, whatever its licence id."""
    cabs = read_cab_trips(spark, root).select("service", "source_month", "pickup_datetime")
    return cabs.unionByName(read_ride_hail(spark, root).select(F.lit("ride_hail").alias("service"), "source_month", "pickup_datetime"))


def every_day(counts: DataFrame) -> DataFrame:
    """``service``, ``day`` and ``trips`` for each day from ``first`` to ``last``, days without a row included.

    ``counts`` has one row per service and day with ``trips`` and, on every row, the
    service's ``first`` and ``last`` day. Days outside them are ignored. Each row
    is stretched to the day before the next row, so no calendar is joined.
    """
    inside = F.coalesce(F.col("day").between(F.col("first"), F.col("last")), F.lit(False))
    held = counts.groupBy("service", "first", "last", F.when(inside, F.col("day")).otherwise(F.col("first")).alias("day")).agg(
        F.sum(F.when(inside, F.col("trips")).otherwise(0)).alias("trips")
    )
    order = Window.partitionBy("service").orderBy("day")
    start = F.when(F.lag("day").over(order).isNull(), F.col("first")).otherwise(F.col("day"))
    end = F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.col("last"))
    stretched = held.withColumn("days", F.sequence(start, end)).select("service", "day", "trips", F.explode("days").alias("each"))
    return stretched.select("service", F.col("each").alias("day"), F.when(F.col("each") == F.col("day"), F.col("trips")).otherwise(0).cast("bigint").alias("trips"))


def daily_demand_anomalies(spark: SparkSession, root: str, weeks: int = 8) -> DataFrame:
    """Each service's trips per day against the mean of the same weekday in the ``weeks`` weeks before.

    A day is unusual below half or above twice that mean. The days run
    from the first delivered month to the end of the last, gaps included, so missing
    files show up as well. Without that many weeks before it, a day has no expectation.
    """
    daily = pickups(spark, root).groupBy("service", F.to_date("pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.min("source_month").alias("first"), F.max("source_month").alias("last")
    )
    service = Window.partitionBy("service")  # one row per day
    spanned = daily.select("service", "day", "trips", F.min("first").over(service).alias("first"), F.last_day(F.max("last").over(service)).alias("last"))
    order = Window.partitionBy("service").orderBy("day")
    before = sum((F.lag("trips", 7 * k).over(order) for k in range(2, weeks + 1)), F.lag("trips", 7).over(order))
    expected = (before / F.lit(float(weeks))).alias("expected")
    unusual = (F.col("trips") < F.col("expected") / 2) | (F.col("trips") > F.col("expected") * 2)
    return every_day(spanned.filter("first IS NOT NULL")).select("service", "day", "trips", expected).withColumn("unusual", unusual)


def cases_trips_lag(spark: SparkSession, root: str, max_lag: int = 8) -> DataFrame:
    """Correlation of weekly cases with the trips of zero to ``max_lag`` weeks later, per service.

    Weeks begin on Monday. A week's cases are the mean of its reported days. Weeks
    without a report or without trips drop out; a service and lag without pairs is still listed.
    """
    def week(day: Column) -> Column:
        return F.date_trunc("week", day).cast("date")

    day = F.try_to_date(F.trim("date_of_interest"), "MM/dd/yyyy")
    cases = read_daily_cases(spark, root).select(week(day).alias("week"), "CASE_COUNT").groupBy("week").agg(F.avg("CASE_COUNT").alias("cases"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_weeks")
    later = cases.filter("week IS NOT NULL AND cases IS NOT NULL").select("cases", "week", lags)
    later = later.select("cases", "lag_weeks", F.date_add("week", F.col("lag_weeks") * 7).alias("week"))
    trips = pickups(spark, root).groupBy("service", week(F.col("pickup_datetime")).alias("week")).agg(F.count(F.lit(1)).cast("double").alias("trips"))
    found = trips.join(bounded_broadcast(later), "week").groupBy("service", "lag_weeks").agg(
        F.count(F.lit(1)).alias("weeks"), pearson("cases", "trips").alias("correlation")
    )
    services = F.explode(F.array(*map(F.lit, ("yellow", "green", "ride_hail")))).alias("service")
    grid = spark.range(1).select(services).select("service", lags)
    return grid.join(found, ["service", "lag_weeks"], "left").select("service", "lag_weeks", F.coalesce("weeks", F.lit(0)).cast("bigint").alias("weeks"), "correlation")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COMPANY = "CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' WHEN 'HV0005' THEN 'lyft' ELSE 'Unknown Vendor (' || vendor_id || ')' END"


def _cab_sql(service: str, prefix: str) -> str:
    return f"""
SELECT '{service}' AS service, source_month, {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS start_zone, CAST(DOLocationID AS INTEGER) AS drop_zone, trip_distance AS distance,
       date_diff('second', {prefix}_pickup_datetime, {prefix}_dropoff_datetime) AS seconds,
       fare_amount AS fare, tip_amount AS tip, tolls_amount AS tolls
FROM {service}_trips"""


UNIFIED_TRIPS_SQL = f"""{_cab_sql("yellow", "tpep")} UNION ALL {_cab_sql("green", "lpep")} UNION ALL
SELECT {_COMPANY}, source_month, pickup_datetime, dropoff_datetime, start_zone, drop_zone, trip_miles,
       date_diff('second', pickup_datetime, dropoff_datetime), base_passenger_fare, tips, tolls
FROM ride_hail_trips"""

ROUTE_COMPARISON_SQL = f"""
WITH trips AS ({UNIFIED_TRIPS_SQL}), t AS (
    SELECT *, service IN ('yellow', 'green') AS cab, CAST(year(pickup_datetime) AS INTEGER) AS year FROM trips WHERE fare > 0 AND seconds > 0
), r AS (
    SELECT start_zone, drop_zone, year, count(*) FILTER (cab) AS cab_trips, count(*) FILTER (NOT cab) AS ride_hail_trips,
           median(fare) FILTER (cab) AS cab_fare, median(fare) FILTER (NOT cab) AS ride_hail_fare,
           median(seconds) FILTER (cab) AS cab_seconds, median(seconds) FILTER (NOT cab) AS ride_hail_seconds
    FROM t GROUP BY ALL
)
SELECT *, ride_hail_fare / cab_fare AS fare_ratio, ride_hail_seconds / cab_seconds AS time_ratio
FROM r WHERE cab_trips > 0 AND ride_hail_trips > 0"""

_PICKUPS_CTE = """
WITH p AS (
    SELECT 'yellow' AS service, source_month, tpep_pickup_datetime AS t FROM yellow_trips UNION ALL
    SELECT 'green', source_month, lpep_pickup_datetime FROM green_trips UNION ALL
    SELECT 'ride_hail', source_month, pickup_datetime FROM ride_hail_trips
)"""

DAILY_DEMAND_ANOMALIES_SQL = f"""{_PICKUPS_CTE}, days AS (
    SELECT service, CAST(unnest(range(min(source_month), last_day(max(source_month)) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM p GROUP BY service
), n AS (
    SELECT d.service, d.day, count(p.t) AS trips FROM days d LEFT JOIN p ON p.service = d.service AND CAST(p.t AS DATE) = d.day GROUP BY ALL
), e AS (
    SELECT a.service, a.day, any_value(a.trips) AS trips, CASE WHEN count(b.day) = 8 THEN avg(b.trips) END AS expected
    FROM n a LEFT JOIN n b ON b.service = a.service AND b.day < a.day AND a.day - b.day <= 56 AND (a.day - b.day) % 7 = 0 GROUP BY ALL
)
SELECT *, trips < expected / 2 OR trips > expected * 2 AS unusual FROM e"""

CASES_TRIPS_LAG_SQL = f"""{_PICKUPS_CTE}, c AS (
    SELECT CAST(date_trunc('week', try_strptime(trim(date_of_interest), '%m/%d/%Y')) AS DATE) AS week, avg(CASE_COUNT) AS cases
    FROM daily_cases GROUP BY 1 HAVING week IS NOT NULL AND cases IS NOT NULL
), w AS (
    SELECT service, CAST(date_trunc('week', t) AS DATE) AS week, count(*) AS trips FROM p GROUP BY ALL
), grid AS (
    SELECT unnest(['yellow', 'green', 'ride_hail']) AS service, l.l AS lag_weeks FROM (SELECT CAST(unnest(range(9)) AS INTEGER) AS l) l
)
SELECT g.service, g.lag_weeks, count(w.week) AS weeks,
       CASE WHEN count(w.week) > 1 AND min(c.cases) < max(c.cases) AND min(w.trips) < max(w.trips) THEN corr(c.cases, w.trips) END AS correlation
FROM grid g LEFT JOIN (c JOIN w ON true) ON w.service = g.service AND w.week = c.week + 7 * g.lag_weeks
GROUP BY ALL"""
