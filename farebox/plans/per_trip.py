"""Reports whose figures depend on the trips alone, not on how trips are spread over files.

Trips are first summed per combination of their keys, combined on every task before the
shuffle; each combination then counts towards every grouping, so the trips are never repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.numeric import round_half_away
from farebox.functions.vendors import company_of, is_listed_vendor, vendor_name
from farebox.operators.cleaning import clean_cab_trips
from farebox.plans.cab import CLEAN_CAB_CTE
from farebox.sources.cab import read_cab_trips
from farebox.sources.ride_hail import read_ride_hail
from farebox.sources.tables import read_table


def cab_trip_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean total, tip and trip time of clean cab trips by rate code, pickup zone and pickup month (``yyyyMM``)."""
    clean = clean_cab_trips(read_cab_trips(spark, root))
    month = F.year("pickup_datetime") * 100 + F.month("pickup_datetime")
    measures = ("total_amount", "tip_amount", "time_diff")
    cells = clean.groupBy("service", "RatecodeID", "PULocationID", month.alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(c) for c in measures]
    )
    kinds = {"rate_code": "RatecodeID", "pickup_zone": "PULocationID", "pickup_month": "month"}
    groupings = F.array(*[F.struct(F.lit(kind).alias("grouping"), F.col(c).alias("value")) for kind, c in kinds.items()])
    sums = cells.select("service", F.inline(groupings), "trips", *measures).groupBy("service", "grouping", "value").agg(
        *[F.sum(c).alias(c) for c in ("trips", *measures)]
    )
    return sums.select("service", "grouping", "value", "trips", *[(F.col(c) / F.col("trips")).alias(f"avg_{c}") for c in measures])


def ride_hail_trip_means(spark: SparkSession, root: str) -> DataFrame:
    """Per company: mean tip by drop zone, mean time of trips over 5 minutes by start zone, mean positive tip by weekday and hour.

    ``value`` is the zone id, or ``weekday * 100 + hour`` with weekday 1 for Sunday.
    Zone pairs and hours are summed in a scan each, which reads only its own columns.
    """
    rides = read_ride_hail(spark, root)
    long_trip = F.col("trip_time") > 300
    pairs = rides.groupBy("vendor_id", "start_zone", "drop_zone").agg(
        F.count("tips").alias("tips_n"), F.sum("tips").alias("tips"),
        F.count_if(long_trip).alias("time_n"), F.sum(F.when(long_trip, F.col("trip_time"))).cast("double").alias("time"),
    )

    def cell(measure: str, value: str, trips: str, total: str) -> Column:
        return F.struct(F.lit(measure).alias("measure"), F.col(value).alias("value"), F.col(trips).alias("trips"), F.col(total).alias("total"))

    zones = F.array(cell("tip_by_drop_zone", "drop_zone", "tips_n", "tips"), cell("trip_time_by_start_zone", "start_zone", "time_n", "time"))
    hour = F.dayofweek("pickup_datetime") * 100 + F.hour("pickup_datetime")
    hours = rides.filter("tips > 0").groupBy("vendor_id", hour.alias("value")).agg(F.count(F.lit(1)).alias("trips"), F.sum("tips").alias("total"))
    cells = pairs.select("vendor_id", F.inline(zones)).unionByName(hours.withColumn("measure", F.lit("positive_tip_by_hour")))
    sums = cells.filter("trips > 0").groupBy(vendor_name().alias("company"), "measure", "value").agg(
        F.sum("trips").alias("trips"), F.sum("total").alias("total")
    )
    return sums.select("company", "measure", "value", "trips", (F.col("total") / F.col("trips")).alias("average"))


def wav_request_share(spark: SparkSession, root: str) -> DataFrame:
    """Per known company and pickup month: the share of trips requested as wheelchair-accessible."""
    rides = read_ride_hail(spark, root).filter(is_listed_vendor())
    months = rides.groupBy(
        company_of().alias("company"), F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("wav_request_flag") == "Y").alias("wav_trips"))
    return months.withColumn("wav_share", F.col("wav_trips") / F.col("trips"))


# Parts of a cab trip's total amount.
CHARGES = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee",
)


def cab_fare_components(spark: SparkSession, root: str) -> DataFrame:
    """Per cab service and pickup month: each charge's sum, trips and share of the takings, and what the charges leave unexplained.

    Refunds and repeated rows count. ``trips`` are those with the charge, or those
    whose total differs from the sum of its parts by a cent or more.
    """
    parts = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in (*CHARGES, "total_amount")}
    explained = sum((parts[c] for c in CHARGES), F.lit(0.0))
    differs = F.round(parts["total_amount"] * 100) != F.round(explained * 100)
    months = read_table(spark, root, "cab_charges").groupBy(
        "service", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(
        *[F.sum(parts[c]).alias(c) for c in parts], *[F.count_if(parts[c] != 0).alias(f"{c}_n") for c in CHARGES],
        F.count_if(differs).alias("unexplained_n"),
    )
    months = months.withColumn("unexplained", F.col("total_amount") - sum((F.col(c) for c in CHARGES), F.lit(0.0)))
    rows = F.array(*[
        F.struct(F.lit(c).alias("component"), round_half_away(c).alias("amount"), F.col(f"{c}_n").alias("trips"))
        for c in (*CHARGES, "unexplained")
    ])
    total = round_half_away("total_amount").alias("total")
    return months.select("service", "year", "month", total, F.inline(rows)).select(
        "service", "year", "month", "component", "amount", "trips", F.try_divide("amount", "total").alias("share")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

CAB_TRIP_MEANS_SQL = CLEAN_CAB_CTE + ",\ng AS (" + " UNION ALL ".join(
    f"SELECT service, '{kind}' AS grouping, CAST({value} AS INTEGER) AS value, total_amount, tip_amount, time_diff FROM clean"
    for kind, value in {
        "rate_code": "RatecodeID", "pickup_zone": "PULocationID", "pickup_month": "year(pickup_datetime) * 100 + month(pickup_datetime)",
    }.items()
) + """)
SELECT service, grouping, value, count(*) AS trips, avg(total_amount) AS avg_total_amount, avg(tip_amount) AS avg_tip_amount,
       avg(time_diff) AS avg_time_diff
FROM g GROUP BY ALL"""

RIDE_HAIL_TRIP_MEANS_SQL = """
WITH r AS (
    SELECT *, CASE vendor_id WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber' WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
              ELSE 'Unknown Vendor (' || vendor_id || ')' END AS company
    FROM ride_hail_trips
)
SELECT company, 'tip_by_drop_zone' AS measure, drop_zone AS value, count(*) AS trips, avg(tips) AS average
FROM r WHERE tips IS NOT NULL GROUP BY ALL
UNION ALL
SELECT company, 'trip_time_by_start_zone', start_zone, count(*), avg(trip_time) FROM r WHERE trip_time > 300 GROUP BY ALL
UNION ALL
SELECT company, 'positive_tip_by_hour', CAST((dayofweek(pickup_datetime) + 1) * 100 + hour(pickup_datetime) AS INTEGER), count(*), avg(tips)
FROM r WHERE tips > 0 GROUP BY ALL"""

WAV_REQUEST_SHARE_SQL = """
SELECT CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END AS company,
       year(pickup_datetime) AS year, month(pickup_datetime) AS month, count(*) AS trips,
       count(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_trips, count(*) FILTER (WHERE wav_request_flag = 'Y') / count(*) AS wav_share
FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005') GROUP BY 1, 2, 3"""

CAB_FARE_COMPONENTS_SQL = """
WITH c AS (
    SELECT service, year(pickup_datetime) AS year, month(pickup_datetime) AS month, coalesce(total_amount, 0) AS total,
           """ + ", ".join(f"coalesce({c}, 0) AS {c}" for c in CHARGES) + """
    FROM cab_charges
),
u AS (SELECT *, total - (""" + " + ".join(CHARGES) + """) AS unexplained FROM c),
t AS (SELECT service, year, month, round(sum(total), 2) AS month_total FROM c GROUP BY ALL),
p AS (
    """ + " UNION ALL ".join(
    f"SELECT service, year, month, '{c}' AS component, round(round(sum({c}), 9), 2) AS amount, "
    f"count(*) FILTER (WHERE {'abs(unexplained) > 0.005' if c == 'unexplained' else c + ' <> 0'}) AS trips FROM u GROUP BY ALL"
    for c in (*CHARGES, "unexplained")
) + """
)
SELECT p.*, CASE WHEN month_total <> 0 THEN amount / month_total END AS share
FROM p JOIN t USING (service, year, month)"""
