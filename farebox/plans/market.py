"""Cross-service market views: volume by service, recovery against 2019,
borough pickups, company shares and a per-zone activity scorecard.

Each service's trips are reduced to the grouping keys the view needs before
they are unioned, so the union and the shuffle carry counts, not trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.vendors import company_of, is_listed_vendor, is_shared
from farebox.operators.joins import bounded_broadcast
from farebox.operators.reshape import share_of_total
from farebox.operators.cleaning import ts
from farebox.sources.cab import read_cab_trips
from farebox.sources.ride_hail import read_ride_hail
from farebox.plans.zones import zone_lookup_load


def pickups_by_service(spark: SparkSession, root: str, ride_hail_service: str = "company") -> DataFrame:
    """Trip pickups of every service as ``service, pickup_datetime, zone``.

    Cab rows are ``yellow`` or ``green``. Ride-hail rows of the four known
    companies are named by company (``ride_hail_service='company'``) or all
    called ``ride_hail``; other licence ids are left out.
    """
    cabs = read_cab_trips(spark, root).select("service", "pickup_datetime", F.col("PULocationID").alias("zone"))
    rh = read_ride_hail(spark, root).filter(is_listed_vendor())
    name = company_of() if ride_hail_service == "company" else F.lit("ride_hail")
    rides = rh.select(name.alias("service"), "pickup_datetime", F.col("start_zone").alias("zone"))
    return cabs.unionByName(rides)


def market_volume_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips of yellow cabs, green cabs and each ride-hail company, by pickup month (2017-2023)."""
    p = pickups_by_service(spark, root).filter(
        (F.col("pickup_datetime") >= ts("2017-01-01 00:00:00")) & (F.col("pickup_datetime") < ts("2024-01-01 00:00:00"))
    )
    return p.groupBy(
        "service", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))


def pandemic_recovery_index(spark: SparkSession, root: str, base_year: int = 2019) -> DataFrame:
    """Per service and month from 2020, trips as a percentage of the same month of ``base_year``.

    The baseline comes from a window over each (service, calendar month),
    which holds one monthly row per year, so no second pass over the trips.
    """
    p = pickups_by_service(spark, root, ride_hail_service="combined").filter(F.col("pickup_datetime").isNotNull())
    monthly = p.groupBy(
        "service", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    same_month = Window.partitionBy("service", "month")
    base = F.coalesce(F.max(F.when(F.col("year") == base_year, F.col("trips"))).over(same_month), F.lit(0))
    j = monthly.withColumn("baseline_2019", base.cast("bigint")).filter((F.col("year") >= 2020) & (F.col("year") <= 2023))
    return j.select(
        "service", "year", "month", "trips", "baseline_2019",
        F.try_divide(F.col("trips").cast("double") * 100.0, F.col("baseline_2019").cast("double")).alias("recovery_pct"),
    )


def borough_monthly_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pickups per service and pickup borough (null borough when the zone is not in the lookup)."""
    p = pickups_by_service(spark, root, ride_hail_service="combined").filter(F.col("pickup_datetime").isNotNull())
    per_zone = p.groupBy(
        "service", "zone", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    zones = bounded_broadcast(zone_lookup_load(spark, root).select(F.col("LocationID").alias("zone"), "Borough"))
    j = per_zone.join(zones, "zone", "left")
    return j.groupBy("service", F.col("Borough").alias("borough"), "year", "month").agg(
        F.sum("trips").cast("bigint").alias("trips")
    )


def vendor_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Each known company's share of the month's trips among the four, by pickup month."""
    rh = read_ride_hail(spark, root).filter(is_listed_vendor() & F.col("pickup_datetime").isNotNull())
    m = rh.groupBy(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"), company_of().alias("company")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return share_of_total(m, "trips", ["year", "month"], "share").select("year", "month", "company", "trips", "share")


def shared_trip_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone and pickup year: trips, shared trips and the shared fraction."""
    rh = read_ride_hail(spark, root).filter(is_listed_vendor())
    g = rh.groupBy("start_zone", F.year("pickup_datetime").alias("year")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(is_shared()).alias("shared_trips")
    )
    return g.withColumn("shared_share", F.try_divide(F.col("shared_trips").cast("double"), F.col("trips").cast("double")))


def zone_activity_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per lookup zone: cab and ride-hail pickups, shared dropoffs and mean ride-hail tip.

    Cab trips are first counted per zone and ride-hail trips per pair of zones. Each pair then
    gives a row for its pickup zone and one for its drop zone, so rows are doubled only once
    there are few of them, and the sums per zone are joined to the 265-row lookup.
    """
    trips = F.count(F.lit(1))
    cabs = read_cab_trips(spark, root).groupBy("service", F.col("PULocationID").alias("zone")).agg(trips.alias("n")).select(
        "zone", *[F.when(F.col("service") == s, F.col("n")).alias(f"{s}_pickups") for s in ("yellow", "green")]
    )
    pairs = read_ride_hail(spark, root).filter(is_listed_vendor()).groupBy("start_zone", "drop_zone").agg(
        trips.alias("n"), F.count_if(is_shared()).alias("shared"), F.sum("tips").alias("tips"), F.count("tips").alias("tip_rows")
    )
    pickup = F.struct(F.col("start_zone").alias("zone"), F.col("n").alias("ride_hail_pickups"), F.lit(0).cast("bigint").alias("shared_dropoffs"), "tips", "tip_rows")
    drop = F.struct(F.col("drop_zone").alias("zone"), F.lit(0).cast("bigint").alias("ride_hail_pickups"), F.col("shared").alias("shared_dropoffs"), F.lit(None).cast("double").alias("tips"), F.lit(0).cast("bigint").alias("tip_rows"))
    rides = pairs.select(F.inline(F.array(pickup, drop)))
    measures = ["yellow_pickups", "green_pickups", "ride_hail_pickups", "shared_dropoffs"]
    per_zone = cabs.unionByName(rides, allowMissingColumns=True).groupBy(F.col("zone").alias("LocationID")).agg(
        *[F.sum(c).alias(c) for c in measures], F.try_divide(F.sum("tips"), F.sum("tip_rows")).alias("avg_tip")
    )
    zones = zone_lookup_load(spark, root).select("LocationID", "Zone", "Borough")
    j = zones.join(per_zone, "LocationID", "left")
    return j.select(
        "LocationID",
        "Zone",
        "Borough",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("yellow_pickups", "green_pickups", "ride_hail_pickups", "shared_dropoffs")
        ],
        "avg_tip",
    )


def monthly_tip_share_of_fare(spark: SparkSession, root: str) -> DataFrame:
    """Per service (yellow, green, each ride-hail company) and pickup month: tips as a share of fares.

    A trip counts when its fare is positive and its tip is recorded and not
    negative, so refunds and reversed tips are left out. The cab fare is ``fare_amount``, the ride-hail fare
    ``base_passenger_fare``. ``tip_share`` is summed tips over summed fares.
    Cab tips paid in cash are not recorded by the meter, so cab shares are
    lower bounds. Each service is reduced to the keys and the two amounts
    before the union, and one aggregate with partial sums gives every month.
    """
    cabs = read_cab_trips(spark, root).select(
        "service", "pickup_datetime", F.col("fare_amount").alias("fare"), F.col("tip_amount").alias("tip")
    )
    rides = read_ride_hail(spark, root).filter(is_listed_vendor()).select(
        company_of().alias("service"), "pickup_datetime", F.col("base_passenger_fare").alias("fare"), F.col("tips").alias("tip")
    )
    kept = cabs.unionByName(rides).filter(
        F.col("pickup_datetime").isNotNull() & (F.col("fare") > 0) & (F.col("tip") >= 0)
    )
    g = kept.groupBy(
        "service", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fares"), F.sum("tip").alias("tips"))
    return g.withColumn("tip_share", F.try_divide(F.col("tips"), F.col("fares")))


def ride_hail_driver_pay_share(spark: SparkSession, root: str) -> DataFrame:
    """Per company and pickup month: driver pay as a share of passenger fares.

    Trips of the four known companies with a positive base passenger fare and
    a recorded driver pay. ``pay_share`` is the
    summed driver pay over the summed base fares (tolls and tips, which pass
    through to the driver, are left out of both).
    """
    rides = read_ride_hail(spark, root).filter(
        is_listed_vendor()
        & F.col("pickup_datetime").isNotNull()
        & (F.col("base_passenger_fare") > 0)
        & F.col("driver_pay").isNotNull()
    )
    g = rides.groupBy(
        company_of().alias("company"), F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("base_passenger_fare").alias("fares"),
        F.sum("driver_pay").alias("driver_pay"),
    )
    return g.withColumn("pay_share", F.try_divide(F.col("driver_pay"), F.col("fares")))


# Zone ids of the three airports: Newark (1), JFK (132) and LaGuardia (138).
AIRPORT_ZONES = (1, 132, 138)


def airport_trip_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per service (yellow, green, each ride-hail company) and pickup month: trips to or from an airport.

    A trip is an airport trip when its pickup or dropoff zone is one of the
    airport zones. ``airport_share`` is airport trips over all trips, and
    ``avg_airport_fare`` the mean fare of airport trips (cab ``fare_amount``,
    ride-hail ``base_passenger_fare``; null fares skipped). Repeated rows count. Each service is reduced to its keys, one
    flag and the fare before the union, and one aggregate gives every month.
    """
    cabs = read_cab_trips(spark, root).select(
        "service", "pickup_datetime", F.col("PULocationID").alias("pu"), F.col("DOLocationID").alias("do"),
        F.col("fare_amount").alias("fare"),
    )
    rides = read_ride_hail(spark, root).filter(is_listed_vendor()).select(
        company_of().alias("service"), "pickup_datetime", F.col("start_zone").alias("pu"), F.col("drop_zone").alias("do"),
        F.col("base_passenger_fare").alias("fare"),
    )
    t = cabs.unionByName(rides).filter(F.col("pickup_datetime").isNotNull())
    airport = F.coalesce(F.col("pu").isin(*AIRPORT_ZONES) | F.col("do").isin(*AIRPORT_ZONES), F.lit(False))
    g = t.groupBy("service", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(airport).alias("airport_trips"),
        F.avg(F.when(airport, F.col("fare"))).alias("avg_airport_fare"),
    )
    return g.select(
        "service", "year", "month", "trips", "airport_trips",
        F.try_divide(F.col("airport_trips").cast("double"), F.col("trips").cast("double")).alias("airport_share"),
        "avg_airport_fare",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

PICKUPS_CTE = """
WITH p AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_datetime, CAST(PULocationID AS INTEGER) AS zone FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, CAST(PULocationID AS INTEGER) FROM green_trips
    UNION ALL
    SELECT CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END,
           pickup_datetime, start_zone
    FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
),
pc AS (
    SELECT CASE WHEN service IN ('yellow', 'green') THEN service ELSE 'ride_hail' END AS service, pickup_datetime, zone FROM p
)"""

MARKET_VOLUME_BY_SERVICE_SQL = (
    PICKUPS_CTE
    + """
SELECT service, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips
FROM p WHERE pickup_datetime >= TIMESTAMP '2017-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1, 2, 3"""
)

PANDEMIC_RECOVERY_INDEX_SQL = (
    PICKUPS_CTE
    + """,
m AS (
    SELECT service, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
           count(*) AS trips
    FROM pc WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.service, a.year, a.month, a.trips, coalesce(b.trips, 0) AS baseline_2019,
       CASE WHEN coalesce(b.trips, 0) <> 0 THEN a.trips * 100.0 / b.trips END AS recovery_pct
FROM m a LEFT JOIN m b ON b.service = a.service AND b.month = a.month AND b.year = 2019
WHERE a.year BETWEEN 2020 AND 2023"""
)

BOROUGH_MONTHLY_PICKUPS_SQL = (
    PICKUPS_CTE
    + """
SELECT pc.service, z.Borough AS borough, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS trips
FROM pc LEFT JOIN zone_lookup z ON z.LocationID = pc.zone
WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4"""
)

VENDOR_MARKET_SHARE_SQL = """
WITH m AS (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
           CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END AS company,
           count(*) AS trips
    FROM ride_hail_trips
    WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005') AND pickup_datetime IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT year, month, company, trips, trips / sum(trips) OVER (PARTITION BY year, month) AS share FROM m"""

SHARED_TRIP_SHARE_BY_ZONE_SQL = """
SELECT start_zone, CAST(year(pickup_datetime) AS INTEGER) AS year, count(*) AS trips,
       count(*) FILTER (WHERE shared_request_flag = 'Y' OR shared_match_flag = 'Y') AS shared_trips,
       count(*) FILTER (WHERE shared_request_flag = 'Y' OR shared_match_flag = 'Y') / count(*) AS shared_share
FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005') GROUP BY 1, 2"""

ZONE_ACTIVITY_SCORECARD_SQL = """
WITH rh AS (SELECT * FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005'))
SELECT z.LocationID, z.Zone, z.Borough,
       coalesce((SELECT count(*) FROM yellow_trips y WHERE y.PULocationID = z.LocationID), 0) AS yellow_pickups,
       coalesce((SELECT count(*) FROM green_trips g WHERE g.PULocationID = z.LocationID), 0) AS green_pickups,
       coalesce((SELECT count(*) FROM rh WHERE rh.start_zone = z.LocationID), 0) AS ride_hail_pickups,
       coalesce((SELECT count(*) FROM rh WHERE rh.drop_zone = z.LocationID
                 AND (rh.shared_request_flag = 'Y' OR rh.shared_match_flag = 'Y')), 0) AS shared_dropoffs,
       (SELECT avg(tips) FROM rh WHERE rh.start_zone = z.LocationID) AS avg_tip
FROM zone_lookup z"""

MONTHLY_TIP_SHARE_OF_FARE_SQL = """
WITH t AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_datetime, fare_amount AS fare, tip_amount AS tip
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, fare_amount, tip_amount FROM green_trips
    UNION ALL
    SELECT CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END,
           pickup_datetime, base_passenger_fare, tips
    FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
)
SELECT service, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, sum(fare) AS fares, sum(tip) AS tips, sum(tip) / sum(fare) AS tip_share
FROM t
WHERE pickup_datetime IS NOT NULL
  AND fare > 0 AND tip >= 0
GROUP BY 1, 2, 3"""

RIDE_HAIL_DRIVER_PAY_SHARE_SQL = """
SELECT CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END AS company,
       CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, sum(base_passenger_fare) AS fares, sum(driver_pay) AS driver_pay,
       sum(driver_pay) / sum(base_passenger_fare) AS pay_share
FROM ride_hail_trips
WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
  AND pickup_datetime IS NOT NULL
  AND base_passenger_fare > 0 AND driver_pay IS NOT NULL
GROUP BY 1, 2, 3"""

AIRPORT_TRIP_TRENDS_SQL = """
WITH t AS (
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_datetime, CAST(PULocationID AS INTEGER) AS pu,
           CAST(DOLocationID AS INTEGER) AS do_zone, fare_amount AS fare
    FROM yellow_trips
    UNION ALL
    SELECT 'green', lpep_pickup_datetime, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER), fare_amount
    FROM green_trips
    UNION ALL
    SELECT CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber' WHEN 'HV0004' THEN 'via' ELSE 'lyft' END,
           pickup_datetime, start_zone, drop_zone, base_passenger_fare
    FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
),
f AS (
    SELECT *, coalesce(pu IN (1, 132, 138) OR do_zone IN (1, 132, 138), false) AS airport FROM t
    WHERE pickup_datetime IS NOT NULL
)
SELECT service, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, count(*) FILTER (WHERE airport) AS airport_trips,
       count(*) FILTER (WHERE airport) / count(*) AS airport_share,
       avg(CASE WHEN airport THEN fare END) AS avg_airport_fare
FROM f GROUP BY 1, 2, 3"""
