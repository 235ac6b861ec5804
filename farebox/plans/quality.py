"""Data-quality reports over the raw trip files: coverage of the expected
monthly files, stray pickups outside their file's month, exact repeated rows,
the licence ids present and distinct routes per file.

All reports work per source file, i.e. per (service, source_month), and every
aggregate combines partially on each task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.vendors import LISTED_VENDORS
from farebox.operators.cleaning import clean_cab_trips, cleaning_outcome
from farebox.sources.cab import CAB_SERVICES, conform_cab
from farebox.sources.monthly import TRIP_FILE_SERVICES, monthly_statuses
from farebox.sources.sinks import check_row_counts, write_partitioned
from farebox.sources.tables import has_table, read_table

# Raw trip table and its pickup column, per service.
TRIP_TABLES = {
    "yellow": ("yellow_trips", "tpep_pickup_datetime", "PULocationID", "DOLocationID"),
    "green": ("green_trips", "lpep_pickup_datetime", "PULocationID", "DOLocationID"),
    "ride_hail": ("ride_hail_trips", "pickup_datetime", "start_zone", "drop_zone"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def per_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (service, source_month) of every raw trip table; a service without any file has none."""
    none = spark.createDataFrame([], "service string, source_month date, row_count long")
    return _union(
        [none]
        + [
            read_table(spark, root, table).groupBy("source_month").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(service).alias("service"), "source_month", "row_count")
            for service, (table, *_rest) in TRIP_TABLES.items()
            if has_table(spark, root, table) or monthly_statuses(spark, root, TRIP_FILE_SERVICES[table])
        ]
    )


def source_coverage(spark: SparkSession, root: str, first: str = "2017-01-01", last: str = "2023-12-01") -> DataFrame:
    """Which expected monthly files (every service, every month ``first``..``last``) hold rows.

    The expected grid is generated from the month range; absent files are
    reported with ``row_count`` 0 and ``present`` false instead of failing.
    """
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    services = F.array(*[F.lit(s) for s in TRIP_TABLES])
    grid = spark.range(1).select(F.explode(services).alias("service"), months.alias("m")).select(
        "service", F.explode("m").alias("source_month")
    )
    counts = per_file_counts(spark, root)
    j = grid.join(counts, ["service", "source_month"], "left")
    rc = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    return j.select("service", "source_month", rc.alias("row_count"), (rc > 0).alias("present"))


def stray_trips_report(spark: SparkSession, root: str) -> DataFrame:
    """Per trip file: rows picked up before the file's month and from the next month on."""
    frames = []
    for service, (table, pickup, *_rest) in TRIP_TABLES.items():
        t = read_table(spark, root, table)
        start = F.col("source_month").cast("timestamp_ntz")
        end = F.add_months(F.col("source_month"), 1).cast("timestamp_ntz")
        frames.append(
            t.groupBy("source_month").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(pickup) < start).alias("earlier_rows"),
                F.count_if(F.col(pickup) >= end).alias("later_rows"),
            ).select(F.lit(service).alias("service"), "*")
        )
    r = _union(frames)
    return r.withColumn(
        "stray_share",
        F.try_divide((F.col("earlier_rows") + F.col("later_rows")).cast("double"), F.col("row_count").cast("double")),
    )


def duplicate_trips_report(spark: SparkSession, root: str) -> DataFrame:
    """Per trip file: rows, distinct rows and extra copies of exactly repeated rows.

    Rows are grouped on every column (nulls equal to nulls, text compared
    exactly). Map-side partial counting collapses the copies of a row before
    the shuffle, so even a row repeated a huge number of times costs one
    entry per task.
    """
    frames = []
    for service, (table, *_rest) in TRIP_TABLES.items():
        t = read_table(spark, root, table)
        copies = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("copies"))
        frames.append(
            copies.groupBy("source_month").agg(
                F.sum("copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(F.lit(service).alias("service"), "*")
        )
    r = _union(frames)
    return r.withColumn("extra_copies", F.col("row_count") - F.col("distinct_rows"))


def distinct_vendors(spark: SparkSession, root: str) -> DataFrame:
    """The licence ids present exactly as stored, with trip counts and whether each is a known company."""
    t = read_table(spark, root, "ride_hail_trips").filter(F.col("vendor_id").isNotNull())
    return t.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("trips")).withColumn(
        "listed", F.col("vendor_id").isin(*LISTED_VENDORS)
    )


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Per trip file: trips and distinct (pickup, dropoff) zone pairs; pairs with an unknown end are no route.

    Trips are first added up by pair. A file has at most some 70,000 pairs of zones, so
    the exact count costs no more than an estimate.
    """
    frames = []
    for service, (table, _pickup, pu, do) in TRIP_TABLES.items():
        pairs = read_table(spark, root, table).groupBy("source_month", F.col(pu).cast("bigint").alias("pu"), F.col(do).cast("bigint").alias("do")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            pairs.groupBy("source_month").agg(F.sum("n").alias("trips"), F.count_if(F.col("pu").isNotNull() & F.col("do").isNotNull()).alias("routes"))
            .select(F.lit(service).alias("service"), "source_month", "trips", "routes")
        )
    return _union(frames)


def cab_cleaning_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What the cab cleaning rules do to each source file: trips and share per outcome.

    Every trip has one outcome, the first rule that removes it or ``clean``. With
    ``out``, the removed trips are written with all their delivered columns and their ``outcome`` to
    ``out/removed/<fleet>``, partitioned by source month and outcome, and the job fails
    unless clean and removed trips add up to the input.
    """
    keys = ["source_month", "outcome"]
    reports = []
    for service, (table, prefix) in CAB_SERVICES.items():
        raw = read_table(spark, root, table)
        judged = raw.withColumn("outcome", cleaning_outcome(f"{prefix}pickup_datetime", f"{prefix}dropoff_datetime"))
        counts = judged.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"))
        if out is not None:
            path = f"{out.rstrip('/')}/removed/{service}"
            removed = judged.filter("outcome <> 'clean'")
            write_partitioned(removed, path, keys, replace_all=True)
            stored = spark.read.schema(removed.schema).parquet(path).select("source_month")
            clean = clean_cab_trips(conform_cab(raw, service, prefix)).select("source_month")
            check_row_counts(raw, stored.unionByName(clean), ["source_month"], record=f"{path}_row_counts")
        reports.append(counts.select(F.lit(service).alias("service"), *keys, "trips"))
    file = Window.partitionBy("service", "source_month")  # five outcomes at most
    return _union(reports).withColumn("share", F.col("trips") / F.sum("trips").over(file))


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRIPS_CTE = """
WITH t AS (
    SELECT 'yellow' AS service, source_month, tpep_pickup_datetime AS pickup FROM yellow_trips
    UNION ALL SELECT 'green', source_month, lpep_pickup_datetime FROM green_trips
    UNION ALL SELECT 'ride_hail', source_month, pickup_datetime FROM ride_hail_trips
)"""

SOURCE_COVERAGE_SQL = (
    TRIPS_CTE
    + """,
c AS (SELECT service, source_month, count(*) AS n FROM t GROUP BY 1, 2),
g AS (
    SELECT s.service, CAST(m.generate_series AS DATE) AS source_month
    FROM (VALUES ('yellow'), ('green'), ('ride_hail')) s(service)
    CROSS JOIN generate_series(DATE '2017-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) m
)
SELECT g.service, g.source_month, coalesce(c.n, 0) AS row_count, coalesce(c.n, 0) > 0 AS present
FROM g LEFT JOIN c ON c.service = g.service AND c.source_month = g.source_month"""
)

STRAY_TRIPS_REPORT_SQL = (
    TRIPS_CTE
    + """
SELECT service, source_month, count(*) AS row_count,
       count(*) FILTER (WHERE pickup < CAST(source_month AS TIMESTAMP)) AS earlier_rows,
       count(*) FILTER (WHERE pickup >= CAST(source_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS later_rows,
       (count(*) FILTER (WHERE pickup < CAST(source_month AS TIMESTAMP))
        + count(*) FILTER (WHERE pickup >= CAST(source_month + INTERVAL 1 MONTH AS TIMESTAMP))) / count(*) AS stray_share
FROM t GROUP BY 1, 2"""
)

DUPLICATE_TRIPS_REPORT_SQL = """
WITH d AS (
    SELECT 'yellow' AS service, source_month, count(*) AS row_count, count(DISTINCT y) AS distinct_rows
    FROM yellow_trips y GROUP BY 1, 2
    UNION ALL
    SELECT 'green', source_month, count(*), count(DISTINCT g) FROM green_trips g GROUP BY 1, 2
    UNION ALL
    SELECT 'ride_hail', source_month, count(*), count(DISTINCT r) FROM ride_hail_trips r GROUP BY 1, 2
)
SELECT service, source_month, row_count, distinct_rows, row_count - distinct_rows AS extra_copies FROM d"""

DISTINCT_VENDORS_SQL = """
SELECT vendor_id, count(*) AS trips, vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005') AS listed
FROM ride_hail_trips WHERE vendor_id IS NOT NULL GROUP BY vendor_id"""

APPROX_DISTINCT_ROUTES_SQL = """
SELECT 'yellow' AS service, source_month, count(*) AS trips,
       count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL THEN (PULocationID, DOLocationID) END) AS routes
FROM yellow_trips GROUP BY 1, 2
UNION ALL
SELECT 'green', source_month, count(*),
       count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL THEN (PULocationID, DOLocationID) END)
FROM green_trips GROUP BY 1, 2
UNION ALL
SELECT 'ride_hail', source_month, count(*),
       count(DISTINCT CASE WHEN start_zone IS NOT NULL AND drop_zone IS NOT NULL THEN (start_zone, drop_zone) END)
FROM ride_hail_trips GROUP BY 1, 2"""


def _audit_sql(service: str, prefix: str) -> str:
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    seconds = f"date_diff('second', {pickup}, {dropoff})"
    bounds = "BETWEEN TIMESTAMP '2017-01-01' AND TIMESTAMP '2023-12-31'"
    return f"""
SELECT '{service}' AS service, source_month, CASE
         WHEN {pickup} IS NULL OR {dropoff} IS NULL OR PULocationID IS NULL OR DOLocationID IS NULL OR trip_distance IS NULL
           OR RatecodeID IS NULL OR total_amount IS NULL OR tip_amount IS NULL OR fare_amount IS NULL OR passenger_count IS NULL THEN 'incomplete'
         WHEN NOT ({pickup} {bounds} AND {dropoff} {bounds}) THEN 'outside_dates'
         WHEN {seconds} = 0 THEN 'no_duration'
         WHEN trip_distance * 3600 / {seconds} > 0 AND trip_distance * 3600 / {seconds} < 100 THEN 'clean'
         ELSE 'implausible_speed' END AS outcome
FROM {service}_trips"""


CAB_CLEANING_AUDIT_SQL = f"""
WITH judged AS ({_audit_sql("yellow", "tpep")} UNION ALL {_audit_sql("green", "lpep")})
SELECT service, source_month, outcome, trips, trips / sum(trips) OVER (PARTITION BY service, source_month) AS share
FROM (SELECT service, source_month, outcome, count(*) AS trips FROM judged GROUP BY ALL)"""
