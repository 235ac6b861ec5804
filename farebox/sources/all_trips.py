"""Trips of every service, cabs and ride-hail companies alike, in one schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.calendar import trip_seconds
from farebox.functions.vendors import company_of
from farebox.operators.sets import union_by_name
from farebox.sources.cab import CAB_SERVICES
from farebox.sources.tables import read_table

# Unified trip columns and their types, in output order.
UNIFIED_COLUMNS = [
    ("service", "string"),
    ("source_month", "date"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("start_zone", "int"),
    ("drop_zone", "int"),
    ("distance", "double"),
    ("seconds", "bigint"),
    ("fare", "double"),
    ("tip", "double"),
    ("tolls", "double"),
]

# Where each unified column comes from: cab tables (after the prefix of their times is removed) and the ride-hail table.
CAB_NAMES = {"start_zone": "PULocationID", "drop_zone": "DOLocationID", "distance": "trip_distance", "fare": "fare_amount", "tip": "tip_amount", "tolls": "tolls_amount"}
RIDE_HAIL_NAMES = {"distance": "trip_miles", "fare": "base_passenger_fare", "tip": "tips"}


def _unified(raw: DataFrame, service: F.Column, names: dict[str, str]) -> DataFrame:
    derived = {"service": service, "seconds": trip_seconds("pickup_datetime", "dropoff_datetime")}
    plain = raw.select(
        service.alias("service"),
        *[F.col(names.get(n, n)).try_cast(t).alias(n) for n, t in UNIFIED_COLUMNS if n not in derived],
    )
    return plain.withColumn("seconds", derived["seconds"]).select(*[n for n, _ in UNIFIED_COLUMNS])


def read_all_trips(spark: SparkSession, root: str, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Every delivered trip of both cab fleets and all ride-hail companies, one row each.

    ``service`` is ``yellow``, ``green``, a ride-hail company, or ``Unknown Vendor (<id>)``
    for a licence id that is not exactly one of the four known ones. ``months``
    limits the read to those source months. Values that cannot be cast become null.
    """
    months = None if months is None else list(months)
    frames = []
    for service, (table, prefix) in CAB_SERVICES.items():
        times = {f"{end}_datetime": f"{prefix}{end}_datetime" for end in ("pickup", "dropoff")}
        frames.append(_unified(read_table(spark, root, table, months), F.lit(service), CAB_NAMES | times))
    company = F.coalesce(company_of(), F.concat(F.lit("Unknown Vendor ("), F.col("vendor_id"), F.lit(")")))
    frames.append(_unified(read_table(spark, root, "ride_hail_trips", months), company, RIDE_HAIL_NAMES))
    return union_by_name(frames)
