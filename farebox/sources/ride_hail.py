"""App-dispatched ride-hail trips, conformed to one canonical schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.sources.tables import read_table

# Canonical ride-hail trip columns and their types, in output order.
RIDE_HAIL_COLUMNS = [
    ("vendor_id", "string"),
    ("request_datetime", "timestamp_ntz"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("start_zone", "int"),
    ("drop_zone", "int"),
    ("trip_miles", "double"),
    ("trip_time", "bigint"),
    ("base_passenger_fare", "double"),
    ("tolls", "double"),
    ("tips", "double"),
    ("driver_pay", "double"),
    ("shared_request_flag", "string"),
    ("shared_match_flag", "string"),
    ("wav_request_flag", "string"),
    ("source_month", "date"),
]

_TYPES = {
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}

# Declared schema for reading arriving ride-hail files as a stream.
RIDE_HAIL_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in RIDE_HAIL_COLUMNS])


def conform_ride_hail(df: DataFrame) -> DataFrame:
    """Select the canonical columns with their canonical types; text is kept exactly."""
    names = {c.lower(): c for c in df.columns}
    return df.select(*[df[names[n.lower()]].try_cast(t).alias(n) for n, t in RIDE_HAIL_COLUMNS])


def read_ride_hail(spark: SparkSession, root: str, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Ride-hail trips of the data folder ``root`` (the table, or the ``fhvhv`` monthly files).

    ``months`` limits the read to those source months.
    """
    return conform_ride_hail(read_table(spark, root, "ride_hail_trips", months))
