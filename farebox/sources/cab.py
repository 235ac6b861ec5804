"""Yellow and green cab trips, conformed to one canonical schema.

The monthly files of the two fleets differ in timestamp prefixes (``tpep_`` for
yellow, ``lpep_`` for green) and in physical types (``passenger_count`` and
``payment_type`` are integers in some files and doubles in others, ``RatecodeID``
is a double). Each distinct input is read on its own and cast at this boundary,
so everything downstream sees one schema with a ``service`` column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.monthly import in_months
from farebox.sources.tables import has_table, read_table, table_path

# Service name -> (table name, timestamp column prefix).
CAB_SERVICES = {"yellow": ("yellow_trips", "tpep_"), "green": ("green_trips", "lpep_")}

# The canonical table of both fleets written by the ingest job, partitioned by
# service and source month; when a data folder holds it, the cab jobs read it.
CAB_TABLE = "cab_trips"

# Canonical cab trip columns and their types, in output order.
CAB_COLUMNS = [
    ("service", "string"),
    ("source_month", "date"),
    ("VendorID", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "int"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("tip_amount", "double"),
    ("total_amount", "double"),
]


def conform_cab(df: DataFrame, service: str, prefix: str | None = None) -> DataFrame:
    """Rename ``tpep_``/``lpep_`` times to ``pickup_datetime``/``dropoff_datetime`` and cast.

    ``VendorID`` becomes decimal text (``'1'``), rate code, zone ids and payment type
    become integers (``1.0`` -> ``1``), passenger counts become doubles. Values that
    cannot be cast become null rather than failing the job.
    """
    names = {c.lower(): c for c in df.columns}
    if prefix is None:
        prefix = "tpep_" if "tpep_pickup_datetime" in names else "lpep_"

    def src(name: str) -> str:
        return names[name.lower()]

    def as_int_text(c):
        return F.col(c).try_cast("bigint").cast("string")

    exprs = []
    for name, typ in CAB_COLUMNS:
        if name == "service":
            exprs.append(F.lit(service).alias("service"))
        elif name in ("pickup_datetime", "dropoff_datetime"):
            exprs.append(F.col(src(prefix + name)).try_cast("timestamp_ntz").alias(name))
        elif name == "VendorID":
            exprs.append(as_int_text(src("VendorID")).alias("VendorID"))
        else:
            exprs.append(F.col(src(name)).try_cast(typ).alias(name))
    return df.select(*exprs)


def scan_cab_files(spark: SparkSession, paths: Iterable[str], service: str) -> DataFrame:
    """Read cab trip files whose column types may differ from file to file.

    Each path is read separately (Parquet cannot merge ``int64`` with ``double``)
    and conformed before the union, so type drift never reaches the plan.
    """
    frames = [conform_cab(spark.read.parquet(p), service) for p in paths]
    if not frames:
        raise ValueError(f"no input files for service {service!r}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_cab_trips(
    spark: SparkSession,
    root: str,
    services: Iterable[str] = ("yellow", "green"),
    months: Iterable[dt.date] | None = None,
    use_ingested: bool = True,
) -> DataFrame:
    """Both fleets' trips from the data folder ``root`` as one canonical table.

    ``root`` holds the ingested ``cab_trips.parquet`` (partitioned by service
    and source month, so unneeded services and months are never listed or
    read), or ``yellow_trips.parquet`` and ``green_trips.parquet``, or the
    fleets' monthly files (see :func:`farebox.sources.tables.read_table`).
    ``months`` limits the read to those source months. ``use_ingested=False``
    reads the delivered trips even when an ingested table is present.
    """
    services = list(services)
    if use_ingested and has_table(spark, root, CAB_TABLE):
        df = spark.read.parquet(table_path(root, CAB_TABLE)).filter(F.col("service").isin(*services))
        if months is not None:
            df = df.filter(in_months("source_month", months))
        return df.select(*[F.col(n).cast(t).alias(n) for n, t in CAB_COLUMNS])
    frames = []
    for service in services:
        table, prefix = CAB_SERVICES[service]
        frames.append(conform_cab(read_table(spark, root, table, months), service, prefix))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
