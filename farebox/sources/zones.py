"""Zone side tables: the id lookup, the second name list and the zone shapes.

All three are small and fixed (one row per taxi zone), so callers may broadcast
them after :func:`farebox.operators.joins.bounded_broadcast` has checked the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import delivered_file, has_table, table_path

# Names of the zone lookup and the zone shapes as the city publishes them.
ZONE_LOOKUP_FILE = "taxi_zone_lookup.csv"
ZONE_SHAPES_FILE = "taxi_zones.geojson"

# Headed CSV files that may stand in for the tables of the same name, and their columns.
ZONE_NAMES_SCHEMA = {"row_index": "bigint", "Shape_Area": "double", "zone": "string", "LocationId": "int", "borough": "string"}
ZONE_SHAPES_SCHEMA = {"location_id": "string", "zone": "string", "geometry": "string"}


def read_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup with an integer ``LocationID``; ``NA`` and ``N/A`` stay strings.

    Read from ``zone_lookup.parquet``, or else from the published lookup CSV.
    """
    if not has_table(spark, root, "zone_lookup"):
        path = delivered_file(spark, root, ZONE_LOOKUP_FILE)
        if path is not None:
            return read_zone_lookup_csv(spark, path)
    df = spark.read.parquet(table_path(root, "zone_lookup"))
    return df.select(
        F.col("LocationID").try_cast("int").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from a headed CSV file, with ``NA``/``N/A`` kept as values.

    Spark's CSV reader treats only the empty string as null by default; the
    ``nullValue`` option is set to a string that never occurs so no name is lost.
    """
    schema = "LocationID INT, Borough STRING, Zone STRING, service_zone STRING"
    return spark.read.csv(path, header=True, schema=schema, nullValue="\u0000", emptyValue="")


def read_headed_csv(spark: SparkSession, path: str, schema: dict[str, str]) -> DataFrame:
    """The columns of ``schema`` from a CSV file with a header, in any order and among others.

    Text is kept exactly: ``NA`` is a value, outer spaces stay, quotes are doubled within quoted
    text and only an empty field without quotes is null. Values that cannot be cast become null.
    """
    df = spark.read.csv(path, header=True, escape='"', multiLine=True, emptyValue="")
    return df.select(*[F.col(name).try_cast(kind).alias(name) for name, kind in schema.items()])


def read_zone_names(spark: SparkSession, root: str) -> DataFrame:
    """Second zone list (from a shape file); some ids occur several times.

    Read from ``zone_names.parquet``, or else from ``zone_names.csv``.
    """
    if not has_table(spark, root, "zone_names"):
        path = delivered_file(spark, root, "zone_names.csv")
        if path is not None:
            return read_headed_csv(spark, path, ZONE_NAMES_SCHEMA)
    df = spark.read.parquet(table_path(root, "zone_names"))
    return df.select(*[F.col(name).try_cast(kind).alias(name) for name, kind in ZONE_NAMES_SCHEMA.items()])


def read_zone_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Zone shapes with the id as text, exactly as stored (geometry is WKT or GeoJSON text).

    Read from ``zone_shapes.parquet``, or else from ``zone_shapes.csv`` (geometry as WKT) or
    the published GeoJSON file.
    """
    if not has_table(spark, root, "zone_shapes"):
        path = delivered_file(spark, root, "zone_shapes.csv")
        if path is not None:
            return read_headed_csv(spark, path, ZONE_SHAPES_SCHEMA)
        path = delivered_file(spark, root, ZONE_SHAPES_FILE)
        if path is not None:
            return read_zone_geojson(spark, path)
    return spark.read.parquet(table_path(root, "zone_shapes")).select("location_id", "zone", "geometry")


def read_zone_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Zone shapes from a GeoJSON feature collection, geometry kept as JSON text.

    The file is one multi-line JSON document; ``inline`` turns its features into rows.
    """
    schema = (
        "features ARRAY<STRUCT<properties: STRUCT<location_id: STRING, zone: STRING>, geometry: STRING>>"
    )
    doc = spark.read.json(path, schema=schema, multiLine=True)
    return doc.select(F.inline("features")).select(
        F.col("properties.location_id").alias("location_id"),
        F.col("properties.zone").alias("zone"),
        F.col("geometry"),
    )
