"""Zone side tables loaded as one-row-per-id dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.zones import read_zone_lookup, read_zone_names, read_zone_shapes


def validate_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Raise ``ValueError`` if ``id_col`` is null or repeated; otherwise return ``df``.

    One aggregate over the (small) dimension; it runs eagerly so a broken
    lookup stops the job before any trip is joined to it.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(id_col).alias("n_ids"),
        F.count_distinct(id_col).alias("n_distinct"),
    ).first()
    if row["n_ids"] != row["n"]:
        raise ValueError(f"{row['n'] - row['n_ids']} row(s) without {id_col}")
    if row["n_distinct"] != row["n_ids"]:
        raise ValueError(f"{row['n_ids'] - row['n_distinct']} repeated {id_col} value(s)")
    return df


def zone_lookup_load(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup as a validated dimension: integer id present and unique, names exact."""
    return validate_unique_ids(read_zone_lookup(spark, root), "LocationID")


def dedup_zone_names(names: DataFrame) -> DataFrame:
    """One row per ``LocationId``: names of its row with the smallest ``row_index``, and the copy count."""
    best = names.groupBy("LocationId").agg(
        F.min_by(F.struct("zone", "borough", "Shape_Area"), F.col("row_index")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return best.select(
        "LocationId",
        F.col("_first.zone").alias("zone"),
        F.col("_first.borough").alias("borough"),
        F.col("_first.Shape_Area").alias("Shape_Area"),
        "copies",
    )


def zone_names_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The second zone list reduced to exactly one name row per zone id."""
    return dedup_zone_names(read_zone_names(spark, root).filter(F.col("LocationId").isNotNull()))


def typed_shapes(shapes: DataFrame) -> DataFrame:
    """Shapes whose trimmed ``location_id`` is a decimal integer, with the id as ``int``."""
    text = F.trim(F.col("location_id"))
    return shapes.filter(text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("int").isNotNull()).select(
        text.try_cast("int").alias("location_id"), "zone", "geometry"
    )


def zone_shapes_load(spark: SparkSession, root: str) -> DataFrame:
    """Zone shapes with an integer id and geometry kept as text; several shapes per id are kept."""
    return typed_shapes(read_zone_shapes(spark, root))


def shape_zone_names(shapes: DataFrame) -> DataFrame:
    """One row per shaped zone id: the smallest zone text among its shape rows."""
    return shapes.groupBy("location_id").agg(F.min("zone").alias("zone"))


def zone_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per zone id found in the lookup, the second name list or the shapes, and how they differ.

    Names come from the lookup, else from the id's first row of the name list, else from the
    shapes. ``names_agree`` compares all names of the id without outer spaces and case.
    """
    lookup = read_zone_lookup(spark, root).select(F.col("LocationID").alias("zone_id"), F.lit("lookup").alias("source"), F.lit(0).cast("bigint").alias("place"), F.col("Zone").alias("zone"), F.col("Borough").alias("borough"))
    names = read_zone_names(spark, root).select(F.col("LocationId").alias("zone_id"), F.lit("names").alias("source"), F.col("row_index").alias("place"), "zone", "borough")
    shapes = shape_rows(read_zone_shapes(spark, root))
    rows = lookup.unionByName(names).unionByName(shapes).filter("zone_id IS NOT NULL")
    rank = F.struct(F.when(F.col("source") == "lookup", 0).when(F.col("source") == "names", 1).otherwise(2), "place", "zone")
    best = F.min_by(F.struct("zone", "borough"), rank)
    return rows.groupBy("zone_id").agg(
        best.alias("best"),
        (F.count_if(F.col("source") == "lookup") > 0).alias("in_lookup"),
        F.count_if(F.col("source") == "names").alias("name_rows"),
        F.count_if(F.col("source") == "shapes").alias("shape_rows"),
        (F.count_distinct(F.lower(F.trim("zone"))) <= 1).alias("names_agree"),
    ).select("zone_id", "best.zone", "best.borough", "in_lookup", "name_rows", "shape_rows", "names_agree")


def shape_rows(shapes: DataFrame) -> DataFrame:
    """Zone shapes as rows of the master list: no place of their own and no borough."""
    return typed_shapes(shapes).select(
        F.col("location_id").alias("zone_id"), F.lit("shapes").alias("source"), F.lit(0).cast("bigint").alias("place"), "zone", F.lit(None).cast("string").alias("borough")
    )


ZONE_LOOKUP_LOAD_SQL = """
SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM zone_lookup"""

ZONE_NAMES_DEDUP_SQL = """
SELECT CAST(LocationId AS INTEGER) AS LocationId, arg_min(zone, row_index) AS zone, arg_min(borough, row_index) AS borough,
       arg_min(Shape_Area, row_index) AS Shape_Area, count(*) AS copies
FROM zone_names WHERE LocationId IS NOT NULL GROUP BY LocationId"""

ZONE_SHAPES_LOAD_SQL = """
SELECT CAST(trim(location_id) AS INTEGER) AS location_id, zone, geometry FROM zone_shapes
WHERE regexp_full_match(trim(location_id), '[+-]?[0-9]+') AND TRY_CAST(trim(location_id) AS INTEGER) IS NOT NULL"""

ZONE_MASTER_SQL = f"""
WITH rows AS (
    SELECT CAST(LocationID AS INTEGER) AS zone_id, 0 AS rank, 0 AS place, Zone AS zone, Borough AS borough FROM zone_lookup UNION ALL
    SELECT CAST(LocationId AS INTEGER), 1, row_index, zone, borough FROM zone_names UNION ALL
    SELECT location_id, 2, 0, zone, NULL FROM ({ZONE_SHAPES_LOAD_SQL})
), best AS (
    SELECT zone_id, zone, borough FROM rows WHERE zone_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY rank, place, zone) = 1
)
SELECT zone_id, any_value(b.zone) AS zone, any_value(b.borough) AS borough, bool_or(rank = 0) AS in_lookup,
       count(*) FILTER (rank = 1) AS name_rows, count(*) FILTER (rank = 2) AS shape_rows, count(DISTINCT lower(trim(r.zone))) <= 1 AS names_agree
FROM rows r JOIN best b USING (zone_id) GROUP BY zone_id"""
