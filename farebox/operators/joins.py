"""Dimension joins whose broadcast side has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension broadcast to every task; beyond it the join shuffles.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unmarked, so Spark falls back to a shuffled join and adaptive execution
    decides from runtime sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_zones(trips: DataFrame, zones: DataFrame, pu_col: str = "PULocationID", do_col: str = "DOLocationID") -> DataFrame:
    """Left-join the zone lookup on pickup and dropoff id.

    Adds ``PU_borough``, ``PU_zone``, ``PU_service_zone`` and their ``DO_`` twins;
    null when no lookup row matches. Every trip row is kept exactly once, since
    the lookup has one row per id.
    """
    z = bounded_broadcast(zones.select("LocationID", "Borough", "Zone", "service_zone"))
    pu = z.select(
        F.col("LocationID").alias("_pu_id"),
        F.col("Borough").alias("PU_borough"),
        F.col("Zone").alias("PU_zone"),
        F.col("service_zone").alias("PU_service_zone"),
    )
    do = z.select(
        F.col("LocationID").alias("_do_id"),
        F.col("Borough").alias("DO_borough"),
        F.col("Zone").alias("DO_zone"),
        F.col("service_zone").alias("DO_service_zone"),
    )
    out = trips.join(pu, trips[pu_col] == pu["_pu_id"], "left").drop("_pu_id")
    return out.join(do, out[do_col] == do["_do_id"], "left").drop("_do_id")


def with_zone_names(df: DataFrame, names: DataFrame, id_col: str, name_col: str = "zone_name") -> DataFrame:
    """Left-join one name per zone id (``names`` has ``LocationId``, ``zone``); missing -> ``Unknown``."""
    n = bounded_broadcast(names.select(F.col("LocationId").alias("_id"), F.col("zone").alias(name_col)))
    out = df.join(n, df[id_col] == n["_id"], "left").drop("_id")
    return out.withColumn(name_col, F.coalesce(F.col(name_col), F.lit("Unknown")))



#: Zone id of the row that stands for all zones without a shape.
NO_SHAPE = -1


def zone_map_table(
    shapes: DataFrame,
    metrics: DataFrame,
    zone_col: str,
    value_cols: list[str],
    by_col: str | None = None,
    by_values: list[str] | None = None,
) -> DataFrame:
    """The table behind a choropleth: every shape row with its zone's metrics, empty zones kept.

    ``shapes`` has an integer ``location_id``, ``zone`` and ``geometry``;
    ``metrics`` has ``zone_col`` and ``value_cols``. Zones without metrics keep
    null values; a zone with several shapes yields several rows. For one map
    per value of ``by_col`` (such as the vendor), pass the possible values:
    the shapes are repeated for each with ``explode`` (a bounded product, not
    a join), and only values that occur in ``metrics`` are kept, through a
    window over each map's few hundred rows. The shape side is the one whose
    size is checked and broadcast, so the metrics are computed only once.
    """
    m = metrics.filter(F.col(zone_col).isNotNull()).select(
        F.col(zone_col).alias("location_id"), *([by_col] if by_col else []), *value_cols
    )
    if by_col is None:
        return m.join(bounded_broadcast(shapes), "location_id", "right")
    rest = shapes.sparkSession.range(1).select(F.lit(NO_SHAPE).cast(shapes.schema["location_id"].dataType).alias("location_id"))
    framed = shapes.unionByName(rest, allowMissingColumns=True)
    frame = bounded_broadcast(framed.select(F.explode(F.array(*[F.lit(v) for v in by_values])).alias(by_col), "*"))
    # Metrics of zones without a shape meet a row of their own, so that they still show that a value occurs.
    known = bounded_broadcast(shapes.select(F.col("location_id").alias("_known")).distinct())
    m = m.join(known, F.col("location_id") == F.col("_known"), "left").withColumn("location_id", F.coalesce("_known", F.lit(NO_SHAPE))).drop("_known")
    j = m.withColumn("_has", F.lit(True)).join(frame, [by_col, "location_id"], "right")
    present = F.max(F.coalesce(F.col("_has"), F.lit(False))).over(Window.partitionBy(by_col))
    return j.withColumn("_present", present).filter(F.col("_present") & (F.col("location_id") != NO_SHAPE)).drop("_has", "_present")
