"""Unions of many frames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_all(spark: SparkSession, frames: Iterable[DataFrame], schema: StructType) -> DataFrame:
    """Positional union keeping duplicates; the names and types come from ``schema``.

    With no frames the result is an empty table of ``schema``. Each frame is
    cast to the schema's types position by position before the union.
    """
    out = spark.createDataFrame([], schema)
    for f in frames:
        cast = f.select(*[f[c].cast(t.dataType).alias(t.name) for c, t in zip(f.columns, schema.fields)])
        out = out.union(cast)
    return out


def union_by_name(frames: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union aligned on column names, keeping duplicates."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out
