"""Pivots, shares of a total and the top row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pivot_fixed(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    values: Sequence,
    value_col: str,
    agg: str = "max",
) -> DataFrame:
    """Long-to-wide with a fixed list of pivot values; columns are named ``str(value)``.

    Passing the values keeps the schema fixed and spares Spark its discovery job.
    Cells without input rows are null.
    """
    fn = {"max": F.max, "avg": F.avg, "sum": F.sum, "first": F.first}[agg]
    wide = df.groupBy(*index).pivot(pivot_col, list(values)).agg(fn(value_col))
    return wide.select(*index, *[F.col(f"`{v}`").cast("double").alias(str(v)) for v in values])


def share_of_total(df: DataFrame, value_col: str, by: Sequence[str], out_col: str = "share") -> DataFrame:
    """Add ``value / sum(value)`` within each ``by`` group; null when the sum is 0.

    Meant for inputs that are already aggregated, with a bounded number of
    rows per group (weekday-hour cells of a period, companies of a month, rate
    codes of a service). A window over those few rows needs one shuffle and no
    second pass over the input, whereas joining separately computed totals
    would evaluate the input twice.
    """
    if not by:
        raise ValueError("share_of_total needs at least one grouping column")
    total = F.sum(value_col).over(Window.partitionBy(*by))
    return df.withColumn(out_col, F.try_divide(F.col(value_col).cast("double"), total.cast("double")))


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``by`` group: the row with the largest ``order`` tuple.

    ``order`` is compared left to right (negate a column to prefer small values on
    ties). Implemented as ``max`` over a struct, which aggregates partially on
    each task, so a hot group never gathers all its rows in one place.
    """
    keyed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(p) for p in payload])
    best = df.groupBy(*by).agg(F.max(keyed).alias("_best"))
    return best.select(*by, *[F.col(f"_best.{p}").alias(p) for p in payload])


def report_order(df: DataFrame, *cols) -> DataFrame:
    """Order a report-sized aggregate by ``cols`` in a single task.

    Only for results bounded by their keys (months, rate codes, zones), never
    for trip-level data: one task sorts every row, which spares the sampling
    pass and the shuffle that a global ``orderBy`` plans for data of any size.
    """
    return df.coalesce(1).sortWithinPartitions(*cols)
