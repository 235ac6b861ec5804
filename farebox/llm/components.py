"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import cut


def smallest_neighbours(links: DataFrame) -> DataFrame:
    """For each node ``a``, the smallest of itself and its neighbours as ``low``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node of ``links`` (``a``, ``b``: integers, any order).

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest; the table never grows and becomes a set of stars after a number of
    rounds that is about the logarithm of the longest path. Aggregates and joins alone do
    this, so a node with very many links is no single task's work. Each round is written to
    the shared folder.
    """
    links = cut(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest_neighbours(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        lows = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lows.select("a", F.col("low").alias("b")))
        links = cut(small.filter("a <> b").distinct())
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
