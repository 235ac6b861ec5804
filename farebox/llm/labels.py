"""Labelled documents: bounded training samples and held-out rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, name: str, rows_per_label: int) -> pd.DataFrame:
    """``id``, ``label`` and whole ``text`` of at most ``rows_per_label`` documents for each value (0, 1) of column ``name``.

    Those with the smallest id hashes are taken, so each run gives the same rows,
    ordered by id. Rows with a null id or label are left out. This is for training on
    the driver: its memory grows with the length of the sampled texts alone.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(name).cast("int").alias("label")).filter("id IS NOT NULL")
    order = F.xxhash64("id"), F.col("id")
    picked = known.filter("label = 0").orderBy(*order).limit(rows_per_label).unionAll(known.filter("label = 1").orderBy(*order).limit(rows_per_label))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))  # bounded by rows_per_label
    return texts.select("id", "label", "text").toPandas().sort_values(["id", "text"], kind="stable", ignore_index=True)


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document is kept from training: one part in ``parts`` by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))
