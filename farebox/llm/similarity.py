"""Join documents whose word n-grams have a high Jaccard similarity.

MinHash values are banded, and documents that share a band are brought together
by a shuffle on band hashes. Documents that are joined through shared bands form a group of
candidates. Within it, full n-gram sets are compared as matrix products. Large
groups are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.hashing import mix, shingle_hashes, slices, word_hashes
from farebox.llm.storage import cut
from farebox.sources.tables import read_table

#: Texts of one block, and n-grams that are compared at a time.
BLOCK, COLUMNS = 2048, 2048


def banding(similarity: float, recall: float, most: int = 64) -> tuple[int, int]:
    """Bands and rows so that a pair of this similarity shares a band with a chance of at least ``recall``.

    Of the choices with at most ``most`` hashes, that with the longest bands, which bring the fewest other pairs together.
    """
    for rows in range(most, 0, -1):
        chance = similarity**rows
        bands = 1 if chance >= recall else int(np.ceil(np.log1p(-recall) / np.log1p(-chance)))
        if bands * rows <= most:
            return bands, rows
    return most, 1


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, a 128-bit digest of the n-gram set (``set_a``, ``set_b``), and ``bands`` (null without n-grams)."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for _, texts in slices(frame["text"]):
                grams, first = shingle_hashes(*word_hashes(texts), n)
                doc = np.repeat(np.arange(len(texts)), np.diff(first))
                order = np.lexsort((grams, doc))
                grams, doc = grams[order], doc[order]
                fresh = np.concatenate([[True], (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])])[: len(grams)]
                grams, doc = grams[fresh], doc[fresh]
                full, starts = np.unique(doc, return_index=True)
                sets, band = np.zeros((len(texts), 2), dtype=np.uint64), np.zeros((len(texts), bands), dtype=np.uint64)
                if len(full):
                    sets[full, 0], sets[full, 1] = np.add.reduceat(grams, starts), np.add.reduceat(mix(grams), starts)
                    for b in range(bands):
                        value = np.full(len(full), b, dtype=np.uint64)
                        for seed in seeds[b * rows : (b + 1) * rows]:
                            value = mix(value + np.minimum.reduceat((grams ^ seed) * np.uint64(0x9E3779B97F4A7C15), starts))
                        band[full, b] = value
                some = np.isin(np.arange(len(texts)), full)
                rows_of = [v if s else None for v, s in zip(band.view(np.int64).tolist(), some)]
                out.append(pd.DataFrame({"set_a": sets[:, 0].view(np.int64), "set_b": sets[:, 1].view(np.int64), "bands": rows_of}))
            if out:
                yield pd.concat(out, ignore_index=True).assign(doc_id=frame["doc_id"].astype("Int64").reset_index(drop=True))

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInPandas(sign, "doc_id long, set_a long, set_b long, bands array<long>")


def incidence(grams: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """Which of the sorted ``columns`` each set holds, as a matrix of 0 and 1."""
    out = np.zeros((len(grams), len(columns)), dtype=np.float32)
    for row, own in zip(out, grams):
        at = np.searchsorted(columns, own)
        at = at[at < len(columns)]
        row[at[columns[at] == own[: len(at)]]] = 1
    return out


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each pair of sets shares. Sets are sorted and without repeats."""
    columns = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    if left is right:
        columns, counts = np.unique(np.concatenate(left), return_counts=True)
        columns = columns[counts > 1]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for i in range(0, len(columns), COLUMNS):
        part = columns[i : i + COLUMNS]
        a = incidence(left, part)
        out += a @ (a if left is right else incidence(right, part)).T
    return out


def roots(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column can reach over ``links``; ``a`` and ``b`` are their ids."""
    while True:
        low_a = np.minimum(a, np.where(links, b[None], np.iinfo(np.int64).max).min(axis=1))
        low_b = np.minimum(b, np.where(links, low_a[:, None], np.iinfo(np.int64).max).min(axis=0))
        if (low_a == a).all() and (low_b == b).all():
            return a, b
        a, b = low_a, low_b


def compare(frame: pd.DataFrame, n: int, similarity: float) -> pd.DataFrame:
    """For each text of some cells, its similar texts (``n_texts``), the documents that hold them (``n_docs``) and a text that it is connected to (``root``)."""
    sets: list[np.ndarray] = []
    for _, texts in slices(frame["text"]):
        grams, first = shingle_hashes(*word_hashes(texts), n)
        sets += [np.unique(grams[a:b]) for a, b in zip(first, first[1:])]
    ids, copies, block = (frame[c].to_numpy() for c in ("id", "copies", "block"))
    sizes = np.array([len(s) for s in sets])
    out = []
    for (_, row, col), where in frame.groupby(["candidates", "row", "col"]).indices.items():
        left, right = (where, where) if row == col else (where[block[where] == row], where[block[where] == col])
        if not len(left) or not len(right):
            continue
        own = [sets[k] for k in left]
        shared = overlaps(own, own if row == col else [sets[k] for k in right])
        links = shared >= similarity * (sizes[left][:, None] + sizes[right][None] - shared) - 1e-3
        if row == col:
            np.fill_diagonal(links, False)
        low = roots(links, ids[left], ids[right])
        for own, other, to, root in ((left, right, links, low[0]), (right, left, links.T, low[1]))[: 1 if row == col else 2]:
            out.append(pd.DataFrame({"id": ids[own], "n_texts": to.sum(axis=1), "n_docs": to @ copies[other], "root": root})[to.any(axis=1)])
    return pd.concat(out) if out else pd.DataFrame({"id": [], "n_texts": [], "n_docs": [], "root": []}, dtype="int64")


def candidate_cells(texts: DataFrame) -> DataFrame:
    """Texts (``id``, ``copies``, ``bands``) that may have a similar partner, dealt into cells of bounded size.

    ``candidates`` names a group of texts that are connected through shared bands.
    A group of several blocks has a cell for each pair of blocks; small groups share a ``task``.
    """
    banded = texts.select("id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("band", "low")
    groups = cut(components(banded.join(met, "band").filter("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b"))))
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    tasks = 1 + groups.count() // BLOCK
    cells = groups.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    row, col = F.least("block", "other"), F.greatest("block", "other")
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.xxhash64("root", row, col))
    cells = cells.select(F.col("node").alias("id"), F.col("root").alias("candidates"), "block", row.alias("row"), col.alias("col"), task.alias("task"))
    return cells.join(texts.select("id", "copies"), "id")


def similar_documents(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns for each row of ``docs`` (``doc_id``, ``text``) with an id: ``doc_id``; ``class_id``, the
    smallest id among all documents that it is connected to by similar pairs;
    ``n_links``, the other documents that are similar to it, copies included; and
    ``n_texts``, the different texts among them. A pair at the threshold is found
    with a chance of at least ``recall``, more similar ones almost surely; no pair below the
    threshold is counted. Words are compared in lower case (A-Z). A text of fewer than
    ``n`` words is one shingle; texts without words are copies of one another.
    Ids should be unique; repeated rows count as copies.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    bands, rows = banding(similarity, recall, 320)
    signed = cut(signatures(docs, n, bands, rows))
    texts = signed.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    cells = candidate_cells(texts).join(docs.withColumnRenamed("doc_id", "id"), "id").dropDuplicates(["task", "candidates", "row", "col", "id"])
    kinds = "id long, n_texts long, n_docs long, root long"
    found = cut(cells.groupBy("task").applyInPandas(lambda frame: compare(frame, n, similarity), kinds))
    links = found.groupBy("id").agg(F.sum("n_texts").alias("n_texts"), F.sum("n_docs").alias("n_docs"))
    classes = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("id"), "root")
    texts = texts.drop("bands").join(links, "id", "left").join(classes, "id", "left").select(
        "set_a", "set_b", F.coalesce("root", "id").alias("class_id"),
        (F.coalesce("n_docs", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("n_texts", F.lit(0)).alias("n_texts"),
    )
    return signed.select("doc_id", "set_a", "set_b").join(texts, ["set_a", "set_b"]).select("doc_id", "class_id", "n_links", "n_texts")


def similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return similar_documents(read_table(spark, root, "documents"))
