"""Find benchmark passages in documents, exact or with a few edits.

A passage of ``m`` bytes with at most ``e`` edits still shares
``m + 1 - Q - Q * e`` of its Q-byte grams with the region that holds it, all near one
diagonal (the q-gram lemma). Shared grams are therefore counted in overlapping
bands of diagonals, and only bands that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.hashing import BASE, LOWER, slices
from farebox.sources.tables import read_table

#: Bytes of a gram, of the window in which grams are first counted, and of benchmark text that is sent to the workers at a time.
Q, WINDOW, BLOCK = 8, 64, 4 << 20
#: Pairs of equal grams that are counted at a time.
PAIRS = 1 << 21
FOUND = "doc_id long, item_id long, start_byte int, end_byte int, edits int"
FOLD = LOWER.copy()
FOLD[9:14] = 32  # line ends and tabs count as spaces


def folded(text: bytes) -> np.ndarray:
    """Bytes with A-Z in lower case and white space as spaces."""
    return FOLD[np.frombuffer(text, dtype=np.uint8)]


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of Q = 8 bytes as one integer."""
    value = data.astype(np.uint64)
    for k in (1, 2, 4):
        value = (value[:-k] << np.uint64(8 * k)) | value[k:]
    return value


def aligned(passage: np.ndarray, text: np.ndarray, low: int, width: int, free: bool = True) -> tuple[int, int]:
    """Fewest edits between ``passage`` and a part of ``text`` that begins at ``low`` to ``low + width``, and where that part ends.

    Only diagonals within the band are filled. Without ``free`` the part begins exactly at ``low``.
    """
    steps = np.arange(width + 1)
    padded = np.zeros(len(passage) + width + 1, dtype=np.int16)  # zero matches no byte of a passage
    begin, end = max(low, 0), min(low + len(padded), len(text))
    if begin < end:
        padded[begin - low : end - low] = text[begin:end]
    cost = np.zeros(width + 1, dtype=np.int64) if free else steps.copy()
    for i, byte in enumerate(passage):
        step = cost + (padded[i : i + width + 1] != byte)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), low + len(passage) + best


class PassageIndex:
    """Grams of a block of benchmark passages."""

    def __init__(self, ids: list[int | None], texts: list[bytes], rate: float):
        kept = [(i, folded(t)) for i, t in zip(ids, texts) if len(t) >= Q]
        self.ids, self.passages = [i for i, _ in kept], [p for _, p in kept]
        sizes = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.edits = np.minimum((sizes * rate).astype(np.int64), (sizes - Q) // Q)
        self.bound = sizes + 1 - Q - Q * self.edits
        self.reach = int((sizes + self.edits).max(initial=0))
        self.least = int((-(-self.bound // -(-(sizes + self.edits - Q + 1) // WINDOW))).min(initial=WINDOW))
        own = np.concatenate([np.zeros(0, dtype=np.uint64), *(grams(p) for p in self.passages)])
        counts = np.maximum(sizes - Q + 1, 0)
        item, at = np.repeat(np.arange(len(sizes)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(own, kind="stable")
        self.grams, self.item, self.at = own[order], item[order], at[order]
        self.marks = np.zeros(1 << 22, dtype=bool)
        self.marks[self.slot(self.grams)] = True

    @staticmethod
    def slot(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(BASE)) >> np.uint64(42)

    def dense(self, values: np.ndarray) -> np.ndarray:
        """Positions of shared grams within a passage's length of a window that holds enough of them for any passage."""
        hit = self.marks[self.slot(values)]
        sums = np.concatenate([np.zeros(WINDOW, dtype=np.int32), np.cumsum(hit, dtype=np.int32)])
        sums = np.concatenate([sums, np.full(WINDOW, sums[-1], dtype=np.int32)])
        full = np.flatnonzero(sums[WINDOW:] - sums[:-WINDOW] >= self.least)  # window ends
        cover = np.zeros(len(values) + 1, dtype=np.int32)
        np.add.at(cover, np.clip(full - WINDOW + 1 - self.reach, 0, len(values)), 1)
        np.add.at(cover, np.minimum(full + 1 + self.reach, len(values)), -1)
        return np.flatnonzero(hit & (np.cumsum(cover)[:-1] > 0))

    def bands(self, values: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shared grams in each band of diagonals, bands numbered within their passage (``item << 40 | band``).

        A gram that a text and a passage repeat meets itself many times, so the
        pairs of places are made and counted ``PAIRS`` at a time.
        """
        left, right = (np.searchsorted(self.grams, values[places], side) for side in ("left", "right"))
        many = right - left
        total = np.cumsum(many)
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for first in range(0, int(total[-1]) if len(total) else 0, PAIRS):
            pair = np.arange(first, min(first + PAIRS, int(total[-1])))
            place = np.searchsorted(total, pair, side="right")
            entry = left[place] + pair - (total - many)[place]
            item = self.item[entry]
            diagonal = places[place] - self.at[entry] + (1 << 20)  # a passage may seem to begin before the first text
            band = diagonal // (self.edits[item] + 1)
            new, n = np.unique(np.concatenate([(item << 40) | band, (item << 40) | (band - 1)]), return_counts=True)
            keys, place = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        return keys, counts

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int | None, int, int, int]]:
        """Text index, item id, first and last byte, and edits of each passage found."""
        if not self.passages:
            return
        gap = b"\0" * Q
        data, begins = folded(gap.join([*texts, b""])), np.cumsum([0, *(len(t) + Q for t in texts)])
        if len(data) < Q:
            return
        values = grams(data)
        places = self.dense(values)
        keys, counts = self.bands(values, places)
        good = counts >= self.bound[keys >> 40]
        ends: dict[tuple[int, int], int] = {}
        for key in keys[good].tolist():
            i, edits = key >> 40, int(self.edits[key >> 40])
            passage, low = self.passages[i], (key & ((1 << 40) - 1)) * (edits + 1) - (1 << 20) - edits
            doc = int(np.clip(np.searchsorted(begins, low + edits + len(passage) // 2, "right") - 1, 0, len(texts) - 1))
            text = data[begins[doc] : begins[doc] + len(texts[doc])]
            low -= int(begins[doc])
            width = 4 * edits + 2
            if low + width < ends.get((doc, i), -1):  # lies within the place found last
                continue
            part = text[max(low, 0) : low + width + len(passage)].tobytes()
            if (at := part.find(passage.tobytes())) >= 0:
                start, cost = max(low, 0) + at, 0
                end = start + len(passage)
            else:
                cost, end = aligned(passage, text, low, width)
                if cost > edits:
                    continue
                _, back = aligned(passage[::-1], text[::-1], len(text) - end, 2 * edits, free=False)
                start = len(text) - back
            if ends.get((doc, i)) != end:
                ends[doc, i] = end
                yield doc, self.ids[i], max(start, 0), min(end, len(text)), cost


def find_passages(docs: DataFrame, benchmark: DataFrame, rate: float = 0.08) -> DataFrame:
    """Where texts of ``docs`` hold passages of ``benchmark`` (``item_id``, ``text``) with at most ``rate`` edits a byte.

    Returns ``doc_id``, ``item_id``, ``start_byte``, ``end_byte`` (in the lower-case text) and ``edits``;
    documents without a passage have no row, and places of one passage that overlap count once. Case and kinds of white space don't
    count. Passages under 8 bytes and null texts match nothing. The benchmark is
    sent to the workers in blocks of about 4 MB, each compared with all
    documents, so its size is not limited by memory.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.octet_length("text") >= Q)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK) or 1
    docs, found = docs.select(F.col("doc_id").cast("long"), "text"), None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        sent = spark.sparkContext.broadcast(sorted(((row.item_id, row.text.lower().encode()) for row in rows), key=str))

        def search(frames: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            index = PassageIndex([i for i, _ in sent.value], [t for _, t in sent.value], rate)
            names = [column.split()[0] for column in FOUND.split(", ")]
            for frame in frames:
                ids = frame["doc_id"].astype("Int64")
                rows = [(ids.iloc[first + d], *rest) for first, texts in slices(frame["text"].str.lower()) for d, *rest in index.search(texts)]
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64", "item_id": "Int64"})

        part = docs.mapInPandas(search, FOUND)
        found = part if found is None else found.unionAll(part)
    return found


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage in the documents, with its place and number of edits."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
