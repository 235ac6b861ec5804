"""Score texts with a bigram model whose counts sit in a log-frequency Bloom filter.

A bigram seen ``c`` times has level ``q = floor(log2 c)`` and is entered once for
each level from 0 to ``q``. A reader probes level after level until one is missing,
which tells the count to within a factor of two, and single occurrences from bigrams
never seen. The filter has room for all levels of all bigrams, so it grows with the
corpus; it is broadcast in blocks of bounded size, each read in a pass over the texts.
Word counts are exact and joined to the texts.

Texts are handled in chunks of neighbouring ids, and keys in shards by hash, both
as packed arrays: a chunk's keys are added up before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.hashing import BASE, mix, slices, word_hashes
from farebox.llm.storage import written
from farebox.sources.tables import read_table

END = np.uint64(0xD1B54A32D192ED03)
#: Ids in a chunk as a power of two, filter bytes that are sent to the workers at a time, bits set for each level and bits of room for it, and highest level.
CHUNK_BITS, BLOCK, PROBES, ROOM, LEVELS = 11, 64 << 20, 4, 12, 40
#: Weight of the bigram estimate, by whether the previous word was well predicted by its own predecessor.
TRUST = (0.03, 0.9)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes (each text's words, then its end), the token before each, and each text's first token index."""
    words, first = word_hashes(texts)
    out = np.insert(words, first[1:], END)
    first = first + np.arange(len(first))
    before = np.concatenate([[END], out[:-1]]).astype(np.uint64)
    return out, before, first


def pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(BASE) + word)


def added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    every, found = np.concatenate([np.zeros(0, dtype=np.uint64), *keys]), np.concatenate([np.zeros(0, dtype=np.int64), *counts])
    order = np.argsort(every)
    every = every[order]
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
    return every[starts], np.add.reduceat(found[order], starts) if len(starts) else found


def packed(keys: np.ndarray) -> bytes:
    """Keys without their last two bytes, which mostly tell the shard."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def unpacked(frame: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys and counts of each row of :func:`count_tokens`."""
    keys = [np.pad(np.frombuffer(k, dtype=np.uint8).reshape(-1, 6), ((0, 0), (2, 0))).view("<u8")[:, 0] for k in frame["keys"]]
    return keys, [np.frombuffer(c, dtype="<u4").astype(np.int64) for c in frame["counts"]]


def count_tokens(docs: DataFrame, shards: int, kind: str) -> DataFrame:
    """Packed counts of each chunk's words (``kind`` "word") or bigrams ("pair") in the rows with ``train``; other rows' words are listed at count 0."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for chunk, part in frame.groupby("chunk", dropna=False):
                found: tuple[list, list] = ([], [])
                train = part["train"].to_numpy(dtype=bool)
                for start, texts in slices(part["text"]):
                    word, before, first = tokens(texts)
                    use = np.repeat(train[start : start + len(texts)], np.diff(first))
                    keys = word if kind == "word" else pair(before[use], word[use])
                    for many, one in zip(found, added([keys], [use.astype(np.int64) if kind == "word" else np.ones(len(keys), dtype=np.int64)])):
                        many.append(one)
                key, n = added(*found)
                shard = (key % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                key, n, shard = key[order], n[order], shard[order]
                which, at = np.unique(shard, return_index=True)
                cuts = [*at.tolist(), len(key)]
                yield pd.DataFrame({
                    "shard": which, "chunk": pd.array([None if pd.isna(chunk) else int(chunk)] * len(which), dtype="Int64"),
                    "keys": [packed(key[a:b]) for a, b in zip(cuts, cuts[1:])], "counts": [n[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])],
                })

    return docs.select("chunk", "train", "text").mapInPandas(count, "shard long, chunk long, keys binary, counts binary")


def total_words(frame: pd.DataFrame) -> pd.DataFrame:
    """Give each chunk the corpus-wide counts of its words; the first row also has the shard's sums."""
    keys, counts = unpacked(frame)
    key, total = added(keys, counts)
    told = [total[np.searchsorted(key, own)].astype("<u4").tobytes() for own in keys]
    first = np.arange(len(frame)) == 0
    return pd.DataFrame({"chunk": frame["chunk"].astype("Int64"), "keys": frame["keys"], "counts": told, "n": first * total.sum(), "v": first * (total > 0).sum()})


def bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Positions of the bits that stand for each key at one level, PROBES rows."""
    keys = keys & ~np.uint64(0xFFFF)
    return np.stack([mix(keys + np.uint64((level * 8 + k + 1) * BASE % 2**64)) % np.uint64(size) for k in range(PROBES)]).astype(np.int64)


def build_filter(frame: pd.DataFrame) -> pd.DataFrame:
    """One shard of the filter, with ROOM bits for each level of each bigram."""
    keys, counts = added(*unpacked(frame))
    level = np.log2(counts).astype(np.int64)
    size = 1 + int((level + 1).sum()) * ROOM // 8
    marks = np.zeros(8 * size, dtype=bool)
    for q in range(int(level.max(initial=0)) + 1):
        marks[bits(keys[level >= q], q, 8 * size)] = True
    return pd.DataFrame({"shard": frame["shard"].iloc[:1], "marks": [np.packbits(marks).tobytes()]})


class CountFilter:
    """A block of the filter: the shards whose number leaves the remainder ``block`` when divided by ``blocks``."""

    def __init__(self, shards: int, blocks: int, block: int, parts: dict[int, bytes]):
        self.shards, self.blocks, self.block = shards, blocks, block
        marks = [parts.get(shard, b"\0") for shard in range(block, shards, blocks)]
        self.sizes = np.array([len(m) for m in marks], dtype=np.int64)
        self.begins, self.marks = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(marks), dtype=np.uint8)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """For each bigram of this block, in the order of ``keys``, one more than its highest level; 0 for those not in the filter."""
        shard = (keys % np.uint64(self.shards)).astype(np.int64)
        here = shard % self.blocks == self.block
        keys, shard = keys[here], shard[here] // self.blocks
        out, left = np.zeros(len(keys), dtype=np.uint8), np.arange(len(keys))
        for q in range(LEVELS + 1):
            at = bits(keys[left], q, 8 * self.sizes[shard[left]])
            left = left[(self.marks[self.begins[shard[left]] + (at >> 3)] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0)]
            if not len(left):
                break
            out[left] = q + 1
        return out


def read_levels(docs: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Levels of each text's bigrams in ``filters``, one row for each text and block; ``same`` is the text's hash."""
    size = filters.agg(F.sum(F.octet_length("marks"))).first()[0] or 0
    blocks, found = min(-(-size // BLOCK) or 1, shards), None
    for block in range(blocks):
        rows = filters.filter(F.col("shard") % blocks == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast((shards, blocks, block, {row.shard: bytes(row.marks) for row in rows}))

        def read(frames: Iterator[pd.DataFrame], sent=sent, block=block) -> Iterator[pd.DataFrame]:
            model = CountFilter(*sent.value)
            for frame in frames:
                for start, texts in slices(frame["text"]):
                    word, before, first = tokens(texts)
                    keys = pair(before, word)
                    here = (keys % np.uint64(shards)).astype(np.int64) % blocks == block
                    cuts = np.concatenate([[0], np.cumsum(here)])[first]
                    levels = model.levels(keys).tobytes()
                    part = frame.iloc[start : start + len(texts)]
                    yield pd.DataFrame({"chunk": part["chunk"].astype("Int64"), "same": part["same"], "block": block, "levels": [levels[a:b] for a, b in zip(cuts, cuts[1:])]})

        part = docs.select("chunk", "same", "text").mapInPandas(read, "chunk long, same long, block int, levels binary")
        found = part if found is None else found.unionAll(part)
    return found


def score_chunk(docs: pd.DataFrame, told: pd.DataFrame, shards: int, n: int, v: int) -> pd.DataFrame:
    """Score the texts of one chunk with the counts of its words and the levels of its bigrams."""
    pairs = told[told["levels"].notna()]
    levels = {block: dict(zip(part["same"], part["levels"])) for block, part in pairs.groupby("block")}
    blocks = len(levels)
    keys, counts = unpacked(told[told["levels"].isna()])
    key, at = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *keys]), return_index=True)  # rows of all shards
    count = np.concatenate([np.zeros(0, dtype=np.int64), *counts])[at]
    out = []
    for start, texts in slices(docs["text"]):
        word, before, first = tokens(texts)
        block = (pair(before, word) % np.uint64(shards)).astype(np.int64) % blocks
        level = np.zeros(len(word), dtype=np.uint8)
        for b, part in levels.items():
            level[block == b] = np.frombuffer(b"".join(part[same] for same in docs["same"].iloc[start : start + len(texts)]), dtype=np.uint8)
        own = count[np.searchsorted(key, word & ~np.uint64(0xFFFF))]
        base = (own + 1) / (n + v + 1)
        context = np.concatenate([[0], own[:-1]])
        context[first[:-1]] = own[first[1:] - 1]  # a text begins after an end
        likely = np.minimum(np.where(level > 0, 2.0 ** (level - 1.0), 0) / np.maximum(context, 1), 1)
        sure = np.concatenate([[0], likely[:-1]]) > 0.3
        sure[first[:-1]] = False
        trust = np.where(sure, TRUST[1], TRUST[0])
        sums = [np.add.reduceat(x, first[:-1]) for x in (own > 0, np.log10(base), np.log10((1 - trust) * base + trust * likely))]
        out.append(pd.DataFrame({"n_tokens": np.diff(first), "n_known": sums[0], "train_tokens": n, "base_score": sums[1], "score": sums[2]}))
    return pd.concat(out, ignore_index=True).assign(doc_id=docs["doc_id"].astype("Int64").reset_index(drop=True))


SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``train``) with ``train`` and score all rows.

    Returns the columns of ``SCORES``: tokens of the text (words in lower case,
    then its end), those seen in training, all training tokens, and two
    log10 probabilities of the text: of single words with one added to each count, and of the
    bigram model. Null texts are empty: their end is still scored. Without training rows every token is unseen.
    The texts are read once more for each ``BLOCK`` bytes of the filter, so no worker holds all of it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("train", F.lit(False)).alias("train"))
    docs = docs.withColumn("chunk", F.shiftright("doc_id", CHUNK_BITS)).withColumn("same", F.xxhash64("text"))
    shards = 1 + (docs.count() >> CHUNK_BITS)
    filters = written(count_tokens(docs, shards, "pair").groupBy("shard").applyInPandas(build_filter, "shard long, marks binary"))
    words = written(count_tokens(docs, shards, "word").groupBy("shard").applyInPandas(total_words, "chunk long, keys binary, counts binary, n long, v long"))
    n, v = (x or 0 for x in words.agg(F.sum("n"), F.sum("v")).first())
    words = words.select("chunk", "keys", "counts", F.lit(0).cast("long").alias("same"), F.lit(0).alias("block"))
    told = words.unionByName(read_levels(docs, filters, shards), allowMissingColumns=True)

    def score(texts: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        return score_chunk(texts, told, shards, n, v) if len(texts) else pd.DataFrame(columns=[c.split()[0] for c in SCORES.split(", ")])

    return docs.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInPandas(score, SCORES)


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; one part in seven, by the CRC-32 of the id as text, is kept from training."""
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, root, "documents").select("doc_id", "text", (~out).alias("train")))
    return scores.select("doc_id", out.alias("held_out"), *[c.split()[0] for c in SCORES.split(", ")[1:]])
