"""Score text quality with a small convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over each chunk's bytes and are max-pooled, so a chunk is described by how
well each pattern occurs in it. A hidden layer follows, its outputs are averaged
over the chunks, and a logistic unit turns them into one probability. The mean
lets a long text be judged like a short one. Training and scoring are numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.hashing import slices
from farebox.llm.labels import held_out, labelled_texts
from farebox.sources.tables import read_table

CHUNK, OVERLAP, WIDTH, STRIDE, DEPTH = 512, 64, 12, 4, 4
FILTERS, HIDDEN = 48, 16
POSITIONS = (CHUNK - WIDTH) // STRIDE + 1
#: Bound of the training sample (labelled rows for each label), and chunks that go through the filters at a time.
SAMPLE_ROWS, AT_ONCE = 2500, 256


def chunks_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks as rows of bytes (the last of a text is padded with zeros), and each text's first chunk index."""
    step = CHUNK - OVERLAP
    counts = [max(1, -(-(len(t) - OVERLAP) // step)) for t in texts]
    first = np.concatenate([[0], np.cumsum(counts)])
    starts = np.cumsum([0, *((n - 1) * step + CHUNK for n in counts)])
    data = np.frombuffer(b"".join(t.ljust(b - a, b"\0") for t, a, b in zip(texts, starts, starts[1:])), dtype=np.uint8)
    at = np.repeat(starts[:-1] - first[:-1] * step, counts) + np.arange(first[-1]) * step
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[at], first


@dataclass
class ByteConvNet:
    """Weights of the network."""

    embed: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    filter_bias: np.ndarray
    hidden: np.ndarray  # FILTERS x HIDDEN
    hidden_bias: np.ndarray
    out: np.ndarray  # HIDDEN
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> ByteConvNet:
        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)

        embed = rng.normal(0, 1, (256, DEPTH)).astype(np.float32)
        embed[0] = 0
        zeros = [np.zeros(n, dtype=np.float32) for n in (FILTERS, HIDDEN, 1)]
        return cls(embed, normal(WIDTH * DEPTH, FILTERS), zeros[0], normal(FILTERS, HIDDEN), zeros[1], normal(HIDDEN), zeros[2])

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """What each filter sees: chunks x POSITIONS x WIDTH * DEPTH."""
        seen = np.ascontiguousarray(self.embed[chunks]).reshape(len(chunks), CHUNK * DEPTH)
        return np.lib.stride_tricks.sliding_window_view(seen, WIDTH * DEPTH, axis=1)[:, :: STRIDE * DEPTH]

    def pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each chunk, and its position."""
        response = self.windows(chunks).reshape(-1, WIDTH * DEPTH) @ self.filters
        response = response.reshape(len(chunks), POSITIONS, FILTERS)
        at = response.argmax(axis=1)
        return np.take_along_axis(response, at[:, None], axis=1)[:, 0] + self.filter_bias, at

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text; an empty text is one chunk of padding."""
        chunks, first = chunks_of(texts)
        pooled = np.concatenate([np.tanh(self.pool(chunks[i : i + AT_ONCE])[0]) for i in range(0, len(chunks), AT_ONCE)])
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        means = np.add.reduceat(hidden, first[:-1]) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-np.clip(means @ self.out + self.out_bias, -30, 30).astype(np.float64)))


def gradients(net: ByteConvNet, chunks: np.ndarray, doc: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the log loss for one batch; ``doc`` maps chunks to ``labels``."""
    pooled, at = map(np.concatenate, zip(*(net.pool(chunks[i : i + AT_ONCE]) for i in range(0, len(chunks), AT_ONCE))))
    squashed = np.tanh(pooled)
    before = squashed @ net.hidden + net.hidden_bias
    share = (1 / np.bincount(doc, minlength=len(labels)))[doc].astype(np.float32)
    means = np.zeros((len(labels), HIDDEN), dtype=np.float32)
    np.add.at(means, doc, np.maximum(before, 0) * share[:, None])
    error = (1 / (1 + np.exp(-np.clip(means @ net.out + net.out_bias, -30, 30))) - labels).astype(np.float32) / len(labels)
    to_hidden = error[doc, None] * net.out * share[:, None] * (before > 0)
    to_pooled = (to_hidden @ net.hidden.T) * (1 - squashed**2)
    taps = np.arange(FILTERS * WIDTH).reshape(FILTERS, WIDTH)
    errors = np.zeros(256 * taps.size)  # summed by byte, filter and place in the filter; both gradients follow from it
    for i in range(0, len(chunks), AT_ONCE):
        part, error_in = chunks[i : i + AT_ONCE], to_pooled[i : i + AT_ONCE]
        reach = part[np.arange(len(part))[:, None, None], (at[i : i + AT_ONCE] * STRIDE)[:, :, None] + np.arange(WIDTH)]  # bytes under each winner
        errors += np.bincount((reach * np.int64(taps.size) + taps).ravel(), np.repeat(error_in.ravel(), WIDTH), len(errors))
    errors = errors.reshape(256, taps.size).astype(np.float32)
    to_filters = (net.embed.T @ errors).reshape(DEPTH, FILTERS, WIDTH).transpose(2, 0, 1).reshape(net.filters.shape)
    to_embed = errors @ net.filters.reshape(WIDTH, DEPTH, FILTERS).transpose(2, 0, 1).reshape(taps.size, DEPTH)
    to_embed[0] = 0
    return [to_embed, to_filters, to_pooled.sum(0), squashed.T @ to_hidden, to_hidden.sum(0), means.T @ error, error.sum(keepdims=True)]


def train(texts: list[bytes], labels: np.ndarray, steps: int = 700, batch: int = 64, rate: float = 4e-3) -> ByteConvNet:
    """Fit a network with Adam on whole ``texts`` and their ``labels``.

    Half of each batch is of either label, so a rare label counts as much as a frequent one.
    """
    rng = np.random.default_rng(7)
    net = ByteConvNet.fresh(rng)
    weights = [*vars(net).values()]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    sides = [side for side in (np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)) if len(side)]
    for step in range(1, steps * bool(sides) + 1):
        picked = np.concatenate([rng.choice(side, batch // len(sides)) for side in sides])
        chunks, begins = chunks_of([texts[d] for d in picked])
        inner = np.repeat(np.arange(len(picked)), np.diff(begins))
        size = rate * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, gradients(net, chunks, inner, labels[picked]), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= size * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = SAMPLE_ROWS) -> ByteConvNet:
    """Train on a sample of ``labels`` (``doc_id``, ``quality`` 0 or 1) joined to the whole texts of ``docs``.

    The sample holds at most ``rows_per_label`` texts for each label and is the same
    in each run. Rows with a null label or id are left out. Without any row the
    network is untrained and its scores say nothing.
    """
    sample = labelled_texts(docs, labels, "quality", rows_per_label)
    texts = [text for _, part in slices(sample["text"]) for text in part]
    return train(texts, sample["label"].to_numpy(dtype=np.float32))


def score_quality(docs: DataFrame, net: ByteConvNet) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better text) of every row, from the whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast([*vars(net).values()])

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trained = ByteConvNet(*shared.value)
        for frame in frames:
            scores = [trained.score(texts) for _, texts in slices(frame["text"])]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "score": np.concatenate([np.zeros(0), *scores])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, score double")


def quality_report(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents with a network that has learned from the labels of the documents not held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scores = score_quality(docs, fit_quality(docs, labels.filter(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
