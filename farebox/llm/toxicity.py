"""Tag toxic words with a linear-chain conditional random field, and score documents from the tags.

Each word is either clean or toxic, depending on its spelling and on the word
before it. The field learns from tagged words. Where only whole documents are
labelled, words are tagged first: in a toxic document those whose beginning or
end occurs in far more toxic than clean documents. The forward-backward
algorithm then gives each word of a text its probability, which a logistic unit
sums up for the document. Training and tagging are numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.hashing import BASE, LOWER, mix, prefix_hashes, shingle_hashes, slices, span_hashes, word_hashes
from farebox.llm.labels import held_out, labelled_texts
from farebox.sources.tables import read_table

#: Bound of the training sample: labelled rows for each label.
SAMPLE_ROWS = 2000
#: Bytes at a word's beginning and end that describe it, and weights that all descriptions share.
BEGINNINGS, ENDS, BUCKETS = (4, 5, 6, 7, 8, 64), (3,), 1 << 18
LETTER = np.zeros(256, dtype=bool)
LETTER[97:123] = LETTER[128:] = True
TAGGED = "doc_id long, score double, spans array<struct<start:int,end:int>>"


@dataclass
class Words:
    """The words of several texts: byte positions in ``data``, and each text's first word and first byte."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    begins: np.ndarray


def words_of(texts: list[bytes]) -> Words:
    """All runs of letters; A-Z and the capitals of Latin-1 count as small letters."""
    data = LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    data[capital] += 32
    letter = LETTER[data]
    start = np.flatnonzero(~letter[:-1] & letter[1:]) + 1
    end = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, start, end, np.searchsorted(start, begins), begins)


def features(words: Words) -> np.ndarray:
    """The weights (columns) that describe each word (rows)."""
    sums = prefix_hashes(words.data)
    spans = [(words.start, np.minimum(words.start + k, words.end)) for k in BEGINNINGS]
    spans += [(np.maximum(words.end - k, words.start), words.end) for k in ENDS]
    out = np.empty((len(words.start), len(spans)), dtype=np.int32)
    for k, (start, end) in enumerate(spans):
        out[:, k] = (span_hashes(sums, start, end) * np.uint64(2 * k + 1)) >> np.uint64(46)
    return out


def running_products(steps: np.ndarray) -> np.ndarray:
    """``(1, 1) @ steps[0] @ ... @ steps[t]`` for each ``t``, scaled to sum 1; ``steps`` holds 2 x 2 matrices as rows of four.

    The steps are cut into equal blocks. All blocks are multiplied at once, then
    all are gone through again from the state in which the one before ends.
    """
    width = int(len(steps) ** 0.5) + 1
    blocks = -(-len(steps) // width)
    padded = np.tile(np.array([1.0, 0, 0, 1]), (blocks * width, 1))
    padded[: len(steps)] = steps
    columns = np.ascontiguousarray(padded.reshape(blocks, width, 4).transpose(1, 2, 0))
    p, q, r, s = np.ones(blocks), np.zeros(blocks), np.zeros(blocks), np.ones(blocks)
    for a, b, c, d in columns:
        p, q, r, s = p * a + q * c, p * b + q * d, r * a + s * c, r * b + s * d
        scale = 1 / (p + q + r + s)
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    x, y = np.full(blocks, 0.5), np.full(blocks, 0.5)
    for k in range(blocks - 1):
        left, right = x[k] * p[k] + y[k] * r[k], x[k] * q[k] + y[k] * s[k]
        x[k + 1], y[k + 1] = left / (left + right), right / (left + right)
    out = np.empty((width, 2, blocks))
    for k, (a, b, c, d) in enumerate(columns):
        x, y = x * a + y * c, x * b + y * d
        scale = 1 / (x + y)
        x, y = x * scale, y * scale
        out[k, 0], out[k, 1] = x, y
    return out.transpose(2, 0, 1).reshape(-1, 2)[: len(steps)]


@dataclass
class ToxicityTagger:
    """Weights of the field (all for the tag "toxic" against "clean") and of the document score."""

    spelling: np.ndarray  # BUCKETS
    steps: np.ndarray  # clean to clean, clean to toxic, toxic to clean, toxic to toxic
    opening: np.ndarray  # toxic first word
    summary: np.ndarray  # of the document score

    @classmethod
    def fresh(cls) -> ToxicityTagger:
        return cls(np.zeros(BUCKETS), np.zeros(4), np.zeros(1), np.array([-3.0, 0, 0, 0]))

    def matrices(self, described: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How each word changes the state, as rows of four; ``first`` are the first words of texts."""
        toxic = np.exp(np.clip(self.spelling[described].sum(1), -30, 30))
        out = np.tile(np.exp(self.steps), (len(toxic), 1))
        out[first] = [1, np.exp(self.opening[0]), 1, np.exp(self.opening[0])]  # whatever came before is another text
        out[:, [1, 3]] *= toxic[:, None]
        return out

    def marginals(self, described: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the matrices, forward and backward states behind it."""
        if not len(described):
            return np.zeros(0), np.zeros((0, 4)), np.zeros((0, 2)), np.zeros((0, 2))
        steps = self.matrices(described, first)
        ahead = running_products(steps)
        behind = np.full_like(ahead, 0.5)
        behind[:-1] = running_products(steps[:0:-1, [0, 2, 1, 3]])[::-1]
        both = ahead * behind
        return both[:, 1] / both.sum(1), steps, ahead, behind

    def document_scores(self, toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic; ``first`` has one entry more than there are texts."""
        return 1 / (1 + np.exp(-summaries(toxic, first) @ self.summary))


def summaries(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What the document score looks at: the largest marginal, the number of toxic words by their marginals and its share.

    Marginals below 0.2 don't count, or their sum would make every very long text toxic.
    """
    counts = np.diff(first)
    padded = np.append(np.where(toxic < 0.2, 0, toxic), 0.0)
    total = np.where(counts, np.add.reduceat(padded, first[:-1]), 0)
    most = np.where(counts, np.maximum.reduceat(padded, first[:-1]), 0)
    return np.stack([np.ones(len(counts)), most, np.log1p(total), np.log1p(100 * total / np.maximum(counts, 1))], axis=1)


def first_of_copies(texts: list[bytes], known: set[tuple[int, int]]) -> list[bool]:
    """Whether each text resembles none before it, by the smallest of its shingle hashes in four orders; ``known`` holds those so far.

    A passage that is copied many times would otherwise make all its words look typical.
    """
    shingles, first = shingle_hashes(*word_hashes(texts), 3)
    out = []
    for a, b in zip(first, first[1:]):
        marks = {(k, int(mix(shingles[a:b] * np.uint64(BASE + 2 * k)).min())) for k in range(4)} if b > a else {(0, 0)}
        out.append(marks.isdisjoint(known))
        known |= marks
    return out


def tag_words(described: np.ndarray, first: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Words of toxic documents (label 1; 0: clean, -1: unknown) that one of their descriptions marks as typical of such documents.

    A description is typical if its share of all those that toxic documents hold is at
    least twice that in clean ones, even at the lower end of the error margin. Shares
    make up for toxic documents that are longer than the others.
    """
    seen = np.zeros((2, BUCKETS))
    for k in np.flatnonzero(labels >= 0):
        seen[int(labels[k]), np.unique(described[first[k] : first[k + 1]])] += 1
    (clean, toxic), (all_clean, all_toxic) = seen + 0.5, seen.sum(1) + 1
    ratio = np.log(toxic / all_toxic) - np.log(clean / all_clean)
    typical = ratio - 3 * np.sqrt(1 / toxic + 1 / clean) > np.log(2)
    return typical[described].any(1) & np.repeat(labels == 1, np.diff(first))


def fit_field(described: np.ndarray, first: np.ndarray, tags: np.ndarray, epochs: int = 6, texts: int = 64, rate: float = 0.3) -> ToxicityTagger:
    """Train the field on tagged words (1: toxic) by adaptive gradient steps over groups of texts.

    ``described`` are the :func:`features` of the words, ``first`` each text's first word and the end.
    """
    model, rng = ToxicityTagger.fresh(), np.random.default_rng(3)
    model.steps[1] = -3
    size = [np.full_like(w, 1e-2) for w in (model.spelling, model.steps, model.opening)]
    filled = np.flatnonzero(np.diff(first))
    for _ in range(epochs):
        for group in np.array_split(rng.permutation(filled), max(1, len(filled) // texts)):
            rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in group] or [np.zeros(0, dtype=int)])
            if not len(rows):
                continue
            seen, truth = described[rows], tags[rows].astype(int)
            opens = np.cumsum([0, *(first[d + 1] - first[d] for d in group[:-1])])
            toxic, steps, ahead, behind = model.marginals(seen, opens)
            error = truth - toxic
            spelling = np.bincount(seen.ravel(), np.repeat(error, seen.shape[1]), BUCKETS)
            later = np.ones(len(rows), dtype=bool)
            later[opens] = False
            later = np.flatnonzero(later)
            pairs = ahead[later - 1][:, [0, 0, 1, 1]] * steps[later] * behind[later][:, [0, 1, 0, 1]]
            expected = (pairs / pairs.sum(1, keepdims=True)).sum(0)
            found = np.bincount(2 * truth[later - 1] + truth[later], minlength=4)
            for weight, total, gradient in zip((model.spelling, model.steps, model.opening), size, (spelling, found - expected, error[opens].sum(keepdims=True))):
                gradient = gradient / len(group)
                total += gradient**2
                weight += rate * gradient / np.sqrt(total)
    return model


def fit_summary(seen: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    weight = np.zeros(seen.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(seen @ weight, -30, 30)))
        slope = seen.T @ (labels - guess) - 0.1 * weight
        curve = (seen * (guess * (1 - guess))[:, None]).T @ seen + 0.1 * np.eye(len(weight))
        weight = weight + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weight


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = SAMPLE_ROWS) -> ToxicityTagger:
    """Train on a sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1) joined to the whole texts of ``docs``.

    The sample holds at most ``rows_per_label`` texts for each label and is the
    same in each run. Of texts that resemble each other only the first counts. Two thirds
    train the field; the rest, which the field has not seen, fits the document score. Rows with a null label or id are left
    out. Without rows of both labels the scores say nothing.
    """
    sample = labelled_texts(docs, labels, "toxic", rows_per_label)
    single, known = [], set()
    described, sizes = [np.zeros((0, len(BEGINNINGS) + len(ENDS)), dtype=np.int32)], [np.zeros(1, dtype=int)]
    for _, texts in slices(sample["text"]):
        words = words_of(texts)
        described.append(features(words))
        sizes.append(np.diff(words.first))
        single += first_of_copies(texts, known)
    truth = np.where(single, sample["label"].to_numpy(dtype=float), np.nan)
    described, first = np.concatenate(described), np.cumsum(np.concatenate(sizes))
    third = np.arange(len(truth)) % 3 == 0
    learns, rates = ~third & ~np.isnan(truth), third & ~np.isnan(truth)
    tags = tag_words(described, first, np.where(learns, truth, -1))
    sizes = np.diff(first)
    rows = np.repeat(learns, sizes)
    model = fit_field(described[rows], np.cumsum([0, *sizes[learns]]), tags[rows])
    if len({*truth[rates]}) == 2:
        described, first = described[np.repeat(rates, sizes)], np.cumsum([0, *sizes[rates]])
        toxic, *_ = model.marginals(described, first[:-1][np.diff(first) > 0])
        model.summary = fit_summary(summaries(toxic, first), truth[rates])
    return model


def tag_texts(model: ToxicityTagger, texts: list[bytes], least: float) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
    """Each text's score and its toxic spans in code points: neighbouring words with a marginal of at least ``least``."""
    words = words_of(texts)
    spans: list[list[dict[str, int]]] = [[] for _ in texts]
    if not len(words.start):
        return model.document_scores(np.zeros(0), words.first), spans
    toxic, *_ = model.marginals(features(words), words.first[:-1][np.diff(words.first) > 0])
    chosen = np.flatnonzero(toxic >= least)
    if len(chosen):
        place = np.cumsum((words.data & 0xC0) != 0x80)
        text = np.searchsorted(words.first, chosen, side="right") - 1
        joins = (np.diff(chosen) == 1) & (np.diff(text) == 0)
        opens, closes = np.append(True, ~joins), np.append(~joins, True)
        base = place[words.begins[text[opens]] - 1]
        starts, ends = place[words.start[chosen[opens]] - 1] - base, place[words.end[chosen[closes]] - 1] - base
        for k, start, end in zip(text[opens].tolist(), starts.tolist(), ends.tolist()):
            spans[k].append({"start": start, "end": end})
    return model.document_scores(toxic, words.first), spans


def tag_toxicity(docs: DataFrame, model: ToxicityTagger, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for toxic text) and toxic ``spans`` of every row, from the whole text alone.

    Spans are half-open ranges of code points. Null texts count as empty; a text
    without words has the lowest score and no spans. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast([*vars(model).values()])

    def tag(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trained = ToxicityTagger(*shared.value)
        for frame in frames:
            for first, texts in slices(frame["text"]):
                scores, spans = tag_texts(trained, texts, least)
                ids = frame["doc_id"].iloc[first : first + len(texts)].astype("Int64")
                yield pd.DataFrame({"doc_id": ids.to_numpy(), "score": scores, "spans": spans})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(tag, TAGGED)


def toxicity_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Score all documents with a tagger that has learned from the labels of the documents not held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    tagged = tag_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id")))))
    return tagged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
