"""Corpus jobs on inputs that once broke them: empty tables, repeated characters, shared ids, and whole runs of the pipeline."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from farebox.llm import decontamination, quality, storage, warc
from farebox.llm.labels import labelled_texts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = [a + b for a in ("lo", "ra", "té", "mi", "su", "ku", "ba", "ne") for b in ("na", "pel", "dor", "ß", "x", "ven", "tis", "gol")]


def test_archive_of_no_pages(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    assert warc.page_archive_report(spark, root).count() == 0


def test_passages_of_repeated_characters(monkeypatch):
    largest = []
    unique = np.unique
    monkeypatch.setattr(np, "unique", lambda values, **how: largest.append(len(values)) or unique(values, **how))
    index = decontamination.PassageIndex([1, 2], [b"-" * 200, b"a" * 300], 0.08)
    found = list(index.search([b"x" * 50 + b"-" * 60_000, b"a" * 299 + b"b", b"-" * 180]))
    assert max(largest) <= 2 * decontamination.PAIRS + 100_000
    lines = [(start, end) for doc, item, start, end, _ in found if (doc, item) == (0, 1)]
    assert len(lines) >= 60_000 // 200 - 1 and lines[0][0] <= 50 + 16 and lines[-1][1] >= 60_050 - 200
    assert {(doc, item) for doc, item, *_ in found} == {(0, 1), (1, 2)}


def test_counting_grams_in_blocks_changes_nothing(monkeypatch):
    rng = random.Random(6)
    passages = [" ".join(rng.choices(WORDS, k=30)).encode() for _ in range(5)]
    texts = [b" ".join(rng.choices(passages, k=3)) for _ in range(10)]
    index = decontamination.PassageIndex([*range(5)], passages, 0.08)
    whole = list(index.search(texts))
    monkeypatch.setattr(decontamination, "PAIRS", 100)
    assert whole and list(index.search(texts)) == whole


def test_shared_ids_are_taken_twice_at_most(spark):
    rng = random.Random(9)
    rows = [(k // 2, " ".join(rng.choices(WORDS, k=rng.randint(5, 90))), "en", "big" if k % 3 else "small", 9) for k in range(400)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCUMENTS), "").groupBy("doc_id", "text").count().collect()
    assert {r["count"] for r in mixed} <= {1, 2} and len(mixed) <= len(rows)


@pytest.fixture(scope="module")
def corpus(spark):
    """A made-up corpus: good prose, junk, copies, a benchmark passage, and rows with nulls."""
    rng = random.Random(12)
    good = [" ".join(rng.choices(WORDS, k=120)) for _ in range(60)]
    junk = ["".join(rng.choices("#$%&/()=?1234", k=500)) for _ in range(60)]
    passage = " ".join(rng.choices(WORDS, k=40))
    texts = good + junk + [good[0], good[0] + " end"] + [f"{good[1][:200]} {passage} {good[2][:200]}"]
    rows = [(i, t, "en", ["web", "books", None][i % 3], len(t)) for i, t in enumerate(texts)]
    rows += [(None, " ".join(rng.choices(WORDS, k=100)), None, "web", None), (500, None, "en", "web", 0), (501, "", "en", "web", 0)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_pipeline_from_end_to_end(spark, corpus):
    docs, left = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = storage.written(stage(spark, docs, corpus))
        assert docs.columns == [field.split()[0] for field in DOCUMENTS.split(", ")]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, single, clean, mixed = left
    assert {*range(60)} <= good and len(good & {*range(60, 120)}) <= 3
    assert good - single == {120, 121, 501} and single - clean == {122} and mixed <= clean
    encoded = corpus_pipeline.run(spark, corpus).orderBy("start").collect()
    ends = np.cumsum([0, *(r.n_tokens for r in encoded)])
    assert [r.start for r in encoded] == ends[:-1].tolist() and {r.doc_id for r in encoded} == mixed


def test_pipeline_without_documents(spark, corpus):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0


def test_training_sees_whole_texts(spark):
    text = "good " * 2000
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert labelled_texts(docs, labels, "quality", 5)["text"].tolist() == [text, None]
    assert len(quality.chunks_of([text.encode()])[0]) > 20
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert scores[1] > 0.5 > scores[2]
