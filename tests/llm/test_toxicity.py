"""Toxic spans: the field against summed-up paths, and accuracy on held-out labels."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from farebox.llm import toxicity
from farebox.llm.labels import held_out, labelled_texts

PLAIN = ["tiny", "river", "stone", "lamp", "été", "ground", "Paper", "window", "quiet", "sun"]


def made_up_texts(n: int) -> list[tuple]:
    """Made-up texts; every fourth one is toxic and holds words that begin with an invented insult."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        words = rng.choices([f"{a}{b}" for a in PLAIN for b in ("", "er", "ing", "s")], k=rng.randint(15, 60))
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "Zorgle" + "".join(rng.choices("aeinrst", k=rng.randint(0, 3))))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_marginals_match_the_sum_over_all_paths():
    rng = np.random.default_rng(2)
    model = toxicity.ToxicityTagger.fresh()
    model.spelling[:40] = rng.normal(size=40)
    model.steps[:], model.opening[:] = rng.normal(size=4), -0.7
    described, first = rng.integers(0, 40, (9, 3)), [0, 4]
    for start, end in ((0, 4), (4, 9)):
        paths = {}
        for path in itertools.product((0, 1), repeat=end - start):
            weight = path[0] * model.opening[0] + sum(model.steps[2 * a + b] for a, b in itertools.pairwise(path))
            paths[path] = np.exp(weight + sum(model.spelling[row].sum() for row, tag in zip(described[start:end], path) if tag))
        expected = [sum(w for p, w in paths.items() if p[k]) / sum(paths.values()) for k in range(end - start)]
        assert model.marginals(described, first)[0][start:end] == pytest.approx(expected)


def test_spans_and_scores(spark):
    rows = made_up_texts(400)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t, _ in rows], "doc_id long, text string, label string, toxic int")
    labels = spark.createDataFrame([*((i, toxic) for i, _, toxic in rows), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    long = "river stone " * 200_000
    odd = [(1, "A lamp, Zorgleman!"), (1, "A lamp, Zorgleman!"), (2, ""), (3, None), (None, "quiet\nété Zorgle zorglex"), (5, "..."), (6, long), (7, f"{long}zorgle")]
    found = toxicity.tag_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    spans = [[text[s.start : s.end] for s in row.spans] for (_, text), row in zip(odd, found, strict=True)]
    assert spans == [["Zorgleman"], ["Zorgleman"], [], [], ["Zorgle zorglex"], [], [], ["zorgle"]]
    assert [row.doc_id for row in found] == [i for i, _ in odd]
    assert all(0 <= row.score <= 1 for row in found) and found[0].score > 0.5 > max(found[k].score for k in (2, 3, 5, 6))


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a lamp")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= toxicity.tag_toxicity(docs, model).first().score <= 1
    assert toxicity.tag_toxicity(docs.limit(0), model).count() == 0


def test_held_out_documents_of_the_report(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = toxicity.toxicity_report(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").filter("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    assert sum(toxic) / len(toxic) > 0.85
    assert sum(r.predicted for r in rows if r.toxic == 0) / len(rows) < 0.02


def test_labelled_sample_is_bounded_and_repeatable(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    sample = labelled_texts(docs, labels, "toxic", 10)
    assert sample["label"].value_counts().max() <= 10 and sample.equals(labelled_texts(docs.repartition(5), labels, "toxic", 10))
    assert {r.h for r in docs.select(held_out(docs.doc_id).alias("h")).collect()} == {True, False}
