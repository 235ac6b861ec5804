"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from farebox.llm import spelling


def edits(a: str, b: str) -> int:
    """Levenshtein distance."""
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(texts: list[str | None]) -> set[tuple]:
    runs = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for t in texts for c in (t or "") + " ")
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for run in runs.split(" "))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if edits(w, v) == 1] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


@pytest.mark.parametrize("alphabet", ["ab", "abcdeé", "stonerxÀ÷"])
def test_variants_match_all_pairs(spark, alphabet):
    rng = random.Random(alphabet)
    words = ["".join(rng.choices(alphabet, k=rng.randint(5, 9))) for _ in range(150)]
    words += [w[:3] + w[4:] for w in words] + [w[:2] + rng.choice(alphabet) + w[2:] for w in words]
    # Made-up texts: a chain of ever more frequent words, ties, odd separators, and one very long text.
    texts = [f"{w.upper()}, {w}\n" * int(3 * 5 ** rng.choice([0, 1, 2])) for w in words] + [None, "", "12 - 3", f"{words[0]} " * 200_000]
    texts += ["chainaa " * 5, "chainab " * 25, "chainbb " * 125, "chainbbc " * 625]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(4)
    found = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == expected(texts) and len(found) == len({r.word for r in found})


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([("single word",)], "text string")).count() == 0


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PART", 10)
    data = b"some words of a text withoutanyspaceforalongwhile end"
    assert b"".join(spelling.parts(data)) == data
    assert [w for p in spelling.parts(data) for w in spelling.RUN.findall(p)] == data.split()
