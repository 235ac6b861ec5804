"""Fill-in-the-middle texts against plain slicing, and back to the originals."""

from __future__ import annotations

import hashlib
import re

import pytest

from farebox.llm import infilling

TEXTS = [
    "", None, "x", "word", "\n\n", "two words", "é ß — 文字 mixed", "holds <M> already", "a<S", "na " * 3000, "letters" * 2000, " 1 2 3" * 50, "Same text.", "Same text.",
]  # made-up texts


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id: int | None, text: str | None) -> tuple[tuple, str]:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    a, b, form, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or form % 100 >= 90:
        return (doc_id, len(units), "plain", None, None, sha(text), sha(text)), text
    if order % 100 < 20:
        kind, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        kind, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, len(units), kind, len(prefix), len(middle), sha(output), sha(text)), output


@pytest.mark.parametrize(("piece", "block", "rows"), [(infilling.PIECE, infilling.BLOCK, infilling.ROWS), (3, 7, 4)])
def test_output_and_restored_text(spark, monkeypatch, piece, block, rows):
    monkeypatch.setattr(infilling, "PIECE", piece)
    monkeypatch.setattr(infilling, "BLOCK", block)
    monkeypatch.setattr(infilling, "ROWS", rows)
    table = [(7 * k + i, text) for k in range(6) for i, text in enumerate(TEXTS)] + [(None, "no id here"), (None, "no id here"), (5, "Same id"), (5, "Same id")]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in table], "doc_id long, text string, form string, row int").repartition(5)
    digests = sorted(map(tuple, infilling.infilling_digests(docs).collect()), key=repr)
    assert digests == sorted((expected(i, t)[0] for i, t in table), key=repr)
    texts = sorted((tuple(r) for r in infilling.fill_in_middle(docs).collect()), key=repr)
    assert texts == sorted(((i, e[0][2], e[1]) for i, t in table for e in [expected(i, t)]), key=repr)


def test_very_long_text_passes_in_pieces(spark):
    text = "A long made-up text; " * 150_000
    docs = spark.createDataFrame([(i, text) for i in range(4)], "doc_id long, text string")
    assert {tuple(r) for r in infilling.infilling_digests(docs).collect()} == {expected(i, text)[0] for i in range(4)}
    assert infilling.sorted_pieces(docs, 1, 10, 20).count() > 4 * 10


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.infilling_digests(docs).count() == 0 and infilling.fill_in_middle(docs).count() == 0
