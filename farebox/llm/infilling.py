"""Reorder texts for fill-in-the-middle training by a secondary sort.

A text is cut into a prefix, a middle and a suffix, and the middle moves to the
end. No task builds a long text in memory to do so: the parts are emitted in
pieces of many units, which Spark deals out by document and sorts by their new
place. Each document then streams past in order. Sorting the same pieces
back by the marks between them restores the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Units of one piece, bytes in which units are looked for at a time, and rows and bytes of one Arrow batch.
PIECE, BLOCK, ROWS, BATCH = 1 << 16, 1 << 20, 5000, 8 << 20
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True
KEY = ["doc_id", "task", "row"]
PIECES = "doc_id long, task int, row long, place long, form string, mark binary, units long, chars long, data binary"
SORTED_BACK = "doc_id long, task int, row long, part int, place long, data binary, form string, units long, prefix_chars long, middle_chars long, output_sha256 string"
DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def unit_starts(data: np.ndarray, at: int) -> np.ndarray:
    """Where units begin in the ``BLOCK`` bytes from ``at``: a run of A-Z and a-z, or any other code point."""
    part = data[at : at + BLOCK]
    letter = LETTER[part]
    goes_on = letter.copy()
    goes_on[1:] &= letter[:-1]
    goes_on[0] &= at > 0 and LETTER[data[at - 1]]
    return at + np.flatnonzero(~goes_on & ((part & 0xC0) != 0x80))


def plan(doc_id: int | None, n: int, text: bytes, seed: int, plain: int, suffix_first: int) -> tuple[str, int, int]:
    """Form of a text of ``n`` units, and the units before which its prefix and its middle end, all from a hash of its id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, form, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not n or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or form % 100 >= 100 - plain:
        return "plain", 0, 0
    a, b = a % (n + 1), b % (n + 1)
    return "spm" if order % 100 < suffix_first else "psm", min(a, b), max(a, b)


def pieces_of(text: bytes, doc_id: int | None, seed: int, plain: int, suffix_first: int) -> Iterator[tuple]:
    """``form``, ``mark``, ``units``, ``chars`` and ``data`` of a text's pieces in their new order; a part's first piece has its mark."""
    data = np.frombuffer(text, dtype=np.uint8)
    blocks = range(0, len(data), BLOCK)
    single = unit_starts(data, 0) if len(blocks) == 1 else None
    counts = [len(single)] if single is not None else [len(unit_starts(data, at)) for at in blocks]
    before = np.cumsum([0, *counts])
    n = int(before[-1])
    form, a, b = plan(doc_id, n, text, seed, plain, suffix_first)
    parts = {PREFIX: (0, a), SUFFIX: (b, n), MIDDLE: (a, b)}
    order = {"plain": (), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}[form]
    for mark, (low, high) in [(m, parts[m]) for m in order] or [(b"", (0, n))]:
        edges = [*range(low, high, PIECE), high]
        offsets = []
        for unit in edges:
            k = int(np.searchsorted(before, unit, side="right")) - 1
            starts = single if single is not None else unit_starts(data, blocks[k]) if unit < n else None
            offsets.append(len(data) if unit == n else int(starts[unit - before[k]]))
        for k in range(max(1, len(edges) - 1)):
            piece = text[offsets[k] : offsets[min(k + 1, len(edges) - 1)]]
            yield form, b"" if k else mark, edges[min(k + 1, len(edges) - 1)] - edges[k], len(piece.decode("utf-8", "surrogatepass")), piece


def batched(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows as frames of bounded size."""
    names = [field.split()[0] for field in schema.split(", ")]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if len(held) >= ROWS or size >= BATCH:
            yield pd.DataFrame(held, columns=names).astype({"doc_id": "Int64"})
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=names).astype({"doc_id": "Int64"})


def documents(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The sorted pieces of each document, read as they come."""
    rows = (row for frame in frames for row in zip(*(frame[name].astype(object).where(frame[name].notna(), None) for name in frame)))
    return groupby(rows, key=itemgetter(0, 1, 2))


def sorted_pieces(docs: DataFrame, seed: int, plain: int, suffix_first: int) -> DataFrame:
    """Pieces of all documents, each document's together in one partition and in their new order.

    This is ``repartitionAndSortWithinPartitions`` for DataFrames. Documents are dealt out by id and
    by the task that read them, which is the same when a lost task runs again; the
    row number only tells equal rows of one task apart.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()

        def rows() -> Iterator[tuple]:
            row = 0
            for frame in frames:
                ids = frame["doc_id"].astype("Int64")
                for doc_id, text in zip(ids, frame["text"]):
                    doc_id = None if doc_id is pd.NA else int(doc_id)
                    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
                    for place, piece in enumerate(pieces_of(data, doc_id, seed, plain, suffix_first)):
                        yield doc_id, task, row, place, *piece
                    row += 1

        return batched(rows(), PIECES)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)
    return pieces.repartition("doc_id", "task").sortWithinPartitions(*KEY, "place")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """``doc_id``, ``form`` and the training ``text`` of every row of ``docs``.

    ``form`` is ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` (``<S>`` suffix
    ``<P>`` prefix ``<M>`` middle; ``suffix_first`` of 100 reordered texts) or ``plain`` (unchanged:
    ``plain`` of 100 texts, and those that are empty or hold one of the marks). Cuts fall
    between units and depend on ``seed`` and the id alone. Null texts count as
    empty. Rows without an id are cut alike; repeated rows stay repeated.
    """

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for (doc_id, *_), pieces in documents(frames):
                form, data = "", bytearray()
                for *_, form, mark, _, _, piece in pieces:
                    data += mark + piece
                yield doc_id, form, data.decode("utf-8", "surrogatepass")

        return batched(rows(), "doc_id long, form string, text string")

    return sorted_pieces(docs, seed, plain, suffix_first).mapInPandas(join, "doc_id long, form string, text string")


def infilling_digests(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Check :func:`fill_in_middle` on ``docs`` without holding any text: SHA-256 of each output and of the text restored from it.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (code points, null if
    plain), ``output_sha256`` and ``restored_sha256``. The output's pieces
    pass once in order. Their marks then tell where each belongs, and a second sort within the same
    partitions puts them back.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for key, pieces in documents(frames):
                output, part, form, n = hashlib.sha256(), 0, "", 0
                chars = [0, 0, 0]
                for _, _, _, place, form, mark, units, length, data in pieces:
                    output.update(mark + data)
                    part = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}.get(mark, part)
                    chars[part] += length
                    n += units
                    yield *key, part, place, data, None, None, None, None, None
                lengths = (None, None) if form == "plain" else chars[:2]
                yield *key, 3, 0, None, form, n, *lengths, output.hexdigest()

        for frame in batched(rows(), SORTED_BACK):
            yield frame.astype({"units": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    def restore(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for (doc_id, *_), pieces in documents(frames):
                text = hashlib.sha256()
                for _, _, _, part, _, data, form, n, prefix, middle, output in pieces:
                    if part < 3:
                        text.update(data)
                    else:
                        yield doc_id, n, form, prefix, middle, output, text.hexdigest()

        for frame in batched(rows(), DIGESTS):
            yield frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    passed = sorted_pieces(docs, seed, plain, suffix_first).mapInPandas(digest, SORTED_BACK)
    return passed.sortWithinPartitions(*KEY, "part", "place").mapInPandas(restore, DIGESTS)


def infilling_report(spark: SparkSession, root: str) -> DataFrame:
    """Reorder all documents for fill-in-the-middle training and restore them again."""
    return infilling_digests(read_table(spark, root, "documents"))
