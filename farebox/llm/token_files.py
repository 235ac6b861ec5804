"""Token ids in ORC files, in document order.

ORC stores the ids with integer run-length encoding. Its row index and Bloom
filters on ``doc_id`` let a reader skip all stripes without the documents that
it asks for, and stripes can be read in parallel.
"""

from __future__ import annotations

import hashlib
import os
import sys
import zlib
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from farebox.llm.storage import new_folder
from farebox.sources.tables import read_table

#: Pieces whose ids a task remembers, their greatest length, and characters of text that it encodes at a time.
REMEMBERED, LONGEST, AT_ONCE = 1_000_000, 40, 1 << 22

#: Kinds of ASCII bytes: letters and digits, other visible characters, white space. All other bytes have kind 0.
ALNUM, MARK, SPACE = 1, 2, 3
KIND = np.array([ALNUM if chr(b).isalnum() else MARK if 33 <= b < 127 else SPACE if b in b" \t\n\v\f\r" else 0 for b in range(128)] + [0] * 128, np.uint8)
#: The last byte but one of every white space character outside ASCII. Other characters may have it too.
SPACE_LIKE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 bytes where white space follows another character, or an ASCII mark follows a letter or digit.

    The pattern that byte-level BPE splits texts by never matches across such a
    place and never looks back, so what stands before it doesn't change the ids
    after it. Places after rarer characters are left out where bytes alone don't tell.
    """
    at = np.flatnonzero(KIND[data[2:]] >= MARK) + 2
    last, before = data[at - 1], data[at - 2]
    kind = KIND[last]
    # U+00C0 to U+023F are letters, but for the signs of multiplication and division.
    latin = (before >= 0xC3) & (before <= 0xC8) & ~((before == 0xC3) & ((last == 0x97) | (last == 0xB7)))
    word = (kind == ALNUM) | (last >= 0x80) & latin
    other = (kind == MARK) | (last >= 0x80) & ~SPACE_LIKE[before]
    return at[word | other & (KIND[data[at]] == SPACE)]


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer and remembers the ids of short pieces, mostly words.

    Each distinct piece of some megabytes of text is looked up once. Unseen pieces
    are encoded together, and their ids are told apart by the number of bytes that
    each token stands for. Tokenizers that change texts first, or split them by
    another pattern, or join added tokens to the space around them, get whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        added, split = self.tokenizer.get_added_tokens_decoder(), self.tokenizer.pre_tokenizer
        self.added = [token.content for token in added.values()]
        self.cuts = (
            isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and self.tokenizer.normalizer is None
            and not any(" " in token.content or token.lstrip or token.rstrip or token.single_word for token in added.values())
        )
        self.bytes_of = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        self.bytes_of[[*vocab.values()]] = [len(token) for token in vocab]
        self.bytes_of[[*added]] = [len(token.encode()) for token in self.added]
        self.known: dict[str, bytes] = {}

    def codes(self, pieces: list[str]) -> list[bytes]:
        """Ids of each of the distinct pieces as little-endian unsigned 32-bit integers."""
        if not self.cuts:
            return [np.array(code.ids, dtype="<u4").tobytes() for code in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        codes = [*map(self.known.get, pieces)]
        new = [i for i, code in enumerate(codes) if code is None]
        # Words after a space can stand in one text, which is faster; other pieces might grow together there.
        spaced = [i for i in new if pieces[i][0] == " " and not pieces[i][-1].isspace()]
        others = [*{*new}.difference(spaced)]
        for group, apart in (spaced, False), (others, True):
            for k in range(0, len(group), 10_000):
                part = [pieces[i] for i in group[k : k + 10_000]]
                (encoding,) = self.tokenizer.encode_batch_fast([part if apart else "".join(part)], is_pretokenized=apart, add_special_tokens=False)
                ids = np.array(encoding.ids, dtype="<u4")
                ends = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum([len(piece.encode()) for piece in part])) + 1
                data, ends = ids.tobytes(), (4 * ends).tolist()
                found = [data[start:end] for start, end in zip([0, *ends], ends)]
                self.known.update((piece, code) for piece, code in zip(part, found) if len(piece) <= LONGEST)
                for i, code in zip(group[k : k + 10_000], found):
                    codes[i] = code
        return codes

    def encode(self, texts: list[str], end_id: int) -> pa.ListArray:
        """Ids of each text and then ``end_id``."""
        coded = [text.encode() for text in texts]
        data, bounds = b"".join(coded), np.cumsum([0, *map(len, coded)])
        starts = piece_starts(np.frombuffer(data, np.uint8))
        whole = np.array([not self.cuts or any(token in text for token in self.added) for text in texts], dtype=bool)
        if whole.any():  # added tokens may reach over such places
            starts = starts[~whole[np.searchsorted(bounds, starts, "right") - 1]]
        is_start = np.zeros(len(data) + 1, dtype=bool)
        is_start[starts] = is_start[bounds] = True
        starts = np.flatnonzero(is_start)
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        codes = self.codes(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, codes)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4"))).take(pieces.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(starts, bounds)]
        values = np.insert(ids.values.to_numpy(), ends[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(values))


def kept_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker, which lives on between tasks with the pieces it remembers.

    This package travels to the workers by value, so its own globals are new for each
    task. Modules of the worker's interpreter stay.
    """
    state = sys.modules.setdefault("farebox_worker_state", ModuleType("farebox_worker_state"))
    key = hashlib.sha256(tokenizer_json.encode()).digest()
    if getattr(state, "key", None) != key:
        state.key, state.encoder = key, PieceEncoder(tokenizer_json)
    return state.encoder


def groups(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``AT_ONCE`` characters together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= AT_ONCE:
            yield group
            group, size = [], 0
    yield group


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids and then ``end_id``. Null texts count as empty.

    ``tokenizer_path`` names a byte-level BPE file of the tokenizers library; the
    driver reads it and sends it to the workers, so it needs to exist there alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(tokenizer.value)
        for batch in batches:
            done = 0
            for texts in groups([t or "" for t in batch.column(1).to_pylist()]):
                ids = encoder.encode(texts, end_id)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), ids], names=["doc_id", "ids"])
                done += len(texts)

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(encode, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Write the documents' token ids to ``path`` as ORC, sorted by ``doc_id`` within and across files (nulls first)."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode_documents(ordered, tokenizer_path, end_id).write.options(
        **{"compression": "zstd", "orc.create.index": "true", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}
    ).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``file`` that holds them; filters on ``doc_id`` skip stripes."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path).select("*", F.col("_metadata.file_path").alias("file"))


def document_offsets(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each row of :func:`read_token_files`.

    ``start`` counts the ids of all documents before this one. Files are summed
    first; running sums then stay within a file, so no task sees all documents.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<u4", copy=False)) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64()), batch.column(2)],
                names=["doc_id", "n_tokens", "ids_crc32", "file"],
            )

    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        tokens.groupBy("file").agg(F.sum(F.size("ids")).alias("n"), F.min("doc_id").alias("first"))
        .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    )
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (
        tokens.mapInArrow(digest, "doc_id long, n_tokens long, ids_crc32 long, file string")
        .withColumn("in_file", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(files, "file")
        .select("doc_id", (F.col("file_start") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")
    )


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_corpus(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write ``docs`` to new token files and return each document's place in them, read from the files."""
    path = new_folder(spark, "tokens")
    write_token_files(docs, tokenizer_path or default_tokenizer(), path)
    return document_offsets(read_token_files(spark, path))


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and report their offsets, lengths and checksums from the written files."""
    return encode_corpus(spark, read_table(spark, root, "documents"))
