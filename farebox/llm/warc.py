"""Write and read WARC archives compressed with Zstandard (``.warc.zst``).

An archive begins with a skippable frame that holds a compression dictionary.
One frame follows for each record, so a reader holds one record at a time.
Files are opened with Arrow's file systems, on the workers and at any path that
those know (``file:``, ``s3:``, ``gs:``, ``hdfs:``).
"""

from __future__ import annotations

import hashlib
import itertools
import re
import struct
from collections.abc import Iterable, Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import new_folder
from farebox.sources.tables import read_table

SKIPPABLE, FRAME, DICTIONARY = 0x184D2A5D, 0xFD2FB528, 0xEC30A437
#: Bytes of records from which an archive's dictionary is made, the dictionary's size, and the payload bytes of one Arrow batch.
SAMPLE, DICTIONARY_SIZE, BATCH = 2 << 20, 64 << 10, 8 << 20
RECORD = (
    "record_id string, record_type string, uri string, refers_to string, content_type string, "
    "payload_digest string, payload_bytes long, payload binary, archive string"
)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a URI or a plain local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


# ---------------------------------------------------------------- writing


def record_bytes(record_id: str | None, kind: str, uri: str | None, refers_to: str | None, digest: str, payload: bytes) -> bytes:
    """One WARC record. A revisit keeps the HTTP header of the full payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": record_id and f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": uri and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri), "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archive(path: str, records: Iterator[bytes]) -> tuple[int, int]:
    """Write one archive and return its numbers of records and bytes. The file appears under its name only when complete."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE:
            break
    try:
        made = zstandard.train_dictionary(min(DICTIONARY_SIZE, size // 20), sample, k=256, d=8)
    except zstandard.ZstdError:  # too little text to find common parts
        made = None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=made, write_checksum=True)
    system, name = opened(path)
    folder, _, file = name.rpartition("/")
    system.create_dir(folder)
    part = f"{folder}/_{file}-{TaskContext.get().taskAttemptId()}"
    count = written = 0
    with system.open_output_stream(part, compression=None) as out:
        if made:
            data = made.as_bytes()
            written += out.write(struct.pack("<II", SKIPPABLE, len(data)) + data)
        for record in itertools.chain(sample, records):
            written += out.write(compressor.compress(record))
            count += 1
    system.move(part, name)
    return count, written


def write_warc(records: DataFrame, path: str) -> tuple[int, int]:
    """Write ``records`` to ``path``, one archive for each partition, and return the numbers of records and bytes.

    Reads ``record_id``, ``record_type``, ``uri``, ``refers_to``, ``payload_digest``
    and ``payload`` (text; null is empty). A repeated task replaces its archive.
    Without records the folder stays empty.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False))
        records = (record_bytes(*row[:5], (row[5] or "").encode("utf-8", "surrogatepass")) for row in rows)
        if (head := next(records, None)) is not None:
            name = f"{path}/part-{TaskContext.get().partitionId():06d}.warc.zst"
            count, size = write_archive(name, itertools.chain([head], records))
            yield pd.DataFrame({"n": [count], "size": [size]})

    columns = ("record_id", "record_type", "uri", "refers_to", "payload_digest", "payload")
    done = records.select(*columns).mapInPandas(write, "n long, size long").agg(F.sum("n"), F.sum("size")).first()
    if not done[0]:  # leave an empty folder to read
        files, name = opened(path)
        files.create_dir(name)
    return done[0] or 0, done[1] or 0


# ---------------------------------------------------------------- reading


def frames_of(stream, path: str) -> Iterator[bytes]:
    """The decoded content of each frame of an archive, one after the other."""
    held, ended, decompressor = b"", False, zstandard.ZstdDecompressor()

    def more(size: int) -> bytes:
        nonlocal held, ended
        while len(held) < size and not ended:
            got = stream.read(max(1 << 20, size - len(held)))
            ended = not got
            held += got
        return held[:size]

    while head := more(8):
        magic, size = struct.unpack("<II", head.ljust(8, b"\0"))
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            data = more(8 + size)[8:]
            if len(data) < size:
                raise ValueError(f"{path}: a skippable frame is cut off")
            if magic == SKIPPABLE:
                if struct.unpack("<I", data[:4])[0] == FRAME:  # the dictionary may itself be compressed
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                if struct.unpack("<I", data[:4])[0] != DICTIONARY:
                    raise ValueError(f"{path}: the leading frame holds no dictionary")
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            held = held[8 + size :]
            continue
        if magic != FRAME:
            raise ValueError(f"{path}: no Zstandard frame where a record should begin")
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not more(1):
                raise ValueError(f"{path}: the last frame is cut off")
            data, held = held, b""
            parts.append(frame.decompress(data))
        held = frame.unused_data
        yield b"".join(parts)


def fields_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes, path: str) -> tuple:
    """Check one record and take it apart. Raises ``ValueError`` if its header, length or digest is wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    fields = fields_of(head)
    length = fields.get("content-length", "")
    if not re.match(rb"WARC/1\.[01]\r\n", head) or not gap or "warc-type" not in fields or not length.isdigit():
        raise ValueError(f"{path}: a record has no valid WARC header")
    if len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{path}: a record has {len(rest) - 4} bytes of content, not {length}")
    kind, payload, digest = fields["warc-type"], rest[:-4], fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    size = len(payload)
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = payload.partition(b"\r\n\r\n")
        told = fields_of(http).get("content-length", "")
        size = int(told) if told.isdigit() else len(payload)
    if kind != "revisit":
        found = hashlib.sha256(payload).hexdigest()
        if size != len(payload) or "sha256:" in fields.get("warc-payload-digest", "") and digest != found:
            raise ValueError(f"{path}: a payload differs from its length or digest")
        digest = digest or found
    name, refers = (fields.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to"))
    return name, kind, fields.get("warc-target-uri"), refers, fields.get("content-type"), digest, size, None if kind == "revisit" else payload, path


def batched(records: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    """Records as frames of about ``BATCH`` payload bytes."""
    names, rows, size = [column.split()[0] for column in RECORD.split(", ")], [], 0
    for record in records:
        rows.append(record)
        size += len(record[7] or b"") + 500
        if size >= BATCH:
            yield pd.DataFrame(rows, columns=names)
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the ``.warc.zst`` files under ``path``.

    Spark lists the files and deals them out by size; each task streams its own.
    ``payload`` is null for revisits, whose ``payload_bytes`` and
    ``payload_digest`` describe the full payload. A damaged archive fails the
    job with a message that names it. An empty folder gives no rows.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive in frame["path"]:
                system, name = opened(archive)
                with system.open_input_stream(name, compression=None) as stream:
                    yield from batched(parse_record(data, archive) for data in frames_of(stream, archive))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path).select("path", "length")
    return files.mapInPandas(read, RECORD)


# ---------------------------------------------------------------- archiving a crawl


def archive_records(pages: DataFrame, least: int = 100) -> DataFrame:
    """WARC records for ``pages`` (``page_id``, ``url``, ``html``).

    Of the pages with the same payload of at least ``least`` bytes, that with the
    smallest id is a response and the others revisit it. Rows without an id are
    always responses and have no record id.
    """
    name = F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))
    pages = pages.select("page_id", name.alias("record_id"), F.col("url").alias("uri"), F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumn("payload_digest", F.sha2("payload", 256)).withColumn("long", F.octet_length("payload") >= least)
    repeated = (
        pages.filter("long AND page_id IS NOT NULL").groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .filter("first < last").select(F.col("payload_digest").alias("digest"), "first")
    )
    revisits = F.col("page_id") > F.col("first")
    return pages.join(repeated, F.col("payload_digest") == F.col("digest"), "left").select(
        "record_id", F.when(revisits, "revisit").otherwise("response").alias("record_type"), "uri",
        F.when(revisits, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"), "payload_digest", "payload",
    )


def page_archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    path = new_folder(spark, "warc")
    write_warc(archive_records(read_table(spark, root, "pages")), path)
    number = [F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long") for c in ("record_id", "refers_to")]
    return read_warc(spark, path).select(
        number[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.when(F.col("refers_to").isNotNull(), number[1]).alias("refers_to")
    )
