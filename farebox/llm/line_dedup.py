"""Drop lines that many documents share, such as menus, licences and footers.

Lines are exploded, normalised and hashed; a hash found in enough documents
marks its lines for removal everywhere except in the last document that holds
it. Only hashes and positions are shuffled to find them. Each document is then
put together again from the lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import cut, written
from farebox.sources.tables import read_table

#: Lines that hold more than one in this many of all lines are too common for a single task.
SHARES = 10_000
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def lines_of(text: Column) -> Column:
    """A text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``dropped``: the positions of the lines that each document loses.

    Lines are split and hashed once. A hash that holds more than one in ``SHARES`` of all
    lines is joined by broadcast, so no task has to take all of its lines; there are fewer than ``SHARES`` of these.
    """
    keys = written(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
        .select("doc_id", "text_hash", "at", line_key(F.col("line")).alias("key"))
        .filter(F.length("key") >= min_chars)
        .select("doc_id", "text_hash", "at", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    )
    common = cut(
        keys.groupBy("a", "b", "doc_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last"), F.sum("n").alias("n_lines"))
        .filter(F.col("n_docs") >= min_docs)
    )
    often = F.col("n_lines") > keys.count() / SHARES
    hot = F.broadcast(common.filter(often).select("a", "b", "last"))
    rest = common.filter(~often).select("a", "b", "last")
    found = keys.join(hot, ["a", "b"]).unionByName(keys.join(hot, ["a", "b"], "left_anti").join(rest, ["a", "b"]))
    return found.filter(~F.col("doc_id").eqNullSafe(F.col("last"))).groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents share.

    Reads ``doc_id`` and ``text`` of ``docs`` and returns ``doc_id``, ``text``,
    ``n_lines`` (before) and ``n_dropped``, one row for each input row. Lines
    whose key has fewer than ``min_chars`` code points always stay. Rows without
    an id count as one document, which never keeps a common line as its last
    holder unless it is the only one. Repeated rows count once. Null texts
    become empty ones.
    """
    docs = docs.select("doc_id", "text")
    marks = repeated_lines(docs, min_chars, min_docs).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "dropped")
    lines, kept = lines_of(F.col("text")), F.filter(lines_of(F.col("text")), lambda _, at: ~F.array_contains("dropped", at))
    return docs.join(marks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash")), "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many lines it has and loses, and the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


LINE_DEDUP_SQL = """
WITH lines AS (
  SELECT doc_id, UNNEST(string_split(coalesce(text, ''), chr(10))) AS line,
         UNNEST(range(len(string_split(coalesce(text, ''), chr(10))))) AS place
  FROM documents
), keys AS (
  SELECT doc_id, place, line,
         translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), common AS (
  SELECT key, max(doc_id) AS last FROM keys WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT k.*, c.key IS NOT NULL AND k.doc_id <> c.last AS gone FROM keys k LEFT JOIN common c USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
