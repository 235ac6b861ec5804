"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, root)`` and returns what it keeps. ``root``
holds the side tables ``labels`` and ``benchmark``. :func:`run` writes each stage's
result to the shared checkpoint folder and goes on from there.

Null and empty texts, repeated rows, shared ids and empty tables are allowed in every stage. A
stage that drops an id drops all rows that share it. Without documents each stage gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontamination import find_passages
from farebox.llm.mixing import mix, word_count
from farebox.llm.quality import fit_quality, score_quality
from farebox.llm.similarity import similar_documents
from farebox.llm.storage import new_folder
from farebox.llm.token_files import encode_corpus
from farebox.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_ids(docs: DataFrame) -> DataFrame:
    """Give rows without an id one from 2**62 up, by the hash of their text, so that later joins find them."""
    own = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), own))


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str, threshold: float = 0.3) -> DataFrame:
    """Drop the documents that a network trained on all labels finds of low quality. Rows without an id get one."""
    docs = with_ids(docs)
    scores = score_quality(docs, fit_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels")))
    low = scores.filter(F.col("score") < threshold).select("doc_id").distinct()
    return docs.select(*COLUMNS).join(low, "doc_id", "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of the rows with equal id and text."""
    copies = similar_documents(docs).filter("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.select(*COLUMNS).join(copies, "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    leaks = find_passages(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.select(*COLUMNS).join(leaks, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document taken twice has two rows; none is taken more often. Documents that share an id are all taken as often as the one taken most.
    """
    sized = docs.select(F.col("doc_id").alias("id"), F.array("source").alias("members"), word_count(F.col("text")).alias("size"))
    taken = mix(sized).filter("taken > 0").groupBy(F.col("id").alias("doc_id")).agg(F.max(F.expr("int(taken / size)")).alias("times"))
    copies = docs.select(*COLUMNS).join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
    return copies.select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the corpus to token files and return each document's place in them."""
    return encode_corpus(spark, docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
    ("token-ID output", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = new_folder(spark, f"corpus-{place}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
