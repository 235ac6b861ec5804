"""Trip files read as streams with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.tables import table_path


#: Files count as new however old they are; Spark's own default of a week would skip late deliveries.
MAX_FILE_AGE = "36500d"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root`` with a declared schema.

    A table stored as a folder streams every file that arrives in it. A table
    stored as a single file streams its parent folder filtered to that file
    name, because a file stream source must watch a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if _is_file(spark, path):
        parent, _, fname = path.rpartition("/")
        return reader.option("pathGlobFilter", fname).parquet(parent)
    return reader.parquet(path)
