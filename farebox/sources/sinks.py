"""Result sinks: single-file reports, partitioned tables and per-file partials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report_csv(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] = (),
    header: bool = True,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a small aggregate as one headed CSV file (one per ``partition_by`` value).

    Only for aggregates: everything is moved into one task so the file is sorted.
    ``repartition(1)`` (not ``coalesce``) keeps the upstream stage parallel. The
    rows are sorted by the partition columns first, so the writer's own
    ordering requirement is already met and it keeps the report order.
    """
    out = df.repartition(1)
    if sort_by or partition_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    w = out.write.mode("overwrite").option("header", header)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    compression: str | None = None,
    replace_all: bool = False,
    header: bool = True,
    cluster: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    By default only the partitions present in ``df`` are replaced (dynamic
    partition overwrite), so rerunning one month leaves the others untouched.
    ``replace_all=True`` clears every old partition first.

    Trip-level data is written without a shuffle: each task writes the
    partitions its input split holds, and monthly input files keep that to
    about one file per split, so a month holding a large share of all trips
    is still written by many tasks. ``cluster=True`` first gathers each
    partition into one task, for small aggregates that should be one file.
    """
    out = df.repartition(*partition_by) if cluster else df
    w = (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(*partition_by)
    )
    if compression:
        w = w.option("compression", compression)
    if fmt == "csv":
        w = w.option("header", header)
    w.format(fmt).save(path)


def write_empty_parts(nothing: DataFrame, paths: Sequence[str]) -> None:
    """Leave a Parquet output without rows at each of ``paths``, replacing what is stored there.

    Spark writes the first; new places get a copy of its file, which costs no job.
    """
    spark = nothing.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    first = None
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        files = path.getFileSystem(conf)
        if first is None or files.exists(path):
            nothing.write.mode("overwrite").parquet(path.toString())
            first = first or path
        else:
            jvm.org.apache.hadoop.fs.FileUtil.copy(files, first, files, path, False, conf)


def check_row_counts(expected: DataFrame, written: DataFrame, keys: Sequence[str], record: str | None = None) -> None:
    """Fail unless ``written`` holds exactly as many rows per ``keys`` as ``expected``.

    Both sides are reduced to one count per key before the comparison, so the
    check costs one aggregate per side and never moves trip rows. With
    ``record``, the per-key ``input_rows`` and ``output_rows`` are first written
    there as one headed CSV file, and the check reads that record, so what is
    kept is exactly what was checked.
    """
    a = expected.groupBy(*keys).agg(F.count(F.lit(1)).alias("input_rows"))
    b = written.groupBy(*keys).agg(F.count(F.lit(1)).alias("output_rows"))
    compare_counts(a, b, keys, record)


def compare_counts(expected: DataFrame, written: DataFrame, keys: Sequence[str], record: str | None = None) -> None:
    """Like :func:`check_row_counts` for rows already counted: ``input_rows`` and ``output_rows`` per ``keys``."""
    counts = expected.join(written, list(keys), "full").select(
        *keys,
        F.coalesce(F.col("input_rows"), F.lit(0)).alias("input_rows"),
        F.coalesce(F.col("output_rows"), F.lit(0)).alias("output_rows"),
    )
    if record is not None:
        write_report_csv(counts, record, sort_by=keys)
        counts = counts.sparkSession.read.csv(record, header=True, schema=counts.schema)
    bad = counts.filter(F.col("input_rows") != F.col("output_rows"))
    if n := bad.count():
        raise RuntimeError(f"row counts differ after write for {n} partition(s), e.g. {bad.take(5)}")
