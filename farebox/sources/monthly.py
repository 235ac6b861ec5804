"""Trip tables delivered as monthly files, one per service and month.

Files are named ``{service}_tripdata_{yyyy}-{MM}.parquet`` (``yellow``,
``green``, or ``fhvhv`` for ride-hail). The month in the name is the file's
``source_month``; it is taken from each row's file path
(``_metadata.file_path``), and files are chosen by name before any data is
read. Column types drift between files (integers in one month, doubles in
another), which a single Parquet scan cannot merge, so files are read in one
scan per distinct footer schema and the scans are unioned by name with Spark's
numeric widening. The number of scans grows with the number of distinct
schemas, not with the data.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Month in a monthly file name, e.g. ``yellow_tripdata_2019-01.parquet``.
MONTH_IN_NAME = r"_tripdata_(\d{4})-(\d{2})\.parquet"

# Trip table name -> service prefix of its monthly files.
TRIP_FILE_SERVICES = {"yellow_trips": "yellow", "green_trips": "green", "ride_hail_trips": "fhvhv"}

# Ride-hail monthly files name the licence and the zones as the city publishes
# them; the jobs use the names on the right.
RIDE_HAIL_FILE_NAMES = {"hvfhs_license_num": "vendor_id", "PULocationID": "start_zone", "DOLocationID": "drop_zone"}


# A file as listed: (path, size, modification time).
FileStatus = tuple[str, int, int]

# Footer schemas (as JSON) read so far, keyed by file status: each file's
# footer is read once however many jobs scan it, and a replaced file (new size
# or time) is read again.
_FOOTER_SCHEMAS: dict[FileStatus, str] = {}

# Footers read at the same time on the driver.
FOOTER_READERS = 8


def list_files(spark: SparkSession, pattern: str) -> list[FileStatus]:
    """``(path, size, modification time)`` of the files matching a Hadoop glob pattern."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    return sorted((str(s.getPath().toString()), s.getLen(), s.getModificationTime()) for s in (found or []))


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (any file system Spark can read)."""
    return [path for path, _, _ in list_files(spark, pattern)]


def monthly_statuses(spark: SparkSession, folder: str, service: str) -> dict[dt.date, FileStatus]:
    """The monthly files of ``service`` in ``folder`` as listed, keyed by the month in their name."""
    out = {}
    for status in list_files(spark, f"{folder.rstrip('/')}/{service}_tripdata_*.parquet"):
        m = re.search(MONTH_IN_NAME, status[0])
        if m:
            out[dt.date(int(m.group(1)), int(m.group(2)), 1)] = status
    return out


def monthly_files(spark: SparkSession, folder: str, service: str) -> dict[dt.date, str]:
    """The monthly files of ``service`` in ``folder``, keyed by the month in their name."""
    return {month: status[0] for month, status in monthly_statuses(spark, folder, service).items()}


def month_range(first: str, last: str) -> list[dt.date]:
    """Every first-of-month date from ``first`` to ``last`` inclusive (``yyyy-MM`` or ISO dates)."""
    y, m = int(first[:4]), int(first[5:7])
    y2, m2 = int(last[:4]), int(last[5:7])
    months = []
    while (y, m) <= (y2, m2):
        months.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def as_month(text: str) -> dt.date:
    """First day of the month named by ``yyyy-MM`` or an ISO date (``yyyy-MM-dd``)."""
    return dt.date(int(text[:4]), int(text[5:7]), 1)


def months_of_years(years: Iterable[int]) -> list[dt.date]:
    """Every first-of-month date of the given years."""
    return [dt.date(y, m, 1) for y in sorted(set(years)) for m in range(1, 13)]


def next_month(month: dt.date) -> dt.date:
    """First day of the month after ``month``."""
    return dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)


def in_months(col: str, months: Iterable[dt.date]) -> F.Column:
    """``col`` falls in one of ``months``: one half-open date range per run of consecutive months.

    Ranges reach the Parquet scan as pushed filters, and a year of months is a
    single range rather than twelve values.
    """
    runs: list[list[dt.date]] = []
    for m in sorted({dt.date(m.year, m.month, 1) for m in months}):
        if runs and next_month(runs[-1][1]) == m:
            runs[-1][1] = m
        else:
            runs.append([m, m])
    ranges = [(F.col(col) >= F.lit(first)) & (F.col(col) < F.lit(next_month(last))) for first, last in runs]
    return reduce(lambda a, b: a | b, ranges) if ranges else F.lit(False)


def _file_month() -> F.Column:
    path = F.col("_metadata.file_path")
    return F.to_date(
        F.concat_ws("-", F.regexp_extract(path, MONTH_IN_NAME, 1), F.regexp_extract(path, MONTH_IN_NAME, 2)),
        "yyyy-MM",
    )


def _with_job_names(df: DataFrame, service: str) -> DataFrame:
    if service != "fhvhv":
        return df
    renames = {a: b for a, b in RIDE_HAIL_FILE_NAMES.items() if a in df.columns and b not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def footer_schemas(spark: SparkSession, files: Iterable[FileStatus]) -> list[str]:
    """The footer schema of each listed file, as JSON; footers not seen before are read concurrently."""

    def schema(status: FileStatus) -> str:
        if status not in _FOOTER_SCHEMAS:
            _FOOTER_SCHEMAS[status] = spark.read.parquet(status[0]).schema.json()
        return _FOOTER_SCHEMAS[status]

    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        return list(pool.map(schema, files))


def read_by_schema(spark: SparkSession, files: Iterable[FileStatus], service: str) -> list[DataFrame]:
    """One scan per distinct footer schema, each with ``source_month`` from the file name.

    Each scan is given its schema, so Spark does not read footers again to infer it.
    """
    files = list(files)
    groups: dict[str, list[str]] = {}
    for status, schema in zip(files, footer_schemas(spark, files)):
        groups.setdefault(schema, []).append(status[0])
    return [
        _with_job_names(
            spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*paths)
            .withColumn("source_month", _file_month()),
            service,
        )
        for schema, paths in groups.items()
    ]


def select_months(
    spark: SparkSession, folder: str, service: str, months: Iterable[dt.date] | None = None
) -> tuple[list[FileStatus], list[dt.date]]:
    """The requested months' files (all when ``months`` is None) and the months without a file."""
    found = monthly_statuses(spark, folder, service)
    wanted = sorted(found) if months is None else sorted(set(months))
    return [found[m] for m in wanted if m in found], [m for m in wanted if m not in found]


def read_monthly_raw(
    spark: SparkSession, folder: str, service: str, months: Iterable[dt.date] | None = None
) -> tuple[DataFrame, list[dt.date]]:
    """The monthly files of ``service`` as one table with ``source_month``, and the absent months.

    Columns keep their names (ride-hail licence and zones renamed to the job
    names); a column whose type differs between files takes the wider type.
    Fails if no requested month has a file.
    """
    files, missing = select_months(spark, folder, service, months)
    if not files:
        raise FileNotFoundError(f"no {service} monthly files for the requested months in {folder}")
    frames = read_by_schema(spark, files, service)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames), missing
