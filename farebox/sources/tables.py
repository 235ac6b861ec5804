"""Locating and reading the tables of a data folder.

A table is ``<root>/<name>.parquet`` (a file or a folder of files). Trip
tables may instead be delivered as monthly files in ``root`` itself
(``yellow_tripdata_2019-01.parquet`` and so on); when the table path is
absent, those files are read, with ``source_month`` taken from their names.
Every job therefore runs unchanged on either layout.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.monthly import TRIP_FILE_SERVICES, in_months, list_paths, read_monthly_raw, select_months


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``<root>/<name>.parquet`` exists."""
    return bool(list_paths(spark, table_path(root, name)))


def delivered_file(spark: SparkSession, root: str, file_name: str) -> str | None:
    """Path of ``<root>/<file_name>`` if it exists, else None."""
    path = f"{root.rstrip('/')}/{file_name}"
    return path if list_paths(spark, path) else None


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under the data folder ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan.

    A trip table without ``<root>/<name>.parquet`` is read from the monthly
    files of its service in ``root``. ``months`` keeps only rows whose source
    month falls in those months: monthly files of other months are never
    opened, and on a table the date ranges are pushed into the Parquet scan,
    which skips row groups (or partitions) whose months lie outside them.
    """
    path = table_path(root, name)
    if name in TRIP_FILE_SERVICES and not has_table(spark, root, name):
        service = TRIP_FILE_SERVICES[name]
        chosen = months
        if months is not None and not select_months(spark, root, service, months)[0]:
            chosen = None  # no file of those months: the filter below leaves an empty table
        df = read_monthly_raw(spark, root, service, chosen)[0]
    else:
        df = spark.read.parquet(path)
    if months is not None:
        df = df.filter(in_months("source_month", months))
    return df
