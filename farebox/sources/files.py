"""Monthly trip files conformed to the canonical schemas, and the per-company store.

Monthly files are named ``{service}_tripdata_{yyyy}-{MM}.parquet``; see
:mod:`farebox.sources.monthly` for how they are found and read. Here each
distinct footer schema is conformed on its own before the union, so type
drift never reaches the plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.functions.vendors import LISTED_VENDORS
from farebox.sources.cab import conform_cab
from farebox.sources.monthly import list_paths, month_range, monthly_files, read_by_schema, select_months
from farebox.sources.ride_hail import RIDE_HAIL_SCHEMA, conform_ride_hail

__all__ = ["list_paths", "month_range", "monthly_files", "read_vendor_store", "scan_monthly_files", "stored_months"]


def scan_monthly_files(
    spark: SparkSession, folder: str, service: str, months: Iterable[dt.date] | None = None
) -> tuple[DataFrame, list[dt.date]]:
    """Read the monthly files of ``service`` as canonical trips, with the requested months absent.

    ``service`` is ``yellow``, ``green`` or ``fhvhv`` (ride-hail). Requested
    months without a file are skipped and returned as the second element;
    any other read error fails.
    """
    files, missing = select_months(spark, folder, service, months)
    if not files:
        raise FileNotFoundError(f"no {service} files for the requested months in {folder}")
    frames = read_by_schema(spark, files, service)
    if service == "fhvhv":
        conformed = [conform_ride_hail(f) for f in frames]
    else:
        conformed = [conform_cab(f, service) for f in frames]
    out = conformed[0]
    for f in conformed[1:]:
        out = out.unionByName(f)
    return out, missing


def stored_months(spark: SparkSession, path: str, companies: Iterable[str] | None = None) -> list[tuple[str, dt.date]]:
    """Every company and source month of the per-company store, months without trips included, from the folder names alone."""
    found = []
    for company in LISTED_VENDORS.values() if companies is None else companies:
        for part in list_paths(spark, f"{path.rstrip('/')}/company={company}/source_month=*"):
            found.append((company, dt.date.fromisoformat(part.rsplit("=", 1)[1])))
    return found


def read_vendor_store(
    spark: SparkSession, path: str, companies: Iterable[str] | None = None, years: Iterable[int] | None = None
) -> DataFrame:
    """Trips from the per-company store (``company=``/``source_month=`` folders).

    Only the folders of the chosen companies are listed and read; ``years`` filters
    the month folders. A store or company without folders gives an empty table.
    """
    schema = StructType([StructField("company", StringType()), *RIDE_HAIL_SCHEMA])
    chosen = {company for company, _ in stored_months(spark, path, companies)}
    folders = [f"{path.rstrip('/')}/company={company}" for company in sorted(chosen)]
    if not folders:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*folders).filter(F.col("company").isin(*sorted(chosen)))
    if years is not None:
        df = df.filter(F.year("source_month").isin(*sorted(set(years))))
    return df
