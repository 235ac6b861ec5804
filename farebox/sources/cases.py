"""Daily reported illness case counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.tables import delivered_file, has_table, table_path

# Declared schema of the headed daily case file: its first two columns.
CASES_SCHEMA = "date_of_interest STRING, CASE_COUNT BIGINT"

# Name of the daily case file as the city's health department publishes it.
CASES_FILE = "cases-by-day.csv"


def read_daily_cases(spark: SparkSession, root: str) -> DataFrame:
    """Daily cases of the data folder ``root``: ``date_of_interest`` text, ``CASE_COUNT``.

    Read from ``daily_cases.parquet``, or else from the published case file.
    """
    if not has_table(spark, root, "daily_cases"):
        path = delivered_file(spark, root, CASES_FILE)
        if path is not None:
            return read_cases_csv(spark, path)
    df = spark.read.parquet(table_path(root, "daily_cases"))
    return df.select(df["date_of_interest"].cast("string"), df["CASE_COUNT"].try_cast("bigint").alias("CASE_COUNT"))


def read_cases_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headed case CSV file with a declared schema (no inference pass).

    The schema names the file's first two columns; later columns are not read.
    """
    return spark.read.csv(path, header=True, schema=CASES_SCHEMA)
