"""Shared fixtures: one local Spark session and the table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("farebox-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{places}g}") if v != 0 else 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x, 9) for x in r) for r in df.collect()), key=repr)


def duck_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(os.listdir(table_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{table_dir}/{f}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x, 9) for x in r) for r in res.fetchall()), key=repr)


def assert_matches_sql(df, table_dir: str, sql: str) -> None:
    """Same columns, and the same multiset of rows (doubles compared to 9 significant digits)."""
    cols, expected = duck_rows(table_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    assert len(got) == len(expected)
    diffs = [(a, b) for a, b in zip(got, expected) if a != b]
    assert not diffs, diffs[:3]
