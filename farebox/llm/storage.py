"""Folders and tables that jobs write for themselves while they run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.streaming.state import checkpointed, state_root


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; without it a session on a single machine gets a temporary folder.

    On a cluster the setting is required, since a temporary folder would be another one on each machine.
    """
    sc = spark.sparkContext
    try:
        return state_root(spark)
    except RuntimeError:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-"))
        return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_root(spark)}/farebox/{name}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there, so that a lost executor costs a reread."""
    shared_root(df.sparkSession)
    return checkpointed(df)


def written(df: DataFrame) -> DataFrame:
    """Like :func:`cut`, for larger tables: a compressed Parquet table in the shared folder."""
    path = new_folder(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
