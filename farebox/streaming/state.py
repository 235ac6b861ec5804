"""Where jobs keep state: stream checkpoints, stream sinks and cut lineage.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared checkpoint folder from ``spark.checkpoint.dir``; fails if it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for stream checkpoints and sinks")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for ``job`` keyed by ``parts`` (inputs and shape), so a rerun resumes the same state."""
    key = hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
    return f"{state_root(spark)}/farebox/{job}/{key}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used for small tables that are read many times (model fitting), so losing
    an executor, or the next pass, never recomputes them from the raw trips.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{state_root(df.sparkSession)}/rdd")
    return df.checkpoint(eager=True)
