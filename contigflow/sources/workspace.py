"""Where jobs put intermediate and demonstration output.

Jobs write only under the shared folder the cluster names in
`spark.checkpoint.dir`. On a local session without that setting a fresh
temporary folder is created and registered as the checkpoint folder, so tests
and laptops work; on a cluster the setting is required, because a machine-local
folder is not visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created locally if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write intermediate output there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="contigflow-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the checkpoint root and read back.

    Cuts the lineage: a lost executor costs a re-read of the shared copy, not a
    recomputation, and every consumer sees the same rows.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
