"""Where jobs keep their own intermediate and persisted state.

Iterative jobs cut their lineage with reliable checkpoints, and incremental
jobs keep tables and progress logs between runs.  Both live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  On a local session
without that setting a private folder is created, so tests run unchanged;
on a cluster the setting is required, because a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared state folder, set up for reliable checkpoints.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context); only a local session without either gets a private folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running iterative jobs")
        root = tempfile.mkdtemp(prefix="govlens-state-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the state root for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def kept_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the state root where ``name`` keeps its progress over ``source``; the same on every call, so a job resumes."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:12]}")


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and drop its lineage.

    The input is held in memory while the checkpoint is written, because
    writing a reliable checkpoint runs a second job over the data; without
    it the whole plan would be computed twice.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist()
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
