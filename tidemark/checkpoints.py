"""Cutting a plan's lineage through the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder for checkpoints: ``spark.checkpoint.dir``, else a local temporary folder.

    Only a ``local`` master may fall back to a temporary folder; on a cluster
    the shared checkpoint folder must be configured.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tidemark-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Later steps never recompute it, also after an executor is lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
