"""Durable scratch space for jobs that write intermediate tables.

Jobs that cut lineage, keep progress or stage results write under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir`` or set
with ``SparkContext.setCheckpointDir``. Each run takes a fresh sub-folder, so
concurrent or repeated runs never touch each other's files.

When no checkpoint folder is configured and Spark runs in local mode, a
temporary folder is set as the checkpoint folder; on a cluster an unset
checkpoint folder is an error, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a temporary one in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="scorewise-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/scorewise/{purpose}-{uuid.uuid4().hex[:12]}"
