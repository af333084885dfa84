"""Shared scratch space for jobs that write intermediate tables or stream state.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system visible to every executor), or below the warehouse
folder when none is named; never under a machine-local temporary folder. Each run takes a fresh, uniquely named
subfolder, so no run ever reuses or removes another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; without one, a folder in the warehouse becomes it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/geopush-{purpose}-{uuid.uuid4().hex}"
