"""Session-level helpers: where a job may write its working tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder this cluster uses for checkpoints and working tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Jobs that stage tables or keep streaming progress
    write below it, so every executor and a restarted driver can reach it.
    A session in local mode without one gets a fresh local folder; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint directory is set: configure spark.checkpoint.dir "
                "(a folder every executor can reach) before running this job."
            )
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work root for one run of one job."""
    return f"{work_root(spark)}/eventloom/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable when only the setting is given."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
