"""Shared working folders for jobs that write intermediate or streaming state.

A job's scratch space lives under the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage. Only a
local-mode session without that setting gets a fresh temporary folder, so
tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-checkpoints-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep their state there"
        )
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/revlens/{job}/{uuid.uuid4().hex}"
