"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "carequal") -> SparkSession:
    """A local session for development and tests (no web UI, adaptive execution on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session with neither set gets a fresh
    temporary folder of its own, as in development and tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="carequal-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
