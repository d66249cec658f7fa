"""Stored results that a rerun replaces without removing a file.

Each run writes a folder of its own under the result's path, and readers take
the newest finished one.  A run that stops halfway changes nothing for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def new_run(path: str) -> str:
    """A folder for the run that starts now; later runs sort after it."""
    return f"{path.rstrip('/')}/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"


def newest_run(spark: SparkSession, path: str, last_table: str = "") -> str:
    """The newest run's folder under ``path`` whose ``last_table``, the one it writes last, is complete."""
    marker = "/".join(part for part in (path.rstrip("/"), "run=*", last_table, "_SUCCESS") if part)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marker)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if not found:
        raise FileNotFoundError(f"no finished run under {path}")
    return max(str(file.getPath()) for file in found).removesuffix("/_SUCCESS").removesuffix(f"/{last_table}")
