"""Tables that a job writes once to the shared work folder and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carequal.session import fresh_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new path in the shared work folder and read it back.

    Later steps then start from files that every executor can read, also after some were lost.
    """
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
