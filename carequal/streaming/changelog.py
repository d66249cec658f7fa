"""A keyed changelog table: the sink for streams whose rows are updated in place.

Each micro-batch writes the current rows of the groups it changed into its
own ``_batch=<id>`` folder, overwriting that folder if the batch is replayed
after a restart, so a batch is applied exactly once.  The current table is,
per group key, the rows of the latest batch that touched the group; a group
may hold several rows (an account's episode starts), which are replaced
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window


class KeyedChangelog:
    def __init__(self, path: str, group_keys: tuple[str, ...]):
        self.path = path.rstrip("/")
        self.group_keys = group_keys

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed groups (``foreachBatch`` callback)."""
        rows.write.mode("overwrite").parquet(f"{self.path}/_batch={int(batch_id)}")

    def current(self, spark: SparkSession, schema) -> DataFrame:
        """Rows of the latest batch per group key, one shuffle by group key."""
        stored = StructType([*schema, StructField("_batch", LongType())])
        versions = spark.read.schema(stored).parquet(self.path)
        latest = F.max("_batch").over(Window.partitionBy(*self.group_keys))
        return versions.withColumn("_latest", latest).filter(F.col("_batch") == F.col("_latest")).drop(
            "_batch", "_latest")
