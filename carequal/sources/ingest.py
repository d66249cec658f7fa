"""Ingest: read the raw source tables, validate keys, quarantine bad rows, write typed tables.

Layout of a run's folder under ``output``::

    tables/<name>/     one typed Parquet table per source, values never altered
    quarantine/        rows of keyed tables with a NULL or repeated key, as
                       (table_name, row JSON), partitioned by table_name

A rerun writes a new folder, which readers take instead of earlier ones (see
``sources.runs``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carequal.sources.runs import new_run
from carequal.sources.schemas import KEYS, SCHEMAS, TABLE_NAMES
from carequal.sources.tables import checked_table


def split_on_key(df: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(rows with a unique, non-NULL key; every copy of rows whose key is NULL or repeated).

    Repeated keys are found with a partially aggregated count, so even a key
    holding a large share of the rows is counted map-side before the shuffle;
    the repeated-key list is usually tiny and is then broadcast by adaptive
    execution, and skewed partitions are split if it is not.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = df.filter(~null_key)
    repeated = keyed.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    good = keyed.join(repeated, list(keys), "left_anti")
    bad = df.filter(null_key).unionByName(keyed.join(repeated, list(keys), "left_semi"))
    return good, bad


def ingest_clinical_tables(spark: SparkSession, location: str, output: str, fmt: str = "parquet") -> DataFrame:
    """Load, validate and write the eleven tables; return per-table read, written and quarantined counts.

    ``newest_run(spark, output, "quarantine")`` gives the folder of the tables written last.
    """
    base = new_run(output)
    quarantined = []
    every_field = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    for name in TABLE_NAMES:
        typed = checked_table(spark, f"{location.rstrip('/')}/{name}.{fmt}", name, fmt)
        keys = KEYS.get(name)
        if keys:
            good, bad = split_on_key(typed, keys)
            quarantined.append(bad.select(F.lit(name).alias("table_name"), every_field.alias("row")))
        else:
            good = typed
        good.write.parquet(f"{base}/tables/{name}")
    reduce(DataFrame.unionByName, quarantined).write.partitionBy("table_name").parquet(f"{base}/quarantine")

    q = spark.read.schema("row string, table_name string").parquet(
        f"{base}/quarantine").groupBy("table_name").agg(F.count("*").alias("rows_quarantined"))
    counts = None
    for name in TABLE_NAMES:
        read = spark.read.format(fmt).load(f"{location.rstrip('/')}/{name}.{fmt}").agg(F.count("*").alias("rows_read"))
        written = spark.read.schema(SCHEMAS[name]).parquet(f"{base}/tables/{name}").agg(
            F.count("*").alias("rows_written"))
        row = _single_row(name, read, written)
        counts = row if counts is None else counts.unionByName(row)
    return counts.join(q, "table_name", "left").select(
        "table_name", "rows_read", "rows_written",
        F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("long").alias("rows_quarantined"),
    )


def _single_row(name: str, read: DataFrame, written: DataFrame) -> DataFrame:
    """Put two one-row counts side by side, keyed by the table name."""
    r = read.select(F.lit(name).alias("table_name"), "rows_read")
    w = written.select(F.lit(name).alias("table_name"), "rows_written")
    return r.join(w, "table_name", "inner")
