"""Finds documents with equal texts by progressive refinement, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carequal.llm.tables import saved

PREFIX = 256

#: How many different marks there are, so how many rows at most are sent to every task.
MARKS = 1 << 20


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _mark(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(MARKS))


def _sharing(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose values of ``keys`` another row has too, and some whose mark merely equals such a row's.

    Only counts are shuffled, never texts, and no key meets in one task however many rows share it.
    """
    shared = rows.groupBy(*keys).count().where("count > 1").select(_mark(*keys).alias("mark")).distinct()
    return rows.join(F.broadcast(saved(shared, "marks")), _mark(*keys) == F.col("mark"), "left_semi")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id`` and ``group_size`` of each document whose text another row has too.

    Documents are grouped by length, then by a hash of their first characters; the whole text is
    hashed only for groups that still hold more than one.  Compares normalised texts (SHA-256).
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("size", F.length("text"))
    same_size = _sharing(rows, "size").withColumn("head", F.xxhash64(F.substring("text", 1, PREFIX)))
    same_head = _sharing(same_size, "size", "head")
    hashed = saved(same_head.select("doc_id", F.unhex(F.sha2("text", 256)).alias("hash")), "hashed")
    groups = hashed.groupBy("hash").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Stored before the join, so that Spark can split a group that holds a large share of all rows.
    found = hashed.join(saved(groups.where("group_size > 1"), "groups"), "hash")
    return found.groupBy("doc_id").agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``: of equal texts, the smallest ``doc_id`` stays.

    Null texts count as empty.  Rows that repeat an id share one result (the smallest ``keep_id``
    and largest group of any of them).  Rows with a null id stay only if no other row has their
    text.  Columns of ``docs`` named like a result are replaced.
    """
    found = duplicate_groups(docs).withColumnRenamed("doc_id", "found_id")
    docs = docs.drop("keep_id", "group_size", "kept")
    same = docs["doc_id"].eqNullSafe(found["found_id"])
    marked = docs.join(found, same, "left").select(
        *(docs[c] for c in docs.columns),
        F.coalesce("keep_id", docs["doc_id"]).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )
    return marked.withColumn("kept", F.col("keep_id").eqNullSafe(F.col("doc_id")))
