"""Turns the documents table into packed training sequences, in five stages.

Each stage reads what the one before it kept.  ``run`` writes every stage's result to the shared
work folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carequal.llm.decontamination import mark_contaminated
from carequal.llm.exact_duplicates import mark_exact_duplicates
from carequal.llm.language_id import UNKNOWN, predict_languages, train_language_model
from carequal.llm.near_duplicates import mark_near_duplicates
from carequal.llm.packing import pack_sequences
from carequal.llm.tables import saved

#: Documents whose language is less certain are dropped.
LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without a clear one go."""
    found = predict_languages(docs, train_language_model(docs))
    clear = found.where((found["lang_pred"] != UNKNOWN) & (found["lang_score"] >= LEAST_LANGUAGE_SCORE))
    return clear.withColumn("lang", clear["lang_pred"]).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the first, and of a row that is repeated whole, one.

    Null and empty texts are equal.
    """
    kept = mark_exact_duplicates(docs).where("kept").select(docs.columns)
    return kept.dropDuplicates(["doc_id", "text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents linked by a similarity of 0.8 or more, keep the first."""
    repeated = mark_near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    marked = mark_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(marked.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
