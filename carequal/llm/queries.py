"""Jobs over a folder of tables: each applies one operator to the whole documents table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carequal.llm.collocations import mine_collocations
from carequal.llm.decontamination import mark_contaminated
from carequal.llm.exact_duplicates import mark_exact_duplicates, normalised
from carequal.llm.language_id import predict_languages, train_language_model
from carequal.llm.licenses import scan_licenses
from carequal.llm.near_duplicates import mark_near_duplicates
from carequal.llm.packing import pack_sequences
from carequal.llm.personal_data import PATTERNS, find_personal_data
from carequal.llm.pieces import decode_pieces, encode_pieces
from carequal.llm.repeated_passages import remove_repeated_passages
from carequal.llm.token_counts import count_tokens, learn_piece_scores
from carequal.llm.toxicity import score_toxicity, train_toxicity_model


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out_part(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = pack_sequences(table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which row of those with the same text stays."""
    docs = table(spark, folder, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256))
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return mark_near_duplicates(table(spark, folder, "documents"), percent=85)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    marked = mark_contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model learned from three quarters of those with a known one."""
    docs = table(spark, folder, "documents")
    held_out = held_out_part(4, 2)
    predicted = predict_languages(docs.select("doc_id", "text"), train_language_model(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the unigram vocabulary, with probabilities learned from all documents."""
    docs = table(spark, folder, "documents")
    return count_tokens(docs, scores=learn_piece_scores(docs))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model learned from two thirds of the labels."""
    docs, labels, held_out = table(spark, folder, "documents"), table(spark, folder, "labels"), held_out_part(3, 1)
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity_model(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        "offending",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that disclose it."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    listed = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.filter(listed, lambda span: ~span.startswith("term:"))
    return found.select(
        "doc_id", *counts, F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"), F.concat_ws(",", listed).alias("spans")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document recurs elsewhere in strings of 200 bytes, and a digest of the rest."""
    cleaned = remove_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with their coverage and place."""
    return scan_licenses(table(spark, folder, "documents"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document in the piece vocabulary, with digests of its ids and of the text that they decode to."""
    tokens = decode_pieces(encode_pieces(table(spark, folder, "documents")))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's firmest phrases of two or three words."""
    return mine_collocations(table(spark, folder, "documents"))
