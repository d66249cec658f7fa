"""Learns which sentences are toxic from labels of whole documents, and scores both.

Multiple-instance learning: a document is toxic when at least one sentence is.  Sentence
probabilities are combined by noisy-or, 1 - (1 - p1)(1 - p2)..., and the document's label trains them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from carequal.llm.segmentation import HashIndex
from carequal.llm.textbytes import RangeHash, TextSlice, mix, text_slices, word_ranges

#: A word's features are itself and its first bytes, so that inflected and compound forms count too.
PREFIX_BYTES = (4, 6, 8)
MOST_FEATURES = 4096
LEAST_DOCUMENTS = 5
LEAST_DEVIATION = 4.0
OFFENDING = 0.5

_NOT_LETTERS = np.ones(256, bool)
_NOT_LETTERS[[*range(97, 123), *range(128, 256)]] = False
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?\n")] = True


class ToxicityModel(NamedTuple):
    """Hashes of features with their weights, the bias of a sentence, and the chance of a toxic label without cause."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def _features(rows: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes and the word start that each belongs to."""
    starts, ends = word_ranges(rows.data, rows.bounds, _NOT_LETTERS)
    hashed, found, at = RangeHash(rows.data), [], []
    for k, size in enumerate((None, *PREFIX_BYTES)):
        longer = slice(None) if size is None else ends - starts > size
        begin = starts[longer]
        found.append(mix(hashed(begin, ends[longer] if size is None else begin + size) + np.uint64(k)))
        at.append(begin)
    return np.concatenate(found), np.concatenate(at)


def _sentences(rows: TextSlice) -> np.ndarray:
    """For each byte, the number of its sentence; sentences end with their document."""
    edge = np.zeros(len(rows.data) + 1, np.int64)
    np.add.at(edge, rows.bounds[:-1], 1)
    edge[1:] += _ENDS_SENTENCE[rows.data]
    return np.cumsum(edge)[:-1]


def _known(rows: TextSlice, index: HashIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a sentence and a feature of the model, and the sentence's document."""
    hashes, at = _features(rows)
    feature = index(hashes)
    at, feature = at[feature >= 0], feature[feature >= 0]
    pairs, first = np.unique(_sentences(rows)[at] * MOST_FEATURES + feature, return_index=True)
    return pairs // MOST_FEATURES, pairs % MOST_FEATURES, np.searchsorted(rows.bounds, at[first], "right") - 1


def _select_features(sample: DataFrame) -> np.ndarray:
    """Features that toxic documents have far more often than others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: [np.zeros(0, np.uint64)], 1: [np.zeros(0, np.uint64)]}
        for rows in text_slices(batches, "text", lower=True):
            hashes, at = _features(rows)
            doc = np.searchsorted(rows.bounds, at, "right") - 1
            for k, toxic in enumerate(rows.rows.column("toxic").to_pylist()):
                found[toxic].append(np.unique(hashes[doc == k]))
        for toxic, parts in found.items():
            feature, docs = np.unique(np.concatenate(parts), return_counts=True)
            columns = [feature.view(np.int64), np.full(len(feature), toxic, np.int64) * docs, docs.astype(np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["feature", "toxic", "docs"])

    rate = sample.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return np.zeros(0, np.uint64)
    counts = sample.mapInArrow(count, "feature long, toxic long, docs long").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where(F.col("docs") >= LEAST_DOCUMENTS)
    deviation = (F.col("toxic") - rate * F.col("docs")) / F.sqrt(F.col("docs") * rate * (1 - rate))
    best = counts.select("feature", deviation.alias("deviation")).where(F.col("deviation") >= LEAST_DEVIATION)
    best = best.orderBy(F.desc("deviation"), "feature").limit(MOST_FEATURES).toArrow()
    return best["feature"].to_numpy().astype(np.int64).view(np.uint64)


def _fit(toxic: np.ndarray, doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray, size: int) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak of the likeliest noisy-or model, by gradient steps (Adam)."""
    _, first, sentence = np.unique(sentence, return_index=True, return_inverse=True)
    doc_of = doc[first]
    values = np.concatenate([np.full(size, 1.0), [-2.0, -4.0]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, 401):
        score = values[-2] + np.bincount(sentence, values[feature], len(first))
        leak = np.logaddexp(0, values[-1])
        total = np.bincount(doc_of, np.logaddexp(0, score), len(toxic)) + leak
        slope = np.where(toxic == 1, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        by_sentence = slope[doc_of] / (1 + np.exp(-score))
        gradient = np.concatenate([
            np.bincount(feature, by_sentence[sentence], size) + 0.2 * values[:-2],
            [by_sentence.sum(), slope.sum() / (1 + np.exp(-values[-1]))],
        ])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:-2], float(values[-2]), float(np.logaddexp(0, values[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most_documents: int = 12_000) -> ToxicityModel:
    """Learn from the ``toxic`` labels (0 or 1) of at most ``most_documents`` documents, picked by a hash of their id.

    Labels that are null or without a document are ignored; an id with several is toxic if one says
    so.  Without labels of both kinds, the model finds nothing toxic.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    features = _select_features(sample)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(features)
        for rows in text_slices(batches, "text", lower=True):
            sentence, feature, doc = _known(rows, index)
            own = [doc == k for k in range(rows.rows.num_rows)]
            columns = [pa.array([part[o].tolist() for o in own], pa.list_(pa.int64())) for part in (sentence, feature)]
            yield pa.record_batch([rows.rows.column("toxic"), *columns], names=["toxic", "sentences", "features"])

    if not len(features):
        return ToxicityModel(features, np.zeros(0), -20.0, 0.0)
    table = sample.mapInArrow(evidence, "toxic long, sentences array<long>, features array<long>").toArrow()
    sizes = np.array([len(s) for s in table["sentences"].to_pylist()])
    doc = np.repeat(np.arange(len(sizes)), sizes)
    sentence = np.array([x for s in table["sentences"].to_pylist() for x in s], np.int64)
    feature = np.array([x for s in table["features"].to_pylist() for x in s], np.int64)
    _, sentence = np.unique(doc * (sentence.max() + 1) + sentence, return_inverse=True)
    return ToxicityModel(features, *_fit(table["toxic"].to_numpy(), doc, sentence, feature, len(features)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``offending``: its sentences with a score of 0.5 or more.

    Null and empty texts get the chance of a toxic label without cause.  Repeated rows are scored
    each time.  Columns of ``docs`` named like a result are replaced.
    """
    docs = docs.drop("toxicity", "offending")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(model.features)
        for batch in batches:
            for rows in text_slices([batch], "text", lower=True):
                sentence, feature, doc = _known(rows, index)
                names, first, inverse = np.unique(sentence, return_index=True, return_inverse=True)
                evidence = np.logaddexp(0, model.bias + np.bincount(inverse, model.weights[feature], len(names)))
                total = np.bincount(doc[first], evidence, rows.rows.num_rows) + model.leak
                offending: list[list[dict]] = [[] for _ in range(rows.rows.num_rows)]
                bad = np.flatnonzero(-np.expm1(-evidence) >= OFFENDING)
                if len(bad):
                    place = _sentences(rows)
                    begin, end = np.searchsorted(place, names[bad]), np.searchsorted(place, names[bad], "right")
                    for k, a, b in zip(bad.tolist(), begin.tolist(), end.tolist(), strict=True):
                        text = rows.data[a:b].tobytes().decode("utf-8", "replace").strip()
                        offending[doc[first[k]]].append({"sentence": text, "score": -np.expm1(-evidence[k])})
                kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
                own = rows.rows.select(batch.schema.names).append_column("toxicity", pa.array(-np.expm1(-total)))
                yield own.append_column("offending", pa.array(offending, kind))

    found = StructType([StructField("sentence", StringType()), StructField("score", DoubleType())])
    schema = [*docs.schema, StructField("toxicity", DoubleType()), StructField("offending", ArrayType(found))]
    return docs.mapInArrow(score, StructType(schema))
