"""Stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a  b"), (3, "c"), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a b"), (3, "c"), (4, None)]
