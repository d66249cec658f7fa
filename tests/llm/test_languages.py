"""Word probabilities over all segmentations, against a plain forward pass."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from carequal.llm import language_id
from carequal.llm.language_id import LanguageModel, predict_languages, train_language_model, word_log_probabilities
from carequal.llm.segmentation import HashIndex, hashes_of
from carequal.llm.textbytes import text_slices
from carequal.llm.toxicity import score_toxicity, train_toxicity_model


def test_words_of_any_length_match_a_plain_forward_pass(monkeypatch):
    monkeypatch.setattr(language_id, "_BLOCK", 50)  # so that long words take several blocks
    rng = random.Random(3)
    pieces = sorted({b"a", b"b", b"c", *("".join(rng.choices("abc", k=n)).encode() for n in [2, 2, 3, 5, 9, 12, 17] * 4)})
    chances = np.array([[rng.random() for _ in range(2)] for _ in pieces])
    model = LanguageModel(["x", "y"], pieces, chances / chances.sum(axis=0))

    def plain(word: bytes, lang: int) -> float:
        logs = [0.0]
        for end in range(1, len(word) + 1):
            ways = [logs[end - len(p)] + math.log(model.probabilities[k, lang]) for k, p in enumerate(pieces) if word[:end].endswith(p)]
            logs.append(max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways)))
        return logs[-1]

    texts = ["".join(rng.choices("abc", k=n)) for n in (1, 9, 30, 64, 65, 700, 2000)] + [pieces[-1].decode() * 9]
    (rows,) = text_slices([pa.record_batch([pa.array(texts)], names=["text"])], "text", lower=True)
    words = language_id._words(rows)
    logs = word_log_probabilities(model, HashIndex(hashes_of(pieces)), words)[words.word]
    assert np.allclose(logs, [[plain(t.encode(), lang) for lang in range(2)] for t in texts])


def test_long_pieces_teach(spark):
    """One long word tells the languages apart, in a table whose columns have unusual names."""
    rows = [("the responsibilities", "aa"), ("the telecommunications", "bb")] * 5
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert b"responsibilities" in model.pieces
    docs = spark.createDataFrame([(1, "Responsibilities", "p"), (2, "telecommunications", "q")], "doc_id long, text string, `low text` string")
    assert [(r["low text"], r.lang_pred) for r in predict_languages(docs, model).orderBy("doc_id").collect()] == [("p", "aa"), ("q", "bb")]
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert {r["low text"] for r in score_toxicity(docs, train_toxicity_model(docs, labels)).collect()} == {"p", "q"}
