"""Predicts languages from the probability of a text's words, summed over all their segmentations.

Each language has unigram probabilities for the pieces of a fixed public vocabulary.  The forward
algorithm adds up every way to cut a word into pieces, so no single segmentation has to be right.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from carequal.llm.packing import SPLIT
from carequal.llm.segmentation import LONGEST_WORD, HashIndex, PrefixTrie, hashes_of, read_pieces
from carequal.llm.textbytes import RangeHash, TextSlice, text_slices, word_ranges

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
_SMOOTHING = 0.1
#: Bytes of a long word that are looked up at once.
_BLOCK = 1 << 16
#: States that fall below this are scaled up.
_SMALL = 1e-100
_NOT_LETTERS = np.ones(256, bool)
_NOT_LETTERS[[*range(97, 123), *range(128, 256)]] = False


class LanguageModel(NamedTuple):
    """Learned languages and the probability of each piece (row) in each (column)."""

    languages: list[str]
    pieces: list[bytes]
    probabilities: np.ndarray


class _Words(NamedTuple):
    """The distinct words of a slice; ``word`` and ``doc`` have an entry for each word in the text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word: np.ndarray
    doc: np.ndarray


def _words(rows: TextSlice) -> _Words:
    starts, ends = word_ranges(rows.data, rows.bounds, _NOT_LETTERS)
    _, first, word = np.unique(RangeHash(rows.data)(starts, ends), return_index=True, return_inverse=True)
    doc = np.searchsorted(rows.bounds, starts, "right") - 1
    return _Words(rows.data, starts[first], ends[first], word, doc)


def _in_words(piece: bytes) -> bytes:
    """The piece without the space before a word; empty if no word can hold it."""
    bare = piece.removeprefix(b" ")
    return b"" if _NOT_LETTERS[np.frombuffer(bare, np.uint8)].any() else bare


def train_language_model(docs: DataFrame, tokenizer_dir: str | None = None) -> LanguageModel:
    """Learn piece probabilities from all rows of ``docs`` with ``text`` and ``lang``.

    Words are cut by the vocabulary's own merges to count pieces.  Rows with a null in either
    column teach nothing.  The counts that reach the driver are at most languages times pieces.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = read_pieces(path)
        ranks = {piece: k for k, piece in enumerate(pieces)}
        encode = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        totals: dict[str, np.ndarray] = {}
        for rows in text_slices(batches, "text", lower=True):
            langs, words = rows.rows.column(1).to_pylist(), _words(rows)
            raw = words.data.tobytes()
            spoken = [
                np.array(encode(" " + raw[a:b].decode("utf-8", "ignore")), np.int64)
                for a, b in zip(words.starts.tolist(), words.ends.tolist(), strict=True)
            ]
            sizes, ids = np.array([len(s) for s in spoken]), np.concatenate([np.zeros(0, np.int64), *spoken])
            lang_of = np.array([sorted(set(langs)).index(lang) for lang in langs])[words.doc]
            for k, lang in enumerate(sorted(set(langs))):
                times = np.bincount(words.word[lang_of == k], minlength=len(spoken))
                found = np.bincount(ids, np.repeat(times, sizes), len(pieces))
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            seen = np.flatnonzero(found)
            yield pa.record_batch(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen].astype(np.int64))],
                names=["lang", "piece", "count"],
            )

    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    counted = rows.mapInArrow(count, "lang string, piece long, count long")
    counts = counted.groupBy("lang", "piece").agg(F.sum("count").alias("count")).toArrow()
    ranked = read_pieces(path)
    pieces = sorted({_in_words(piece) for piece in ranked} - {b""})
    place = {piece: k for k, piece in enumerate(pieces)}
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(pieces), len(languages)), _SMOOTHING)
    for lang, piece, n in zip(*(counts[c].to_pylist() for c in ("lang", "piece", "count")), strict=True):
        if _in_words(ranked[piece]):
            table[place[_in_words(ranked[piece])], languages.index(lang)] += n
    return LanguageModel(languages, pieces, table / table.sum(axis=0, keepdims=True))


def _short_words(model: LanguageModel, index: HashIndex, widths: list[int], trie: PrefixTrie) -> np.ndarray:
    """Log probabilities of a trie's words; each prefix is worked out once."""
    forward = np.zeros((trie.most_nodes, len(model.languages)))
    forward[0] = 1
    chances = np.vstack([model.probabilities, np.zeros(len(model.languages))])  # the last row: not a piece
    for level in trie.levels(index, widths):
        for piece, before in level.steps:
            known = np.flatnonzero(piece >= 0)
            forward[level.nodes.start + known] += forward[before[known]] * chances[piece[known]]
    return np.log(np.maximum(forward[trie.terminals], 1e-300))


def _long_word(model: LanguageModel, index: HashIndex, widths: list[int], hashed: RangeHash, start: int, end: int) -> np.ndarray:
    """Log probabilities of one word of any length, such as a text without spaces.

    Only the states that the widest piece can reach back to are kept, scaled up as they get small.
    """
    widest = widths[-1]
    states, scale = np.zeros((widest, len(model.languages))), np.zeros(len(model.languages))
    states[0] = 1
    for begin in range(0, end - start, _BLOCK):
        depths = np.arange(begin + 1, min(begin + _BLOCK, end - start) + 1)
        steps = []
        for width in widths:
            deep = depths[depths >= width]
            piece = index(hashed(start + deep - width, start + deep))
            steps.append(np.stack([deep, deep - width, piece])[:, piece >= 0])
        to, before, piece = np.concatenate(steps, axis=1)
        order = np.argsort(to, kind="stable")
        before, piece = before[order] % widest, piece[order]
        cuts = np.searchsorted(to[order], [*depths, depths[-1] + 1]).tolist()
        for depth, a, b in zip(depths.tolist(), cuts, cuts[1:], strict=False):
            state = (states[before[a:b]] * model.probabilities[piece[a:b]]).sum(axis=0)
            states[depth % widest] = state
            if state.min() < _SMALL:
                grow = np.where(state < _SMALL, 1 / _SMALL, 1.0)
                states *= grow
                scale -= np.log(grow)
    return np.log(states[(end - start) % widest]) + scale


def word_log_probabilities(model: LanguageModel, index: HashIndex, words: _Words) -> np.ndarray:
    """Of each distinct word in each language, over all segmentations."""
    widths = sorted(set(map(len, model.pieces)))
    long = words.ends - words.starts > LONGEST_WORD
    logs = np.zeros((len(long), len(model.languages)))
    logs[~long] = _short_words(model, index, widths, PrefixTrie(words.data, words.starts[~long], words.ends[~long]))
    if long.any():
        hashed = RangeHash(words.data)
        for k in np.flatnonzero(long).tolist():
            logs[k] = _long_word(model, index, widths, hashed, int(words.starts[k]), int(words.ends[k]))
    return logs


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1) for each row, judged by ``text`` alone.

    The score is the posterior of the predicted language, with the evidence of n words weighed as
    that of the square root of n, since words of one text aren't independent.  Ties go to the first
    language by name.  A null text, or one without letters, gives ``und`` and 0, as does a model
    without languages.  Columns of ``docs`` named like a result are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most the vocabulary's size for each language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        index = HashIndex(hashes_of(model.pieces))
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for rows in text_slices([batch], "text", lower=True):
                words, n = _words(rows), rows.rows.num_rows
                best, score = np.full(n, len(model.languages)), np.zeros(n)
                if len(words.word) and model.languages:
                    logs = word_log_probabilities(model, index, words)[words.word]
                    total = np.stack([np.bincount(words.doc, column, n) for column in logs.T], axis=1)
                    count = np.bincount(words.doc, minlength=n)
                    chance = np.exp((total - total.max(axis=1, keepdims=True)) / np.sqrt(np.maximum(count, 1))[:, None])
                    ascii_letters = np.bincount(words.doc, rows.data[words.starts[words.word]] < 128, n) > 0
                    texts = rows.rows.column("text")
                    spoken = [a or any(map(str.isalpha, texts[k].as_py() or "")) for k, a in enumerate(ascii_letters.tolist())]
                    best = np.where(spoken, total.argmax(axis=1), best)
                    score = np.where(spoken, chance.max(axis=1) / chance.sum(axis=1), 0.0)
                yield rows.rows.append_column("lang_pred", pa.array(names[best].tolist(), pa.string())).append_column(
                    "lang_score", pa.array(score, pa.float64())
                )

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return docs.mapInArrow(predict, schema)
