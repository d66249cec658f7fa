"""Counts tokens under a unigram vocabulary whose piece probabilities come from the documents.

Words share one forward pass over the trie of their prefixes; very long ones are worked out one by one.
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

from carequal.llm.packing import SPLIT
from carequal.llm.segmentation import LONGEST_WORD, HashIndex, PrefixTrie, hashes_of, piece_widths, read_pieces
from carequal.llm.textbytes import RangeHash, TextSlice, text_slices, word_ranges

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Bytes of long words that are worked out at once.
BLOCK = 1 << 18
#: Added to each piece's count, so that unseen ones stay possible.
_SMOOTHING = 0.1
_CACHED_WORDS = 300_000
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


class _Words(NamedTuple):
    """The words of a slice, each with the one space before it, and their documents."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    spaced: np.ndarray


def _words(rows: TextSlice) -> _Words:
    starts, ends = word_ranges(rows.data, rows.bounds, _WHITE)
    doc = np.searchsorted(rows.bounds, starts, "right") - 1
    spaced = (starts > rows.bounds[doc]) & (rows.data[starts - 1] == 32)
    return _Words(starts - spaced, ends, doc, spaced)


def piece_scores(count: int) -> np.ndarray:
    """Log probabilities by rank, for use without a corpus: pieces are taken to follow Zipf's law."""
    weights = 1 / (np.arange(count) + 10.0)
    return np.log(weights / weights.sum())


def learn_piece_scores(docs: DataFrame, tokenizer_dir: str | None = None) -> np.ndarray:
    """Log probabilities of the vocabulary's pieces from how often all ``docs`` have them.

    To be counted, words are cut by the vocabulary's own merges.  One row per piece reaches the driver.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {piece: k for k, piece in enumerate(read_pieces(path))}
        encode = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        total, seen = np.zeros(len(ranks)), {}

        def add() -> None:
            cut = [encode(word.decode()) for word in seen]
            times = np.repeat(np.array(list(seen.values()), np.int64), [len(ids) for ids in cut])
            total[:] += np.bincount(np.array([k for ids in cut for k in ids], np.int64), times, len(total))
            seen.clear()

        for rows in text_slices(batches, "text"):
            words, raw = _words(rows), rows.data.tobytes()
            _, first, times = np.unique(RangeHash(rows.data)(words.starts, words.ends), return_index=True, return_counts=True)
            for a, b, n in zip(words.starts[first].tolist(), words.ends[first].tolist(), times.tolist(), strict=True):
                seen[raw[a:b]] = seen.get(raw[a:b], 0) + n
            if len(seen) > _CACHED_WORDS:
                add()
        if seen:
            add()
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found].astype(np.int64))], names=["piece", "count"])

    counted = docs.select("text").mapInArrow(count, "piece long, count long")
    counts = counted.groupBy("piece").agg(F.sum("count").alias("count")).toArrow()
    weights = np.full(len(read_pieces(path)), _SMOOTHING)
    weights[counts["piece"].to_numpy()] += counts["count"].to_numpy()
    return np.log(weights / weights.sum())


def best_segmentations(trie: PrefixTrie, index: HashIndex, widths: list[int], scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and number of pieces of each word's likeliest segmentation; ties take the shorter last piece."""
    best, count = np.full(trie.most_nodes, -np.inf), np.zeros(trie.most_nodes, np.int64)
    best[0] = 0
    for level in trie.levels(index, widths):
        score, pieces = best[level.nodes], count[level.nodes]  # views: each prefix is worked out once
        for piece, before in level.steps:
            reached = np.where(piece >= 0, best[before] + scores[piece], -np.inf)
            better = reached > score
            score[better] = reached[better]
            pieces[better] = count[before[better]] + 1
    return best[trie.terminals], count[trie.terminals]


def best_long_segmentations(
    hashed: RangeHash, starts: np.ndarray, ends: np.ndarray, index: HashIndex, widths: list[int], scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``best_segmentations`` for words of any length.

    The states of all words, one more than bytes for each, are worked out block by block; each block
    goes on from the last states of the one before.
    """
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    last = first + sizes - 1
    score, pieces = np.zeros(len(starts)), np.zeros(len(starts), np.int64)
    best: list[float] = []
    count: list[int] = []
    for begin in range(0, int(sizes.sum()), BLOCK):
        state = np.arange(begin, min(begin + BLOCK, int(sizes.sum())))
        word = np.searchsorted(first, state, "right") - 1
        depth = state - first[word]
        end = starts[word] + depth
        steps = []
        for width in widths:
            deep = np.flatnonzero(depth >= width)
            piece = index(hashed(end[deep] - width, end[deep]))
            steps.append(np.stack([state[deep], np.full(len(deep), width), piece])[:, piece >= 0])
        to, width, piece = np.concatenate(steps, axis=1)
        order = np.lexsort((width, to))
        base = begin - len(best)
        best += np.where(depth > 0, -np.inf, 0.0).tolist()
        count += [0] * len(state)
        to, before = (to - base)[order], (to - width - base)[order]
        for k, j, gain in zip(to.tolist(), before.tolist(), scores[piece[order]].tolist(), strict=True):
            if best[j] + gain > best[k]:
                best[k], count[k] = best[j] + gain, count[j] + 1
        done = np.flatnonzero((last >= begin) & (last <= state[-1]))
        score[done] = [best[k] for k in (last[done] - base).tolist()]
        pieces[done] = [count[k] for k in (last[done] - base).tolist()]
        best, count = best[-widths[-1] :], count[-widths[-1] :]
    return score, pieces


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None, scores: np.ndarray | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``log_probability`` for each row of ``docs``.

    A word is a run without white space, with the one space before it.  Its tokens are the pieces
    of its likeliest segmentation under ``scores``, the pieces' log probabilities from
    ``learn_piece_scores``; without them, ``piece_scores`` guesses from the ranks.  Other white space
    counts one token a byte.  Null and empty texts have no tokens; repeated rows are counted each time.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = read_pieces(path)
        index, widths = HashIndex(hashes_of(pieces)), piece_widths(pieces)
        scores = piece_scores(len(pieces)) if shared.value is None else shared.value
        for rows in text_slices(batches, "text"):
            data, n = rows.data, rows.rows.num_rows
            starts, ends, doc, spaced = _words(rows)
            white = np.diff(np.concatenate([[0], np.cumsum(_WHITE[data])])[rows.bounds])
            white = white - np.bincount(doc, spaced, n).astype(np.int64)
            hashed = RangeHash(data)
            _, first, word = np.unique(hashed(starts, ends), return_index=True, return_inverse=True)
            begin, end = starts[first], ends[first]
            score, tokens = np.zeros(len(first)), np.zeros(len(first), np.int64)
            long = end - begin > LONGEST_WORD
            trie = PrefixTrie(data, begin[~long], end[~long])
            score[~long], tokens[~long] = best_segmentations(trie, index, widths, scores)
            score[long], tokens[long] = best_long_segmentations(hashed, begin[long], end[long], index, widths, scores)
            columns = [
                rows.rows.column(0),
                pa.array(np.bincount(doc, minlength=n).astype(np.int64)),
                pa.array(np.bincount(doc, tokens[word], n).astype(np.int64) + white),
                pa.array(np.bincount(doc, score[word], n).astype(np.float64)),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "n_tokens", "log_probability"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_tokens long, log_probability double"
    return docs.select("doc_id", "text").mapInArrow(count, schema)
