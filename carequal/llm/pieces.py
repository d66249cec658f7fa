"""Encodes text into the pieces of a merge-type (BPE) vocabulary, exactly and without replaying all merges.

Merging ends in the only split of a text in which any two neighbouring pieces stay apart when they
are merged again on their own.  So each text is read from left to right: an Aho-Corasick automaton
finds the vocabulary's pieces at every place, the longest that is compatible with the piece before
it is taken, and a place from which nothing fits is marked in a bit field and never tried again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from carequal.llm.textbytes import text_slices

SPACE = "▁"
#: Letters, single digits or other characters, each with the spaces before them.  Vocabularies seldom mix
#: these in one piece; raised digits count as other characters, since a piece may join them to a full stop.
_PARTS = re.compile(rf"{SPACE}*[^\W\d_¹²³]+|{SPACE}*\d|{SPACE}*(?:[^\w{SPACE}]|[_¹²³])+|{SPACE}+")
#: Newer and as many older results are remembered for the next time; longer texts aren't worth it.
_KEPT, _KEPT_LENGTH = 260_000, 64


class _Remembered(dict):
    """Results of a function by its argument, a text."""

    def __init__(self, function: Callable):
        self._function = function
        self._older: dict[str, object] = {}

    def __missing__(self, argument: str) -> object:
        result = self._older.get(argument)
        if result is None:
            result = self._function(argument)
        if len(argument) < _KEPT_LENGTH:
            if len(self) >= _KEPT:
                self._older = dict(self)
                self.clear()
            self[argument] = result
        return result


class PieceEncoder:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = (self.model.is_byte, self.model.is_control, self.model.is_unknown)
        usable = [i for i in range(self.model.vocab_size()) if not any(kind(i) for kind in special)]
        self._ids = {self.model.id_to_piece(i): i for i in usable}
        self._scores = {piece: self.model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._end = np.array([self.model.eos_id()], np.int32).tobytes()
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, len(piece))
        self._automaton.make_automaton()
        # If every piece lies within one part, no merge reaches from one part of a text into the next.
        self._in_parts = all(map(_PARTS.fullmatch, self._ids))
        self._compatible = _Remembered(self.compatible)
        self._known = _Remembered(lambda part: array("i", self.ids(self.split(part))).tobytes())

    def _score(self, pair: list[str]) -> float:
        return self._scores.get("".join(pair), -inf) if len(pair) == 2 else -inf

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, the best score and then the leftmost first, until nothing is left to merge."""
        parts = list(text)
        scores = [self._scores.get(text[k : k + 2], -inf) for k in range(len(text))]  # of each part with the next
        scores[-1:] = [-inf]
        while (best := max(scores, default=-inf)) > -inf:
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            scores[k : k + 2] = [self._score(parts[k : k + 2])]
            if k:
                scores[k - 1] = self._score(parts[k - 1 : k + 1])
        return parts

    def compatible(self, pair: str) -> bool:
        """Whether merging the text of two pieces, given with a blank between them, yields them again.

        The first one is empty at the start of a text.
        """
        return self.merge(pair.replace(" ", "")) == pair.lstrip(" ").split(" ")

    def split(self, text: str) -> list[str]:
        """The pieces of a normalised text.  A character outside the vocabulary is a piece of its own."""
        lengths = [[1] for _ in text]  # of the pieces that start at each place, the longest last
        for last, length in self._automaton.iter(text):
            lengths[last + 1 - length].append(length)
        failed = bytearray(len(text) // 8 + 1)
        pieces, at = [""], 0
        while at < len(text):
            before, left = pieces[-1], lengths[at]
            while left:
                end = at + left.pop()
                if failed[end >> 3] >> (end & 7) & 1:
                    continue
                if self._compatible[f"{before} {text[at:end]}"]:
                    pieces.append(text[at:end])
                    at = end
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(pieces.pop())
        return pieces[1:]

    def ids(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character outside the vocabulary is written as its UTF-8 bytes."""
        found: list[int] = []
        for piece in pieces:
            found += [self._ids[piece]] if piece in self._ids else [self._bytes[byte] for byte in piece.encode()]
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text followed by the end id, as 32-bit integers."""
        text = self.model.normalize(text)
        parts = _PARTS.findall(text) if self._in_parts else [text]
        return b"".join(map(self._known.__getitem__, parts)) + self._end

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@cache
def _encoder(model_file: str) -> PieceEncoder:
    """One encoder per worker, which keeps what it has learned from earlier tasks."""
    return PieceEncoder(model_file)


def _model_file(given: str | None) -> str:
    return given or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token ids of every whole text, ending with the vocabulary's end id: ``doc_id, ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text has the
    end id alone.  Each row gives one row, also a repeated one or one without an id.
    """
    model_file = _model_file(model_file)
    rows = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for part in text_slices(batches, "text"):
            found = [encoder.encode(text or "") for text in part.rows.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(found), np.int32))
            yield pa.record_batch([part.rows.column(0), ids], ["doc_id", "ids"])

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(tokens: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add the ``text`` that each row's ``ids`` stand for; null ids give an empty text."""
    model_file = _model_file(model_file)
    tokens = tokens.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [encoder.decode(row.values.to_pylist() if row.is_valid else []) for row in ids]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{fields}, text string")
