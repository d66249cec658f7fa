"""Packs tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of windows open.  A piece goes to the window that it fills
best.  When it fits none, the fullest window takes what it still can hold and is emitted.  The
windows left open at the end are few per partition; groups of partitions merge them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carequal.llm.tables import saved

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Name of the special token, whose id follows all others.
SPECIAL = "<|endoftext|>"
#: Partitions whose open windows are merged together.
MERGED_PARTITIONS = 64
_CACHED_WORDS = 300_000
_MERGED_IDS = 1 << 30

PIECES = pa.schema(
    [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())]
    + [("sequence_id", pa.int64()), ("offset", pa.int64()), ("open_in", pa.int64())]
)


class ByteTokenizer:
    """Token ids of whole texts, as little-endian 32-bit bytes.

    The name of the vocabulary's special token stands for that token, also within a text.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._special_id = np.array([len(ranks)], "<u4").tobytes()
        self._words: dict[str, bytes] = {}
        self._double_space = re.compile(r"\s\s").search

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if SPECIAL in text:
            return self._special_id.join(map(self, text.split(SPECIAL)))
        if self._double_space(text):
            return self._encode(text)
        # Without double spaces no token reaches over a single space, so words can be encoded one by one.
        head, *rest = text.split(" ")
        known, found = self._words, [self._encode(head)]
        if len(known) > _CACHED_WORDS:
            known.clear()
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = self._encode(" " + word)
                if len(word) < 64:
                    known[word] = ids
            found.append(ids)
        return b"".join(found)


class Piece(NamedTuple):
    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


class Packer:
    """Best-fit packing with at most ``windows`` open sequences."""

    def __init__(self, length: int, windows: int, least_piece: int):
        self.length, self.windows, self.least_piece = length, windows, least_piece
        self.open: list[tuple[int, list[Piece]]] = []  # free tokens, pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that this completes."""
        while size := piece.size:
            if size >= self.length:
                whole, piece = piece.cut(self.length)
                yield [whole]
                continue
            fitting = [(free, k) for k, (free, _) in enumerate(self.open) if free >= size]
            if fitting:
                free, k = min(fitting)
                self.open[k][1].append(piece)
                self.open[k] = (free - size, self.open[k][1])
                if free == size:
                    yield self.open.pop(k)[1]
                return
            if len(self.open) < self.windows:
                self.open.append((self.length - size, [piece]))
                return
            free, fullest = self.open.pop(min(range(len(self.open)), key=lambda k: self.open[k][0]))
            if free >= self.least_piece:
                part, piece = piece.cut(free)
                fullest.append(part)
            yield fullest

    def merge(self) -> Iterator[list[Piece]]:
        """Pour the open windows into each other, fullest first; only the last sequence stays short."""
        left = sorted(self.open, key=lambda window: window[0])
        self.open, free, target = [], self.length, []
        for piece in (piece for _, pieces in left for piece in pieces):
            while piece.size >= free:
                part, piece = piece.cut(free)
                yield [*target, part]
                free, target = self.length, []
            if piece.ids:
                target.append(piece)
                free -= piece.size
        if target:
            yield target


def _rows(sequences: Iterable[tuple[int, list[Piece], int | None]], id_type: pa.DataType) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(8)]
    for sequence_id, pieces, open_in in sequences:
        offset = 0
        for piece in pieces:
            row = (piece.doc, piece.start, piece.size, piece.ids, piece.doc_tokens, sequence_id, offset, open_in)
            for column, value in zip(columns, row, strict=True):
                column.append(value)
            offset += piece.size
    schema = pa.schema([pa.field("doc_id", id_type), *PIECES])
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack_sequences(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    length: int = 2048,
    open_windows: int = 32,
    least_piece: int = 32,
    end_id: int = 1,
) -> DataFrame:
    """Pack every document's token ids, followed by ``end_id``, into sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a row for each
    piece: ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    A window with fewer than ``least_piece`` free tokens is padded rather than filled with a
    sliver.  Null and empty texts give the end id alone.  A repeated row or id is packed each time
    it occurs, a null id stays null, and an empty table gives no rows.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks_file = os.path.join(folder, "byte_bpe_50k.tiktoken")
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, open_in long"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = ByteTokenizer(ranks_file), Packer(length, open_windows, least_piece)
        part = TaskContext.get().partitionId()
        number, kind, done = part << 32, None, []
        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                for sequence in packer.add(Piece(doc.as_py(), 0, ids, len(ids) // 4)):
                    done.append((number, sequence, None))
                    number += 1
                if len(done) >= 256:
                    yield _rows(done, kind)
                    done = []
        done += [(number + k, pieces, part) for k, (_, pieces) in enumerate(packer.open)]
        if done:
            yield _rows(done, kind)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        packer = Packer(length, open_windows, least_piece)
        windows: dict[int, list[Piece]] = {}
        for row in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            windows.setdefault(row["sequence_id"], []).append(
                Piece(row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
            )
        packer.open = [(length - sum(piece.size for piece in pieces), pieces) for pieces in windows.values()]
        first = (_MERGED_IDS + key[0].as_py()) << 32
        merged = [(first + k, pieces, None) for k, pieces in enumerate(packer.merge())]
        return pa.Table.from_batches([_rows(merged, table.schema.field("doc_id").type)])

    packed = saved(rows.mapInArrow(pack, schema), "packed")
    left = packed.where("open_in is not null")
    merged = left.groupBy(F.floor(F.col("open_in") / MERGED_PARTITIONS)).applyInArrow(merge, schema)
    return packed.where("open_in is null").unionByName(merged).drop("open_in")
