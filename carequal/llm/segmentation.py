"""Dynamic programming over all segmentations of words into vocabulary pieces, shared by common prefixes."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from carequal.llm.textbytes import RangeHash

#: Longer words don't go into a trie whole.
LONGEST_WORD = 64


def read_pieces(ranks_file: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary in the order of their ranks."""
    with open(ranks_file, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    return [piece for _, piece in ranked]


def piece_widths(pieces: list[bytes]) -> list[int]:
    """The lengths, in rising order, of the pieces that a word can have: without white space, but for one space in front."""
    return sorted({len(piece) for piece in pieces if piece and len((b"x" + piece.removeprefix(b" ") + b"x").split()) == 1})


def hashes_of(strings: list[bytes]) -> np.ndarray:
    ends = np.cumsum([0, *map(len, strings)])
    return RangeHash(np.frombuffer(b"".join(strings), np.uint8))(ends[:-1], ends[1:])


class HashIndex:
    """Places of 64-bit hashes in a list, looked up for whole arrays at once."""

    def __init__(self, hashes: np.ndarray):
        self._bits = np.uint64(64 - max(8, int(4 * len(hashes)).bit_length()))
        self._tables: list[tuple[np.uint64, np.ndarray, np.ndarray]] = []
        left, turn = np.arange(len(hashes)), 1
        while len(left):
            factor = np.uint64(0x9E3779B97F4A7C15 * turn % 2**64 | 1)
            places = np.full(1 << int(64 - self._bits), -1, np.int64)
            places[self._slots(hashes[left], factor)] = left  # the last of those that meet in a slot stays
            self._tables.append((factor, np.where(places >= 0, hashes[places], 0), places))
            left = left[places[self._slots(hashes[left], factor)] != left]
            turn += 2

    def _slots(self, hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
        return ((hashes * factor) >> self._bits).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), -1, np.int64)
        for factor, keys, places in self._tables:
            slots = self._slots(hashes, factor)
            found = np.where(keys[slots] == hashes, places[slots], found)
        return found


class Level(NamedTuple):
    """New prefixes of one length: their nodes, and for each last piece its id and the node before it."""

    nodes: slice
    steps: list[tuple[np.ndarray, np.ndarray]]


class PrefixTrie:
    """The trie of some words; node 0 is the empty prefix."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        raw, self._hash = data.tobytes(), RangeHash(data)
        words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        self._order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
        self._starts, self._sizes = starts[self._order], (ends - starts)[self._order]
        self.most_nodes = 1 + int(self._sizes.sum())
        self.terminals = np.zeros(len(words), np.int64)

    def levels(self, pieces: HashIndex, widths: Sequence[int]) -> Iterator[Level]:
        """Prefixes from short to long; fills ``terminals``, the node of each whole word.

        ``widths`` are the lengths of pieces to try, in rising order.
        """
        widest = widths[-1]
        at, free = [np.zeros(len(self._order), np.int64)], 1
        for depth in range(1, int(self._sizes.max(initial=0)) + 1):
            active = np.flatnonzero(self._sizes >= depth)
            begin = self._starts[active]
            prefix = self._hash(begin, begin + depth)
            new = np.ones(len(active), bool)
            new[1:] = prefix[1:] != prefix[:-1]
            nodes = np.zeros(len(self._order), np.int64)
            nodes[active] = free + np.cumsum(new) - 1
            owners, end = active[new], begin[new] + depth
            steps = [(pieces(self._hash(end - k, end)), at[-k][owners]) for k in widths if k <= depth]
            yield Level(slice(free, free + len(owners)), steps)
            free += len(owners)
            at = [*at[1 - widest :], nodes] if widest > 1 else [nodes]
            ended = active[self._sizes[active] == depth]
            self.terminals[self._order[ended]] = nodes[ended]
