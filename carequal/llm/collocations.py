"""Finds phrases whose words occur together more often than their parts let expect.

Each task turns its texts into blocks of word ids, ranked by how often a word occurs in its block, so
that frequent words have small ids.  Pairs of neighbours then fall into tiles of this id by id
table.  A tile with many pairs is counted in a dense array, where the pair itself is the address;
the others are sorted.  Frequent pairs get ranked ids of their own and are paired with the next
word in the same way, which gives the phrases of three words, and so on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carequal.llm.tables import saved
from carequal.llm.textbytes import RangeHash, text_slices, word_ranges

#: Words of all languages that a task gathers before it counts their phrases.
BLOCK_WORDS = 1 << 20
#: Text handled at once; each byte takes many times its size on the way to words.
SLICE_BYTES = 1 << 20
#: Width of a tile as a power of two, and the share of its cells from which on it is counted densely.
TILE_BITS = 10
DENSE_SHARE = 1 / 16
#: Strings handled at once where each takes far more memory than its text.
ROWS = 1 << 16
#: Bits of the table of frequent phrases that each task holds: 16 MB at most.
MOST_MARK_BITS = 27

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SEPARATORS = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Block(NamedTuple):
    """Words of one language in order.

    ``codes`` are twice the place of each word in ``words``, plus one where a new piece of text starts.
    """

    lang: str
    words: pa.LargeStringArray
    counts: np.ndarray
    codes: np.ndarray


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.LargeStringArray:
    """The byte ranges of ``data``, which follow each other, as strings."""
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    inside = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(inside))


def _hashes(strings: pa.LargeStringArray) -> np.ndarray:
    """A hash of each string; hashing takes many times a string's size, so it is done for some at a time."""
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data, found = np.frombuffer(strings.buffers()[2] or b"", np.uint8), np.empty(len(strings), np.uint64)
    for k in range(0, len(strings), ROWS):
        ends = offsets[k : k + ROWS + 1]
        found[k : k + ROWS] = RangeHash(data[ends[0] : ends[-1]])(ends[:-1] - ends[0], ends[1:] - ends[0])
    return found


def _block(lang: str, words: list[pa.LargeStringArray], starts: list[np.ndarray]) -> Block:
    """Rank the words by falling frequency."""
    coded = pa.chunked_array(words).combine_chunks().dictionary_encode()
    ids = coded.indices.to_numpy()
    counts = np.bincount(ids, minlength=len(coded.dictionary))
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    codes = rank[ids] * 2 + np.concatenate(starts)
    return Block(lang, coded.dictionary.take(order), counts[order], codes)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Gather the words of texts in blocks, one per language for every ``BLOCK_WORDS`` words."""
    words: dict[str, list[pa.LargeStringArray]] = {}
    starts: dict[str, list[np.ndarray]] = {}
    held = 0
    for part in text_slices(batches, "text", SLICE_BYTES):
        data = _LOWER[part.data]
        first, last = word_ranges(data, part.bounds, _SEPARATORS)
        if not len(first):
            continue
        found = _strings(data, first, last)
        document = np.searchsorted(part.bounds, first, "right") - 1
        piece = np.cumsum(_BREAKS[data])[first] + document
        new_piece = np.concatenate([[True], piece[1:] != piece[:-1]])
        langs = part.rows.column(0).dictionary_encode()
        lang_of = langs.indices.to_numpy()[document]
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            own = np.flatnonzero(lang_of == k)
            if len(own):
                words.setdefault(lang, []).append(found.take(pa.array(own)))
                starts.setdefault(lang, []).append(new_piece[own])
        held += len(first)
        if held >= BLOCK_WORDS:
            while words:
                lang, own = words.popitem()
                yield _block(lang, own, starts.pop(lang))
            held = 0
    for lang, own in words.items():
        yield _block(lang, own, starts[lang])


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count equal pairs of ranked ids: each distinct pair's two ids, its count, and each input pair's place among them."""
    side, edge = 1 << TILE_BITS, (int(right.max(initial=0)) >> TILE_BITS) + 1
    tile = (left >> TILE_BITS) * edge + (right >> TILE_BITS)
    sizes = np.bincount(tile)
    place = np.empty(len(left), np.int64)
    lefts, rights, counts, known = [], [], [], 0
    dense = np.flatnonzero(sizes >= side * side * DENSE_SHARE)
    for number in dense:
        own = np.flatnonzero(tile == number)
        cell = (left[own] % side) * side + right[own] % side
        cells = np.bincount(cell, minlength=side * side)
        full = np.flatnonzero(cells)
        address = np.zeros(side * side, np.int64)
        address[full] = np.arange(known, known + len(full))
        place[own] = address[cell]
        lefts.append(number // edge * side + full // side)
        rights.append(number % edge * side + full % side)
        counts.append(cells[full])
        known += len(full)
    own = np.flatnonzero(~np.isin(tile, dense)) if len(dense) else np.arange(len(left))
    width = edge << TILE_BITS
    pair = left[own] * width + right[own]
    order = np.argsort(pair, kind="stable")
    pair = pair[order]
    first = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]])[: len(pair)])
    size = np.diff(np.append(first, len(pair)))
    place[own[order]] = known + np.repeat(np.arange(len(first)), size)
    lefts.append(pair[first] // width)
    rights.append(pair[first] % width)
    counts.append(size)
    return np.concatenate(lefts), np.concatenate(rights), np.concatenate(counts), place


def _phrases(block: Block, marks: list[np.ndarray]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Phrases of one word more than there are ``marks``, and their counts in the block.

    ``marks`` tell, for one word, two words and so on, which phrases may be frequent.  A phrase is
    counted only if it begins and ends with such phrases.
    """
    word, new_piece = block.codes.astype(np.int64) >> 1, (block.codes & 1).astype(bool)
    names, counts, at, phrase = block.words, block.counts, np.arange(len(word)), word
    for extra, mark in enumerate(marks, 1):
        usable = mark[_hashes(names) & np.uint64(len(mark) - 1)]
        held = np.zeros(len(word) + 1, bool)
        held[at] = usable[phrase]
        both = held[at] & held[at + 1] & ~np.append(new_piece, True)[at + 1]
        at, phrase = at[both], phrase[both]
        left, right, counts, place = count_pairs(phrase, word[at + extra])
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        parts = names.take(pa.array(left[order])), block.words.take(pa.array(right[order]))
        names = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
        counts, phrase = counts[order], rank[place]
    return names, counts


def _marks(frequent: DataFrame, rows: int) -> np.ndarray:
    """A table of bits that is true for every frequent phrase, and for few others.

    Its size is bounded, whatever the number of phrases: if they are very many, more phrases are
    counted in vain, but none is missed.
    """
    bits = min(MOST_MARK_BITS, max(16, (16 * rows).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = (_hashes(batch.column(0).cast(pa.large_string())) & np.uint64((1 << bits) - 1)).astype(np.int64)
            yield pa.record_batch([pa.array(place >> 5), pa.array(1 << (place & 31))], ["at", "mask"])

    masks = frequent.select("phrase").mapInArrow(places, "at long, mask long").groupBy("at").agg(F.bit_or("mask").alias("mask"))
    found = masks.toArrow()
    packed = np.zeros(1 << bits - 5, "<u4")
    packed[found["at"].to_numpy()] = found["mask"].to_numpy()
    return packed


def count_phrases(docs: DataFrame, max_words: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all phrases of up to ``max_words`` words that occur ``least`` times in their language.

    Returns ``lang, phrase, n, words`` and each language's number of word occurrences, ``lang, n``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")

    def counted(marks: list[np.ndarray]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(marks)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = [np.unpackbits(packed.view(np.uint8), bitorder="little").view(bool) for packed in shared.value]
            for block in _blocks(batches):
                phrases, n = _phrases(block, tables)
                for k in range(0, len(n), ROWS):
                    part = phrases.slice(k, ROWS).cast(pa.string())
                    lang = pa.array([block.lang]).take(pa.array(np.zeros(len(part), np.int8)))
                    yield pa.record_batch([lang, part, pa.array(n[k : k + ROWS])], ["lang", "phrase", "n"])
                del block, phrases, n
                pa.default_memory_pool().release_unused()  # blocks differ in size, so pools would keep the sum of many

        sums = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase")
        return sums.agg(F.sum("n").alias("n")).withColumn("words", F.lit(len(marks) + 1))

    every_word = saved(counted([]), "words")
    frequent = every_word.where(F.col("n") >= least)
    found, marks = frequent, []
    for _ in range(1, max_words):
        marks.append(_marks(frequent, frequent.count()))
        frequent = saved(counted(marks).where(F.col("n") >= least), "phrases")
        found = found.unionByName(frequent)
    return found, every_word.groupBy("lang").agg(F.sum("n").alias("n"))


def mine_collocations(docs: DataFrame, max_words: int = 3, least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to ``max_words`` words by how firmly their words belong together.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored.  A phrase is cut in two at its
    weakest place; with ``a`` occurrences, and ``l`` and ``r`` of its two parts, it scores a million
    times a * a / (l * r), rounded down.  A phrase is left out if one longer phrase around it has at
    least ``absorbed_percent`` of its occurrences.  Words are split at spaces and tabs and don't
    reach over punctuation or line ends; A-Z count as a-z.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the language's words.  A
    null language is ``und``; null and empty texts have no words, and an empty table gives no rows.
    """
    phrases, totals = count_phrases(docs, max_words, least)
    longer = phrases.where("words > 1").withColumnRenamed("n", "a")
    known = phrases.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("n").alias("_n"))

    def with_count(rows: DataFrame, part: str, name: str) -> DataFrame:
        parts = known.withColumnRenamed("_n", name)
        return rows.join(parts, (rows["lang"] == parts["_lang"]) & (rows[part] == parts["_part"])).drop("_lang", "_part")

    cuts = longer.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("_left"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("_right"),
    )
    cuts = with_count(with_count(cuts, "_left", "l"), "_right", "r")
    exact = "cast({} as decimal(14, 0))".format
    score = F.expr(f"{exact('a')} * {exact('a')} * 1000000 div ({exact('l')} * {exact('r')})")
    weakest = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    inner = longer.where("words > 2").select(
        "lang", "a", F.split("phrase", " ").alias("_words"),
        F.explode(F.expr("flatten(transform(sequence(2, words - 1), size -> transform("
                         "sequence(1, words - size + 1), first -> struct(first, size))))")).alias("_at"),
    ).select("lang", F.expr("array_join(slice(_words, _at.first, _at.size), ' ')").alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("_around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("_around") < absorbed_percent * F.col("a"), F.lit(True))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "at.l", "at.r", "at.score").withColumn("rank", F.row_number().over(best).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
