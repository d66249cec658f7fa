"""Removes passages that occur more than once, found by sorting suffixes.

Every string of ``LENGTH`` bytes has an anchor: its block of ``BLOCK_BYTES`` bytes with the least
hash, which depends on its content alone.  Consecutive strings with one anchor, at most
``LONGEST_RUN`` of them, form a run, led by a token: the hash of the bytes that they all share.
Equal strings therefore meet at equal tokens, and only strings whose token recurs need sorting; a
line shorter than the shared bytes gives no common token, however often it occurs.  Runs that recur
as a whole are repeated throughout.  The strings of the other runs are partitioned by sampled
ranges of their token, sorted in each partition by multikey quicksort, and compared with their
neighbours.  Tokens at the edge of a sorted block are compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carequal.llm.tables import saved
from carequal.llm.textbytes import RangeHash, TextSlice, text_slices

LENGTH = 200
BLOCK_BYTES = 24
#: Strings of a run share at least ``LENGTH - LONGEST_RUN + 1`` bytes.
LONGEST_RUN = 45
#: Strings that are sorted at once.
BLOCK = 100_000
_POSITION_BITS = np.uint64(34)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, from running minima of blocks."""
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[: len(values) - width + 1], after[width - 1 : len(values)])


def token_runs(rows: TextSlice) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings with one leading token: token, content hash, document, first and last start."""
    if len(rows.data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    hashed = RangeHash(rows.data)
    blocks = hashed.every(BLOCK_BYTES)
    keys = (blocks >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(blocks), dtype=np.uint64)
    least = _sliding_least(keys, LENGTH - BLOCK_BYTES + 1)
    anchor = (least & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    part = (anchor - np.arange(len(anchor))) // LONGEST_RUN
    doc = np.repeat(np.arange(len(rows.bounds) - 1), np.diff(rows.bounds))
    anchor[doc[: len(anchor)] != doc[LENGTH - 1 :]] = -1  # strings don't cross documents
    first = np.flatnonzero((np.diff(anchor, prepend=-2) != 0) | (np.diff(part, prepend=-1) != 0))
    last = np.append(first[1:], len(anchor)) - 1
    real = anchor[first] >= 0
    first, last = first[real], last[real]
    begin = rows.bounds[doc[first]]
    # A run can be cut short by its neighbours, so the shared bytes follow from the anchor alone.
    nearest = part[first] * LONGEST_RUN
    farthest = np.minimum(nearest + LONGEST_RUN - 1, LENGTH - BLOCK_BYTES)
    token = hashed(anchor[first] - nearest, anchor[first] - farthest + LENGTH)
    content = hashed(first, last + LENGTH)
    return token.view(np.int64), content.view(np.int64), doc[first], first - begin, last - begin


def multikey_sort(words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings, given as rows of big-endian words, within groups.

    Returns their order and whether each equals the one before it.  Each round orders only
    strings that are still tied, by their next word.
    """
    order = np.argsort(groups, kind="stable")
    same = np.append(False, groups[order][1:] == groups[order][:-1])
    for word in words.T:
        tied = np.flatnonzero(same | np.append(same[1:], False))
        if not len(tied):
            break
        part = np.cumsum(~same[tied])
        rows = order[tied]
        rows = rows[np.lexsort((word[rows], part))]
        order[tied] = rows
        same[tied] &= np.append(False, word[rows][1:] == word[rows][:-1])
    return order, same


def _sorted_blocks(rows: DataFrame) -> DataFrame:
    """Ranges of strings that recur in their block and, with a ``string`` hash, strings to compare across blocks."""

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        texts = table["content"].to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        counts = sizes - LENGTH + 1
        run = np.repeat(np.arange(len(texts)), counts)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (np.cumsum(sizes) - sizes)[run] + offset
        windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
        words = np.ascontiguousarray(windows).view(">u8").astype(np.uint64)
        token = table["token"].to_numpy()
        order, same = multikey_sort(words, token[run])
        repeated = np.zeros(len(run), bool)
        repeated[order] = same | np.append(same[1:], False)
        begin = np.flatnonzero(repeated & ~np.append(False, repeated[:-1] & (run[1:] == run[:-1])))
        end = np.flatnonzero(repeated & ~np.append(repeated[1:] & (run[1:] == run[:-1]), False))
        edge = (token == token[0]) | (token == token[-1])
        open_strings = np.sort(order[~same & edge[run[order]]])  # one of each that another block may have too
        first, last = np.concatenate([begin, open_strings]), np.concatenate([end, open_strings])
        start, own = table["first"].to_numpy(), np.arange(len(first)) < len(begin)
        string = RangeHash(data)(at[first], at[first] + LENGTH).view(np.int64)
        return pa.record_batch(
            [
                table["doc_id"].combine_chunks().take(pa.array(run[first])),
                pa.array(start[run[first]] + offset[first]),
                pa.array(start[run[last]] + offset[last] + LENGTH),
                pa.array(repeated[first]),
                pa.array(token[run[first]]),
                pa.array(string, mask=own),
            ],
            names=["doc_id", "start", "end", "repeated", "token", "string"],
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, strings = [], 0
        for batch in batches:
            sizes = np.cumsum(batch.column("last").to_numpy() - batch.column("first").to_numpy() + 1)
            begin = 0
            while begin < batch.num_rows:
                done = sizes[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(sizes, done + BLOCK - strings, "right")))
                waiting.append(batch.slice(begin, end - begin))
                strings += int(sizes[end - 1] - done)
                if strings >= BLOCK or end < batch.num_rows:
                    yield block(waiting)
                    waiting, strings = [], 0
                begin = end
        if waiting:
            yield block(waiting)

    kind = rows.schema["doc_id"].dataType.simpleString()
    ranges = rows.repartitionByRange("token", "run").sortWithinPartitions("token", "run")
    return ranges.select("doc_id", "first", "last", "token", "content").mapInArrow(
        sort, f"doc_id {kind}, start long, end long, repeated boolean, token long, string long"
    )


def _runs(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            token, run, doc, first, last = token_runs(rows)
            columns = [pa.array(token), pa.array(run), rows.rows.column(0).take(pa.array(doc)), pa.array(first), pa.array(last)]
            yield pa.record_batch(columns, names=["token", "run", "doc_id", "first", "last"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"token long, run long, doc_id {kind}, first long, last long")


def _contents(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of runs, read from their documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("doc_id", "token", "run", "first", "last", "content")}
            for doc, text, wanted in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                raw = text.encode()
                for run in wanted:
                    for name, value in run.items():
                        out[name].append(value)
                    out["doc_id"].append(doc)
                    out["content"].append(raw[run["first"] : run["last"] + LENGTH])
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 4, pa.binary()]
            yield pa.record_batch([pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True)], names=list(out))

    by_doc = runs.groupBy("doc_id").agg(F.collect_list(F.struct("token", "run", "first", "last")).alias("runs"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, token long, run long, first long, last long, content binary"
    return docs.join(by_doc.hint("merge"), "doc_id").select("doc_id", "text", "runs").mapInArrow(cut, schema)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte ranges whose strings of 200 bytes also start elsewhere; they may overlap."""
    runs = _runs(docs)
    tokens = runs.groupBy("token").count().where("count > 1").select("token")
    recurring = saved(runs.join(tokens, "token", "left_semi"), "recurring-runs")
    distinct = saved(
        recurring.groupBy("token", "run").agg(
            F.count("*").alias("times"), F.min(F.struct("doc_id", "first", "last")).alias("place")
        ),
        "distinct-runs",
    )
    whole = recurring.join(distinct.where("times > 1").select("token", "run"), ["token", "run"], "left_semi")
    whole = whole.select("doc_id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    mixed = distinct.groupBy("token").count().where("count > 1").select("token")
    partly = distinct.join(mixed, "token", "left_semi").select("token", "run", "place.*")
    strings = saved(_sorted_blocks(saved(_contents(docs, partly), "run-contents")), "sorted-strings")
    across = strings.where("string is not null")
    common = across.groupBy("token", "string").count().where("count > 1").drop("count")
    found = across.where("not repeated").join(common, ["token", "string"], "left_semi")
    for part in (strings.where("repeated"), found):
        whole = whole.unionByName(part.select("doc_id", "start", "end"))
    return whole


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` and ``kept`` for each row of ``docs``.

    A byte is removed when a string of 200 bytes that covers it also starts anywhere else, in the
    same document or another.  ``removed`` lists the maximal removed ranges of the UTF-8 text;
    ``kept`` is the rest of its bytes.  Null texts are empty.  Repeated rows are copies of each
    other; rows that share an id are cleaned by the ranges found in any of them, and rows without
    an id are returned whole.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where("doc_id is not null")
    ranges = repeated_ranges(known).groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    by_doc = ranges.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                raw, spans, left, upto = text.encode(), [], [], 0
                for found in ranges or []:
                    if found["start"] >= len(raw):
                        continue
                    if spans and found["start"] <= upto:
                        upto = spans[-1]["end"] = min(len(raw), max(upto, found["end"]))
                    else:
                        left.append(raw[upto : found["start"]])
                        upto = min(len(raw), found["end"])
                        spans.append({"start": found["start"], "end": upto})
                left.append(raw[upto:])
                sizes.append(len(raw))
                removed.append(spans)
                kept.append(b"".join(left))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    joined = docs.join(by_doc.hint("merge"), "doc_id", "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(clean, schema)
