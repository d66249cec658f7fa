"""Links near-duplicate documents: compressed min-hash registers propose pairs, full shingle sets confirm them.

A sketch has 256 registers of 8 bits: the number of leading zeros of the smallest hash in a bucket
and the bits that follow.  Bands of registers put similar documents into common buckets.  Short texts fill too
few registers for that, so they meet by their rarest shingles, which misses no pair.  In each
bucket all members are first compared with one of them; after that, only sketches of different
components are compared, in blocks, so groups of many copies never expand into all their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carequal.llm.components import connected_components
from carequal.llm.tables import saved
from carequal.llm.textbytes import RangeHash, TextSlice, mix, text_slices, word_ranges

SHINGLE_WORDS = 5
ROUNDS, BUCKETS = 4, 64
BAND_SIZE = 7
BANDS = ROUNDS * BUCKETS // BAND_SIZE
#: Pairs are dropped when their estimated similarity is so many standard deviations below the threshold.
DEVIATIONS = 4
#: Members of a bucket that are compared at once.
BLOCK = 1000
#: Sets up to this size are compared with each other exactly, without registers.
SMALL = 64
#: Shingles are counted in so many groups to tell rare from frequent ones.
COUNTERS = 2**18

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.Generator(np.random.PCG64(7))
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_SEEDS = _RANDOM.integers(1, 2**63, ROUNDS, dtype=np.uint64)
_ORDER = _RANDOM.permutation(ROUNDS * BUCKETS)


def shingle_sets(rows: TextSlice) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data = _LOWER[rows.data]
    starts, ends = word_ranges(data, rows.bounds, _WHITE)
    words = RangeHash(data)(starts, ends)
    first = np.searchsorted(starts, rows.bounds)
    whole = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(whole, np.uint64)
    for k, place in enumerate(_PLACES):
        shingles += words[k : k + whole] * place
    shingles = mix(shingles)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            sets.append(mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(shingles[:0])
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set; empty buckets borrow from the next filled one."""
    sizes = [len(s) for s in sets]
    row = np.repeat(np.arange(len(sets)), sizes) * BUCKETS
    hashes = np.concatenate(sets)
    out = np.zeros((len(sets), BUCKETS, ROUNDS), np.uint8)
    for r, seed in enumerate(_SEEDS):
        value = mix(hashes ^ seed)
        least = np.full(len(sets) * BUCKETS, 2**64 - 1, np.uint64)
        np.minimum.at(least, row + (value & np.uint64(BUCKETS - 1)).astype(np.int64), value | np.uint64(BUCKETS - 1))
        least = least.reshape(-1, BUCKETS)
        part, exponent = np.frexp(least.astype(np.float64))
        register = (np.clip(64 - exponent, 0, 15) * 16 + np.clip(part * 32 - 16, 0, 15).astype(np.int64)).astype(np.uint8)
        place = np.where(least == 2**64 - 1, 4 * BUCKETS, np.arange(BUCKETS))
        place = np.concatenate([place, place + BUCKETS], axis=1)
        place = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :BUCKETS]
        borrowed = np.take_along_axis(register, place % BUCKETS, axis=1)
        out[:, :, r] = borrowed + ((place - np.arange(BUCKETS)) * 37).astype(np.uint8)
    return out.reshape(len(sets), -1)[:, _ORDER]


def look_similar(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether registers allow a Jaccard similarity of ``least``; ``sizes`` are those of the smaller sets.

    The share of equal registers is corrected for those that agree by chance.
    """
    chance = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]))
    for value in range(256):
        chance += (a == value).mean(axis=-1) * (b == value).mean(axis=-1)
    estimate = ((a == b).mean(axis=-1) - chance) / np.maximum(1e-9, 1 - chance)
    draws = ROUNDS * BUCKETS * -np.expm1(-sizes / BUCKETS)
    return estimate >= least - DEVIATIONS * np.sqrt(least * (1 - least) / draws)


def _registers_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), ROUNDS * BUCKETS)


def _shingles_of(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all rows and the row of each."""
    stored = column.to_pylist()
    return np.frombuffer(b"".join(stored), np.uint64), np.repeat(np.arange(len(stored)), [len(s) // 8 for s in stored])


def _small_sets_match(a: pa.Array, b: pa.Array, least: float) -> np.ndarray:
    """Whether the sets in each row of ``a`` and ``b`` have a Jaccard similarity of ``least``."""
    (hashes, row), (others, other_row) = _shingles_of(a), _shingles_of(b)
    hashes, row = np.concatenate([hashes, others]), np.concatenate([row, other_row])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    twice = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    common = np.bincount(row[1:][twice], minlength=len(a))
    return common >= least * (np.bincount(row, minlength=len(a)) - common) - 1e-9


def _may_match(a: pa.Table | pa.RecordBatch, b: pa.Table | pa.RecordBatch, least: float) -> np.ndarray:
    """Whether the sets in each row of ``a`` and ``b`` can be similar; exact where both are small."""
    size_a, size_b = a["size"].to_numpy(), b["size"].to_numpy()
    small = np.maximum(size_a, size_b) <= SMALL
    match = np.zeros(len(small), bool)
    for rows, exact in ((np.flatnonzero(small), True), (np.flatnonzero(~small), False)):
        if len(rows):
            x, y = a.take(pa.array(rows)), b.take(pa.array(rows))
            if exact:
                match[rows] = _small_sets_match(x["shingles"], y["shingles"], least)
            else:
                smaller = np.minimum(size_a, size_b)[rows]
                match[rows] = look_similar(_registers_of(x["sketch"]), _registers_of(y["sketch"]), smaller, least)
    return match


def _rare_shingle_keys(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each small set, as many as two similar sets need to share one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            hashes, _ = _shingles_of(batch.column("shingles"))
            total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["counter", "n"])

    small = sets.where(F.col("size") <= SMALL).select("rep", "shingles")
    counted = small.select("shingles").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    counts = counted.toArrow()  # at most COUNTERS rows
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counts["counter"].to_numpy()] = counts["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, row = _shingles_of(batch.column("shingles"))
            often = shared.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((hashes, often, row))
            size = np.bincount(row, minlength=batch.num_rows)
            place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
            chosen = place <= (size + (-percent * size) // 100)[row]
            reps = batch.column("rep").take(pa.array(row[chosen]))
            yield pa.record_batch([reps, pa.array(hashes[order][chosen].view(np.int64))], names=["rep", "bucket"])

    kind = sets.schema["rep"].dataType.simpleString()
    # Band 0: no earlier bucket has compared these pairs.
    return small.mapInArrow(keys, f"rep {kind}, bucket long").select("rep", F.lit(0).alias("band"), "bucket")


def _band_keys() -> Column:
    """The bucket of each band of ``sketch``."""
    places = F.sequence(F.lit(0), F.lit(BANDS - 1))
    return F.transform(places, lambda i: F.xxhash64(i, F.substring(F.col("sketch"), i * BAND_SIZE + 1, F.lit(BAND_SIZE))))


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            sets = shingle_sets(rows)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            columns = [
                rows.rows.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array([r.tobytes() for r in registers(sets)], pa.binary()),
                pa.array([s.tobytes() if len(s) <= SMALL else b"" for s in sets], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "set_id", "sketch", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_id binary, sketch binary, shingles binary")


def _near_hubs(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs of a bucket's first member with each other one, where their sketches look similar."""
    columns = ["size", "sketch", "shingles"]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (batch.select([f"{c}_{s}" for c in columns]).rename_columns(columns) for s in "ab")
                yield batch.select(["a", "b"]).filter(pa.array(_may_match(a, b, least)))

    pairs = members.where("rep != hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(sets.select(*(F.col(c).alias(f"{c}_{side}") for c in ("rep", *columns))), F.col(side) == F.col(f"rep_{side}"))
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", *(f"{c}_{side}" for side in "ab" for c in columns)).mapInArrow(near, f"a {kind}, b {kind}")


def _near_others(members: DataFrame, components: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs from different components that share a bucket, where their sketches look similar.

    All members are compared with those outside the bucket's largest component, a block with a block.
    """

    def near(table: pa.Table) -> pa.Table:
        left = table["left"].to_numpy()
        x, y = table.filter(pa.array(left)), table.filter(pa.array(~left))
        found = []
        if x.num_rows and y.num_rows:
            rx, ry = _registers_of(x["sketch"]), _registers_of(y["sketch"])
            compared_x, compared_y = (side.select(["size", "sketch", "shingles"]) for side in (x, y))
            size, other = x["size"].to_numpy(), y["size"].to_numpy()
            id_y, part_y, main = y["rep"].to_numpy(), y["component"].to_numpy(), y["main"][0].as_py()
            band = table["band"][0].as_py()
            for k, (rep, part) in enumerate(zip(x["rep"].to_pylist(), x["component"].to_pylist(), strict=True)):
                smaller, larger = np.minimum(size[k], other), np.maximum(size[k], other)
                open_pair = (part_y != part) & ((part_y == main) | (id_y > rep)) & (smaller >= least * larger - 1e-9)
                rows = np.flatnonzero(open_pair)
                same = (ry[rows, : band * BAND_SIZE] == rx[k, : band * BAND_SIZE]).reshape(len(rows), band, BAND_SIZE)
                rows = rows[~same.all(axis=2).any(axis=1)]  # the others were found in an earlier band's bucket
                one = compared_x.take(pa.array(np.full(len(rows), k)))
                rows = rows[_may_match(one, compared_y.take(pa.array(rows)), least)]
                found += [(rep, other_id) for other_id in id_y[rows].tolist()]
        kind = table.schema.field("rep").type
        return pa.table({"a": pa.array([a for a, _ in found], kind), "b": pa.array([b for _, b in found], kind)})

    placed = members.where("members > 2").join(components.withColumnRenamed("node", "rep"), "rep", "left")
    placed = saved(placed.withColumn("component", F.coalesce("component", "rep")), "placed")
    counts = placed.groupBy("bucket", "component").count()
    mixed = counts.groupBy("bucket").agg(
        F.max_by("component", "count").alias("main"), (F.sum("count") - F.max("count")).alias("outside")
    )
    rows = placed.join(mixed.where("outside > 0"), "bucket").join(sets.select("rep", "size", "sketch", "shingles"), "rep")
    blocks = {True: F.ceil(F.col("outside") / BLOCK), False: F.ceil(F.col("members") / BLOCK)}
    sides = []
    for left, side in ((True, rows.where("component != main")), (False, rows)):
        own = F.pmod(F.xxhash64("rep"), blocks[left])
        other = F.explode(F.sequence(F.lit(0), blocks[not left] - 1))
        side = side.withColumns({"left": F.lit(left), "own": own}).withColumn("other", other)
        sides.append(side.withColumn("blocks", F.array(*(("own", "other") if left else ("other", "own")))))
    kind = rows.schema["rep"].dataType.simpleString()
    both = sides[0].unionByName(sides[1]).drop("own", "other", "hub", "members", "outside")
    return both.groupBy("bucket", "blocks").applyInArrow(near, f"a {kind}, b {kind}")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have a Jaccard similarity of at least ``percent``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices([batch], "text_a"):
                a = shingle_sets(rows)
                b = [s for part in text_slices([rows.rows], "text_b") for s in shingle_sets(part)]
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b, strict=True)])
                either = np.array([len(x) + len(y) for x, y in zip(a, b, strict=True)]) - common
                yield rows.rows.select([0, 1]).filter(pa.array(100 * common >= percent * either))

    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def mark_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked when their sets of five-word shingles (lower-case ASCII, split at white
    space) have a Jaccard similarity of at least ``percent``.  ``component_id`` is the smallest id
    that links reach; the row with that id is kept.  A text of fewer words is one shingle.  Null,
    empty and blank texts are linked with nothing.  Rows that repeat an id are judged one by one;
    a row with a null id is kept only if it is linked with nothing.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = saved(_sketches(docs), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = saved(
        filled.groupBy("set_id").agg(
            F.min("doc_id").alias("rep"),
            F.first("n_shingles").alias("size"),
            F.first("sketch").alias("sketch"),
            F.first("shingles").alias("shingles"),
        ),
        "distinct-sets",
    )
    # Smaller sets than these are similar to small ones only, which their rare shingles find.
    banded = sets.where(100 * F.col("size") >= percent * SMALL)
    keyed = banded.select("rep", F.posexplode(_band_keys()).alias("band", "bucket"))
    keyed = keyed.unionByName(_rare_shingle_keys(sets, percent))
    buckets = keyed.groupBy("bucket").agg(F.min("rep").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = saved(keyed.join(buckets, "bucket"), "buckets")
    # Candidates are a steady share of all documents, so their ids are never sent to every executor.
    wanted = members.select(F.col("rep").alias("doc_id")).distinct()
    texts = saved(docs.join(wanted.hint("merge"), "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")

    least = percent / 100
    hubs = saved(_confirmed(_near_hubs(members, sets, least), texts, percent), "links-hubs")
    near_hubs = connected_components(hubs)
    others = saved(_near_others(members, near_hubs, sets, least).distinct(), "near-others")
    links = near_hubs.toDF("a", "b").unionByName(_confirmed(others, texts, percent))

    components = connected_components(links).toDF("rep", "component")
    owners = sets.select("set_id", "rep").join(components, "rep", "left")
    owners = owners.select("set_id", F.coalesce("component", "rep").alias("component_id"))
    found = sketches.join(owners, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
