"""A Merkle manifest: one digest for a whole dataset, from which any single row can be proved unchanged.

The documents of each language are the leaves of a tree in which every eight neighbours are hashed
into their parent; the languages' roots are in turn the leaves of one tree over all.  To prove its
leaves, a run of neighbours needs only the digests that it cannot derive itself, the siblings of its
own ancestors.  It fetches them once, derives every node that its leaves share, and writes out each
leaf's own proof from those.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carequal.llm.tables import saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A run of neighbouring leaves is the subtree below one node of this level.
RUN_LEVEL = 4
#: Nodes hashed into one parent, as a power of two.
FAN_BITS = 3
FAN_OUT = 1 << FAN_BITS
RUN_BITS = FAN_BITS * RUN_LEVEL

PROOF = "array<struct<before: string, after: string>>"
NODES = "tree string, level int, position long, size long, digest string"


class Forest(NamedTuple):
    """Trees by name: ``leaves`` (``tree, position, size, digest`` and more) and the ``nodes`` above them."""

    leaves: DataFrame
    nodes: DataFrame


class Manifest(NamedTuple):
    """The trees of all languages, and the tree over their roots."""

    languages: Forest
    dataset: Forest


def row_digest(fields: Iterable[str] = FIELDS) -> Column:
    """SHA-256 of a row: each field as ``-`` if null, else its length in bytes, a colon and its text."""

    def framed(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted in ranges of tree and order, so a tree with most of the rows spreads over many
    tasks; only the counts of each range are added up per tree.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = saved(ranges.withColumn("_place", F.monotonically_increasing_id()), "leaves").withColumn(
        "_range", F.shiftright("_place", 33)
    )
    counts = placed.groupBy("tree", "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("tree")
    so_far = F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")
    starts = counts.select("tree", "_range", (so_far - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return placed.join(starts, ["tree", "_range"]).select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias("position"), "size"
    )


def _parents(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[k : k + FAN_OUT]).encode()).hexdigest() for k in range(0, len(digests), FAN_OUT)]


def _above(size: int) -> int:
    return -(-size // FAN_OUT)


def _climb(key: tuple, table: pa.Table) -> pa.Table:
    """The nodes of the next levels above one run of neighbours."""
    table = table.sort_by("position")
    digests, row = table["digest"].to_pylist(), table.slice(0, 1).to_pylist()[0]
    level, position, size, found = row["level"], row["position"], row["size"], []
    for _ in range(RUN_LEVEL):
        if size == 1:
            break
        digests, level, position, size = _parents(digests), level + 1, position >> FAN_BITS, _above(size)
        found += [(row["tree"], level, position + k, size, digest) for k, digest in enumerate(digests)]
    schema = pa.schema([table.schema.field(name) for name in ("tree", "level", "position", "size", "digest")])
    return pa.table([pa.array(column, f.type) for column, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)


def _grown(leaves: DataFrame) -> Forest:
    """Hash the leaves of every tree up to its root, ``RUN_LEVEL`` levels in each pass."""
    row = leaves.select("tree", F.lit(0).alias("level"), "position", "size", "digest")
    widest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = []
    while widest > 1:
        run = F.shiftright("position", RUN_BITS).alias("run")
        above = saved(row.where("size > 1").groupBy("tree", run).applyInArrow(_climb, NODES), "nodes")
        nodes.append(above)
        row = above.where(F.col("level") == RUN_LEVEL * len(nodes))
        widest = -(-widest >> RUN_BITS)
    stored = leaves.sparkSession.createDataFrame([], NODES)
    for above in nodes:
        stored = stored.unionByName(above)
    return Forest(leaves, stored)


def build_manifest(docs: DataFrame, fields: Iterable[str] = FIELDS) -> Manifest:
    """Hash every row of ``docs`` into the manifest's trees.

    ``docs`` needs ``doc_id``, ``lang`` and the ``fields``; other columns are ignored.  Rows without
    a language form a tree of their own.  Repeated ids and rows are leaves of their own, in order of
    their digests.  An empty table gives a manifest without trees.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    digests = docs.select("doc_id", tree.alias("tree"), row_digest(fields).alias("digest"))
    languages = _grown(_ranked(saved(digests, "digests"), "doc_id", "digest"))
    roots = languages.nodes.where("size = 1").select("tree", "digest").unionByName(
        languages.leaves.where("size = 1").select("tree", "digest")
    )
    over_all = saved(roots.select(F.lit("all").alias("tree"), F.col("tree").alias("language"), "digest"), "roots")
    return Manifest(languages, _grown(_ranked(over_all, "language")))


def _siblings_above(forest: Forest) -> DataFrame:
    """For each run, the siblings of its ancestors: all that its proofs need beside its own leaves."""
    runs = forest.leaves.where(F.col("size") > (1 << RUN_BITS)).select(
        "tree", F.shiftright("position", RUN_BITS).alias("run"), "size"
    ).distinct()
    height = F.length(F.conv(F.col("size") - 1, 10, FAN_OUT))
    steps = runs.select("tree", "run", F.explode(F.sequence(F.lit(RUN_LEVEL), height - 1)).alias("level"))
    own = F.expr(f"shiftright(run, {FAN_BITS} * (level - {RUN_LEVEL}))")
    steps = steps.select("*", own.alias("own"), F.shiftright(own, FAN_BITS).alias("parent"))
    nodes = forest.nodes.select("tree", "level", "position", F.shiftright("position", FAN_BITS).alias("parent"), "digest")
    missing = steps.join(nodes, ["tree", "level", "parent"]).where("position != own")
    return saved(missing.select("tree", "run", "level", "position", "digest"), "siblings")


def _proofs(forest: Forest) -> DataFrame:
    """The leaves of all trees with their tree's ``top`` and their ``proof``."""
    leaves = forest.leaves.withColumn("run", F.shiftright("position", RUN_BITS))

    def expand(key: tuple, table: pa.Table, fetched: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size, run = table["size"][0].as_py(), table["run"][0].as_py()
        siblings: dict[int, list[tuple[int, str]]] = {}
        for node in fetched.to_pylist():
            siblings.setdefault(node["level"], []).append((node["position"], node["digest"]))
        row, before, after, places = table["digest"].to_pylist(), [], [], []
        leaf, level = np.arange(len(row)), 0
        while size > 1:
            places.append(len(before) + (leaf >> FAN_BITS * level))
            if level < RUN_LEVEL:
                for k in range(len(row)):
                    family = k - k % FAN_OUT
                    before.append("".join(row[family:k]))
                    after.append("".join(row[k + 1 : family + FAN_OUT]))
                row = _parents(row)
            else:
                own = run >> FAN_BITS * (level - RUN_LEVEL)
                others = sorted(siblings.get(level, []))
                before.append("".join(digest for position, digest in others if position < own))
                after.append("".join(digest for position, digest in others if position > own))
                row = [sha256((before[-1] + row[0] + after[-1]).encode()).hexdigest()]
            size, level = _above(size), level + 1
        order = pa.array(np.stack(places, 1).ravel() if places else np.zeros(0, np.int64))
        steps = [pa.array(side, pa.string()).take(order) for side in (before, after)]
        ends = pa.array(np.arange(len(leaf) + 1, dtype=np.int32) * level)
        proof = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(steps, ["before", "after"]))
        return table.append_column("top", pa.array([row[0]] * len(leaf), pa.string())).append_column("proof", proof)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return leaves.groupBy("tree", "run").cogroup(_siblings_above(forest).groupBy("tree", "run")).applyInArrow(
        expand, f"{fields}, top string, proof {PROOF}"
    )


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf with this ``digest`` leads to by way of its ``proof``."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def verify(manifest: Manifest, docs: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Check the rows of ``docs`` against the manifest made earlier, each by its own proof.

    Returns a row for each leaf of the manifest: ``doc_id``, ``leaf``, ``subroot`` (its language's
    root), ``root``, ``proof``, ``folded_root`` (what the present row leads to) and ``verified``.
    A document that is gone has no ``folded_root`` and isn't verified.  Of rows that share an id,
    each leaf is compared with one that equals it, if there is any.  Rows with new ids are ignored.
    """
    present = saved(docs.select(F.col("doc_id").alias("_id"), row_digest(fields).alias("_digest")), "present")
    proved = manifest.languages.leaves
    equal = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    unchanged = proved.join(present.distinct(), equal, "left").drop("_id")
    changed = present.groupBy("_id").agg(F.min("_digest").alias("_other"))
    seen = unchanged.join(changed, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        *proved.columns, F.coalesce("_digest", "_other").alias("seen")
    )
    overall = _proofs(manifest.dataset).select(
        F.col("language").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("upper")
    )
    leaves = _proofs(manifest.languages._replace(leaves=seen)).join(overall, "tree")
    proof = F.concat("proof", "upper")
    rows = leaves.select(
        "doc_id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", proof.alias("proof"),
        folded(F.col("seen"), proof).alias("folded_root"),
    )
    return rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
