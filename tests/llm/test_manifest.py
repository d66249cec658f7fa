"""The manifest against a plain Merkle tree over small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carequal.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, proof string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def framed(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up rows: a long language, lone ones, null and empty values, a repeated row and a shared id."""
    many = [(i, "web", "en", 5, f"Text {i}", "t", "p") for i in range(4200)]
    few = [(9000 + i, None, lang, None, text, "t", "p") for i, (lang, text) in enumerate([(None, "é日"), ("", ""), ("de", None), ("é", "A"), ("z", "B")])]
    return [*many, *few, (7, "web", "en", 5, "Text 7", "t", "p"), (8, "web", "en", 5, "another text", "t", "p"), (None, "x", "de", 1, "lost id", "t", "p")]


def test_roots_equal_those_of_a_plain_tree_and_only_changed_rows_fail(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    by_lang: dict = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), framed(row)))
    subroots = {lang: root_of([leaf for _, leaf in sorted(leaves)]) for lang, leaves in by_lang.items()}
    root = root_of([subroots[lang] for lang in sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))])

    changed = F.when(F.col("doc_id") % 100 == 3, F.lit("forged")).otherwise(F.col("text"))
    now = docs.withColumn("text", changed).where("doc_id is null or doc_id != 50")
    got = m.verify(m.build_manifest(docs), now).collect()
    assert {r.root for r in got} == {root} and {r.subroot for r in got} == set(subroots.values())
    assert sorted(r.leaf for r in got) == sorted(map(framed, rows))
    refused = {r.doc_id for r in got if not r.verified}
    assert refused == {i for i in range(4200) if i % 100 == 3} | {9003, 50}
    assert {r.folded_root for r in got if r.doc_id == 50} == {None}


def test_empty_table_has_an_empty_manifest(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert m.verify(m.build_manifest(nothing), nothing).count() == 0
