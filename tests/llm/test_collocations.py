"""Phrase mining against plain counting over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carequal.llm import collocations as c

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def by_counting(rows: list[tuple], most: int, least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() for size in range(2, len(p)) for k in range(len(p) - size + 1)
                  if 2 * a >= n[q := p[k : k + size]]}
        rows_ = []
        for p, a in frequent.items():
            score, cut = min((1000000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                rows_.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        total = sum(count for p, count in n.items() if len(p) == 1)
        found += [(lang, k, p.decode(), -a, l, r, total, -s) for k, (s, a, p, l, r) in enumerate(sorted(rows_)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with capitals, line ends, tabs, a null language, nulls and a very long text."""
    rng = random.Random(3)
    words = ["New", "york", "CITY", "the", "of", "é", "日本", "co op", "a.b", "no,", "x\x00y", "\t", "\n", ""]

    def text(size: int) -> str:
        return " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=size))

    return [(rng.choice(["en", "de", None]), text(rng.randint(0, 60))) for _ in range(300)] + [
        ("en", text(20_000)), ("en", None), ("fr", ""), ("de", "same same " * 40), ("de", "same same " * 40)]


@pytest.mark.parametrize("most", [2, 3, 4])
def test_phrases_equal_plain_counting(spark, rows, most):
    docs = spark.createDataFrame([(l, t, 1, "old") for l, t in rows], "lang string, text string, n int, phrase string").repartition(3)
    got = c.mine_collocations(docs, max_words=most, top=40).collect()
    assert sorted(map(tuple, got)) == by_counting(rows, most, 10, 40)
    assert c.mine_collocations(docs.limit(0)).count() == 0


def test_dense_and_sorted_tiles_count_alike():
    rng = np.random.default_rng(1)
    left, right = (rng.zipf(1.3, 400_000) % 5000 for _ in range(2))
    lefts, rights, counts, place = c.count_pairs(left, right)
    assert Counter(zip(left.tolist(), right.tolist())) == dict(zip(zip(lefts.tolist(), rights.tolist()), counts.tolist()))
    assert (lefts[place] == left).all() and (rights[place] == right).all()
