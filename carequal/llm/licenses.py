"""Finds licenses in documents: fingerprints pick candidates, alignment confirms them.

Templates are the whole texts of common licenses (the files of ``license_texts``, named by SPDX
id), their standard notices, and the opening sentences by which a cut-off text is still known.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carequal.llm.segmentation import HashIndex
from carequal.llm.textbytes import RangeHash, TextSlice, mix, text_slices, word_ranges

TEXTS = Path(__file__).with_name("license_texts")

_GNU_NAMES = {
    "GPL": ("General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("Affero General Public License", ["3.0"]),
}
_CC_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, (name, versions) in _GNU_NAMES.items():
        for version in versions:
            number, only, later = version.removesuffix(".0"), f"{short}-{version}-only", f"{short}-{version}-or-later"
            grant = (
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"GNU {name} as published by the Free Software Foundation"
            )
            yield only, f"This work is licensed under the GNU {name}, version {number}."
            yield later, f"This work is licensed under the GNU {name}, version {number} or later."
            yield only, f"{grant}, version {number}."
            yield later, f"{grant}, either version {number} of the License, or (at your option) any later version."


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, name in _CC_NAMES.items():
        for version, scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}."
            yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License."


#: Notices by SPDX license id; a license may have several.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations "
        "under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide. This software is distributed without any warranty.",
    ),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    *_gnu_notices(),
    *_creative_commons_notices(),
]
#: First sentences of license texts.  That of the BSD licenses doesn't tell which of them follows.
OPENINGS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "LicenseRef-BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]
SHINGLE_WORDS = 3
WINDOW = 3
#: Words by which a copy may be longer or shorter than its template, besides a tenth of the template.
BAND = 6
#: A copy has at least one in so many of its template's fingerprints.
SPARSEST = 10

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


class _Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # of each text, and the end


def _words(rows: TextSlice) -> _Words:
    starts, ends = word_ranges(rows.data, rows.bounds, _SEPARATORS)
    return _Words(starts, ends, RangeHash(rows.data)(starts, ends), np.searchsorted(starts, rows.bounds))


def fingerprints(words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed shingle hashes and the word each starts at: the least of every few consecutive ones."""
    n = len(words.hashes) - SHINGLE_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    shingles = mix(sum(words.hashes[k : n + k] * np.uint64(2 * k + 3) for k in range(SHINGLE_WORDS)))
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = text[:n] == text[SHINGLE_WORDS - 1 :]
    chosen = np.zeros(n, bool)
    for begin in range(WINDOW):  # a shingle is chosen if it is the least of a window that holds it
        least = whole.copy()
        for k in range(-begin, WINDOW - begin):
            other = np.clip(np.arange(n) + k, 0, n - 1)
            inside = whole[other] & (text[other] == text[:n])
            least &= ~inside | (shingles[other] >= shingles)
        chosen |= least
    at = np.flatnonzero(chosen)
    return shingles[at], at


class Template:
    """The words of a license text or notice, for alignment with documents."""

    def __init__(self, words: list[int], n_prints: int):
        self.size, self.stretch = len(words), BAND + len(words) // 10
        self.least_prints = max(1, n_prints // SPARSEST)
        self._words = words
        self._places: list[dict[int, int]] = []

    def _reach(self, words: list[int], backwards: bool) -> tuple[int, int]:
        """Most template words found in order, and the first place in ``words`` by which they are.

        Row by row as in the usual dynamic programme, with a whole row in the bits of one number.
        """
        if not self._places:
            for ordered in (self._words, self._words[::-1]):
                places: dict[int, int] = defaultdict(int)
                for k, word in enumerate(ordered):
                    places[word] |= 1 << k
                self._places.append(dict(places))
        places, every = self._places[backwards], (1 << self.size) - 1
        row, most, at = every, 0, -1
        for k, word in enumerate(words):
            if word in places:
                same = row & places[word]
                row = ((row + same) | (row - same)) & every
                if self.size - row.bit_count() > most:
                    most, at = self.size - row.bit_count(), k
        return most, at

    def align(self, words: list[int]) -> tuple[int, int, int]:
        """Most template words found in order: their number, first and last place in ``words``."""
        matched, last = self._reach(words, False)
        _, back = self._reach(words[last::-1] if matched else [], True)
        return matched, last - back, last


def copies(template: Template, places: np.ndarray, at: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Alignments of a template with a document's ``words``, from left to right.

    The fingerprints at ``places`` of the template are those ``at`` places of the document, by
    rising distance of the two.  Fingerprints of one copy have similar distances.
    """
    shifts = at - places
    low = np.searchsorted(shifts, shifts - template.stretch)
    high = np.searchsorted(shifts, shifts + template.stretch, "right")
    centres: list[int] = []
    apart = template.size * 3 // 4  # closer ones are from words that recur within the template
    strong = np.flatnonzero(high - low >= template.least_prints)
    strong = strong[np.unique(shifts[strong], return_index=True)[1]]
    for k in strong[np.argsort(low[strong] - high[strong], kind="stable")].tolist():
        i = bisect(centres, shifts[k], key=lambda c: shifts[c])
        if all(abs(shifts[c] - shifts[k]) > apart for c in centres[max(0, i - 1) : i + 1]):
            centres.insert(i, k)
    free = 0
    for k in centres:
        begin = max(free, int(shifts[low[k]]) - BAND)
        end = max(begin, int(shifts[high[k] - 1]) + template.size + BAND)
        matched, first, last = template.align(words[begin:end].tolist())
        if matched:
            yield matched, begin + first, begin + last
            if 2 * matched > template.size:
                free = begin + last + 1


def license_texts() -> list[tuple[str, str]]:
    """The whole license texts by SPDX id.

    The text of a GNU license doesn't say whether later versions are allowed; its id is the one without them.
    """
    return [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """A row for each license in ``docs``: ``doc_id``, ``license``, ``part``, ``coverage``, ``start`` and ``end``.

    ``part`` tells what was found: a whole license ``text``, a ``notice`` that names the license, or
    only the ``opening`` of a text.  ``coverage`` is the share of that part's words that the document
    has in order; ``start`` and ``end`` are code points.  Of overlapping finds the one with most
    matching words, less the missing ones, is reported.  Null and empty texts have none; repeated
    rows are reported each time.  ``notices`` replaces all templates.
    """
    parts = {"notice": NOTICES, "text": license_texts(), "opening": OPENINGS} if notices is None else {"notice": notices}
    known = [(name, part, text) for part, listed in parts.items() for name, text in listed]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = pa.record_batch([pc.utf8_lower(pa.array([text for *_, text in known], pa.string()))], names=["text"])
        own = _words(next(text_slices([template], "text", limit=1 << 40)))
        prints, place = fingerprints(own)
        owner = np.searchsorted(own.first, place, "right") - 1
        order = np.argsort(prints, kind="stable")
        unique, begin, count = np.unique(prints[order], return_index=True, return_counts=True)
        index, owner, place = HashIndex(unique), owner[order], (place - own.first[owner])[order]
        n_prints = np.bincount(owner, minlength=len(known)).tolist()
        words_of = [own.hashes[a:b].tolist() for a, b in zip(own.first[:-1], own.first[1:], strict=True)]
        templates = [Template(words, n) for words, n in zip(words_of, n_prints, strict=True)]
        least_prints = np.array([t.least_prints for t in templates])
        for batch in batches:
            low = batch.set_column(1, "text", pc.utf8_lower(batch.column(1)))
            for rows in text_slices([low], "text"):
                words = _words(rows)
                hashes, at = fingerprints(words)
                hit = index(hashes)
                at, hit = at[hit >= 0], hit[hit >= 0]
                times = count[hit]
                shared = np.repeat(begin[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
                at, t, places = np.repeat(at, times), owner[shared], place[shared]
                doc = np.searchsorted(words.first, at, "right") - 1
                at = at - words.first[doc]
                order = np.lexsort((at - places, t, doc))
                at, t, places, doc = at[order], t[order], places[order], doc[order]
                edges = np.flatnonzero(np.diff(doc * len(known) + t, prepend=-1, append=-1)) if len(doc) else np.zeros(1, np.int64)
                enough = np.diff(edges) >= least_prints[t[edges[:-1]]]
                found = []
                for a, b in zip(edges[:-1][enough].tolist(), edges[1:][enough].tolist(), strict=True):
                    d, size, first_word = int(doc[a]), templates[t[a]].size, int(words.first[doc[a]])
                    text = words.hashes[first_word : words.first[d + 1]]
                    for matched, first, last in copies(templates[t[a]], places[a:b], at[a:b], text):
                        if matched >= least_coverage * size:
                            found.append((d, size - 2 * matched, first_word + first, first_word + last, int(t[a]), matched / size))
                best: list[tuple] = []
                taken = defaultdict(list)  # places of each document's chosen finds, in order
                for item in sorted(found):
                    d, _, first, last, *_ = item
                    k = bisect(taken[d], (first,))
                    if (k == 0 or taken[d][k - 1][1] < first) and (k == len(taken[d]) or taken[d][k][0] > last):
                        taken[d].insert(k, (first, last))
                        best.append(item)
                begins = np.concatenate([[0], np.cumsum((rows.data & 0xC0) != 0x80)])
                out = [
                    (rows.rows.column(0)[d].as_py(), *known[which][:2], coverage)
                    + tuple(int(begins[x] - begins[rows.bounds[d]]) for x in (words.starts[first], words.ends[last]))
                    for d, _, first, last, which, coverage in best
                ]
                kinds = [batch.schema.field(0).type, pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                columns = zip(*out, strict=True) if out else [[]] * 6
                yield pa.record_batch(
                    [pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)],
                    names=["doc_id", "license", "part", "coverage", "start", "end"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, license string, part string, coverage double, start long, end long"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
