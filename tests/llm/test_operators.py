"""Text operators against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carequal.llm import repeated_passages as passages
from carequal.llm.components import connected_components
from carequal.llm.decontamination import mark_contaminated, phrase_matches, proximity_matches
from carequal.llm.exact_duplicates import mark_exact_duplicates
from carequal.llm.language_id import predict_languages, train_language_model
from carequal.llm.licenses import NOTICES, license_texts, scan_licenses
from carequal.llm.near_duplicates import mark_near_duplicates
from carequal.llm.packing import pack_sequences
from carequal.llm.personal_data import find_personal_data, remove_personal_data
from carequal.llm.segmentation import HashIndex, hashes_of, read_pieces
from carequal.llm.token_counts import count_tokens, learn_piece_scores, piece_scores
from carequal.llm.toxicity import score_toxicity, train_toxicity_model

SCHEMA = "doc_id long, text string, lang string, spans string, keep_id string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "lo", "ti", "né", "ru"], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up rows: nulls, blanks, copies, near copies, repeated rows and a very long text."""
    base = prose(1, 300)
    near = base.replace(" ", "  \n", 3).rsplit(" ", 5)[0]
    return [
        (1, base), (2, base.replace(" ", "\t")), (3, near + " other end"), (4, None), (5, ""), (6, " \n "),
        (7, "short one"), (8, "SHORT one"), (9, prose(2, 400) + base[300:900]), (9, prose(2, 400) + base[300:900]),
        (10, prose(3, 30_000)), (11, "x" * 5_000), (12, "日本語 текст"), (None, prose(4, 50)), (13, "a   b \n\n c  "), (14, "one <|endoftext|> two<|endoftext|><|endoftext|>"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The rows with extra columns, some named like results."""
    return spark.createDataFrame([(i, t, "xx", "old", "old") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_holds_every_token_once(docs, nothing, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t in texts)
    rows = pack_sequences(docs, length=512, open_windows=2).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    got = []
    for doc, pieces in by_doc.items():
        copies = 2 if doc == 9 else 1
        pieces = [p for k, p in enumerate(sorted(pieces, key=lambda p: p[0])) if copies == 1]
        if pieces:
            got.append([x for _, ids in pieces for x in ids])
    twice = sorted(x for r in rows if r.doc_id == 9 for x in np.frombuffer(r.ids, "<u4").tolist())
    repeated = next(w for w in want if want.count(w) == 2 and len(w) > 100)
    assert twice == sorted(repeated * 2)
    assert sorted(got) == [w for w in want if w != repeated]
    for pieces in by_sequence.values():
        ends = [0, *np.cumsum([size for _, size in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 512
    assert pack_sequences(nothing).count() == 0


def test_exact_duplicates_keep_the_smallest_id(docs, nothing):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_exact_duplicates(docs).collect()}
    assert got[1] == (1, 2, True) and got[2] == (1, 2, False)
    assert got[4] == (4, 2, True) and got[5] == (4, 2, False) and got[6] == (6, 1, True)
    assert got[9] == (9, 2, True) and got[None] == (None, 1, True)
    assert mark_exact_duplicates(nothing).count() == 0


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_find_every_link(spark, docs, nothing):
    rows, rng = [], random.Random(5)
    for k in range(60):  # families of edited copies, from close to distant
        words = prose(100 + k // 12, rng.choice([8, 40, 200])).split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "edit"
        rows.append((k, " ".join(words)))
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
                parent = {i: new if p == old else p for i, p in parent.items()}
    found = mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), parent[i]) for i in sets}
    odd = {r.doc_id: (r.component_id, r.kept) for r in mark_near_duplicates(docs).collect()}
    assert odd[2] == odd[3] == (1, False) and odd[8] == (7, False)
    assert all(odd[i] == (i, True) for i in (1, 4, 5, 6, 9, None))
    assert mark_near_duplicates(nothing).count() == 0


def test_near_duplicates_link_all_short_texts(spark):
    rows = []
    for k in range(0, 2000, 2):  # four of five shingles in common
        words = [f"w{k}x{i}" for i in range(9)]
        rows += [(k, " ".join(words)), (k + 1, " ".join(words[:8]))]
    found = mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(90, 80), (80, 80)], "x long, y long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {90: 80}


def test_repeated_passages_match_brute_force(spark, docs, nothing, texts, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 400)  # so that strings are also compared across blocks
    rows = [(i, t) for i, t in texts if i is not None and i != 10]
    count = defaultdict(int)
    raw = [(i, (t or "").encode()) for i, t in rows]
    for _, t in raw:
        for p in range(len(t) - 199):
            count[t[p : p + 200]] += 1
    want = {}
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            gone[p : p + 200] |= count[t[p : p + 200]] > 1
        want[i] = bytes(np.frombuffer(t, np.uint8)[~gone])
    found = passages.remove_repeated_passages(docs.where("doc_id is null or doc_id != 10")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found if r.doc_id is not None} == want
    assert len(found) == len(rows) + 1 and passages.remove_repeated_passages(nothing).count() == 0


def test_contamination_matches_brute_force(spark, docs, nothing):
    items = spark.createDataFrame([("a", prose(1, 20)), ("b", "Short ONE"), ("c", None), ("a", prose(1, 20))], "item_id string, text string")
    got = {r.doc_id: r for r in mark_contaminated(docs, items).collect()}
    assert (got[1].n_hit, got[1].items, got[1].contaminated) == (20, ["a"], True)
    assert (got[7].n_words, got[7].n_hit) == (got[8].n_words, got[8].n_hit) == (2, 2)
    assert got[4].n_words == got[5].n_words == got[9].n_hit == 0 and not got[4].contaminated
    assert mark_contaminated(nothing, items).count() == 0 and mark_contaminated(docs, items.limit(0)).where("n_hit > 0").count() == 0
    starts = phrase_matches(docs.where("doc_id = 1"), items).selectExpr("transform(matches, m -> m.start) as s").first().s
    assert sorted(starts) == list(range(8))
    near = spark.createDataFrame([(1, "zebra of the quartz and violin"), (2, "zebra " + "of " * 40 + "quartz violin")], "doc_id long, text string")
    item = spark.createDataFrame([("i", "violin quartz zebra")], "item_id string, text string")
    assert [tuple(r) for r in proximity_matches(near, item).collect()] == [("i", 1, 0, 6)]


def test_personal_data_and_disclosing_words(spark, docs, nothing):
    rows = [(k, f"{prose(k, 9)} Signed {name} at {name.lower()}@mail.example.com, {prose(k + 50, 9)}")
            for k, name in enumerate(["Zorblat"] * 4 + ["Other"])]  # made-up names and addresses
    rows += [(k, prose(k, 30)) for k in range(10, 60)]
    rows += [(90, "card 4111 1111 1111 1111 ip 1.2.3.4.5.6.7.300 phone +1 (555) 010-9999 a@b.c.@d.e"), (91, "9" * 20_000)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    text = dict(rows)[0]
    assert ("term", text.index("Zorblat"), text.index("Zorblat") + 7) in got[0]
    assert [k for k, *_ in got[4]] == ["email"] and got[91] == [] == got[10]
    assert [k for k, *_ in got[90]] == ["card", "ip", "phone", "email", "email"]
    clean = {r.doc_id: r.text for r in remove_personal_data(found).collect()}
    assert clean[90].startswith("card [card] ip [ip].5.6.7.300 phone [phone]") and "Zorblat" not in clean[0]
    assert all(r.spans == [] for r in find_personal_data(docs).collect()) and find_personal_data(nothing).count() == 0


def test_disclosing_words_are_marked_wherever_they_stand(spark):
    """The name and addresses are made up."""
    rows = [(k, f"{prose(k, 9)} Ask Zed. {prose(k + 99, 60)} Mail zed@mail.example.com, {prose(k + 50, 20)} or Zed.") for k in range(9)]
    rows += [(k, prose(k, 60)) for k in range(10, 300)] + [(300, f"{prose(7, 30)} ZED, {prose(8, 30)}"), (300, f"{prose(7, 30)} ZED, {prose(8, 30)}")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for (_, text), spans in zip(sorted(rows), (r.spans for r in sorted(found)), strict=True):
        want = [m.span() for m in re.finditer(r"(?i)\bzed\b(?!@)", text)]
        assert [(s.start, s.end) for s in spans if text[s.start : s.end].lower() == "zed"] == want


def test_language_model_tells_held_out_texts_apart(spark, docs, nothing):
    syllables = {"aa": ["sch", "ung", "ver"], "bb": ["eau", "oi", "que"]}
    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12))
    train = spark.createDataFrame([(text(lang, k), lang) for lang in syllables for k in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = train_language_model(train)
    fresh = spark.createDataFrame([(lang, text(lang, k)) for lang in syllables for k in range(100, 120)], "want string, text string")
    assert all(r.want == r.lang_pred and 0.5 < r.lang_score <= 1 for r in predict_languages(fresh, model).collect())
    odd = {r.doc_id: r.lang_pred for r in predict_languages(docs, model).collect()}
    assert odd[4] == odd[5] == odd[6] == "und" != odd[12]
    assert predict_languages(nothing, model).count() == 0
    assert {r.lang_pred for r in predict_languages(docs, train_language_model(nothing)).collect()} == {"und"}


def test_token_counts_take_the_likeliest_segmentation(spark, docs, nothing, monkeypatch):
    from carequal.llm import token_counts

    pieces = sorted({bytes([b]) for b in range(256)}) + [b"ab", b"abc", b"bc", b" a", b"cab"]
    monkeypatch.setattr(token_counts, "read_pieces", lambda path: pieces)
    scores = piece_scores(len(pieces))
    index = {p: scores[k] for k, p in enumerate(pieces)}

    def best(word: bytes) -> float:
        reach = [0.0]
        for j in range(1, len(word) + 1):
            reach.append(max(reach[i] + index[word[i:j]] for i in range(j) if word[i:j] in index))
        return reach[-1]

    rows = [(k, " ".join("".join(random.Random(k * 9 + w).choices("abc", k=6)) for w in range(5))) for k in range(20)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    parts = {i: [w if k == 0 else b" " + w for k, w in enumerate(t.encode().split(b" "))] for i, t in rows}
    assert all(abs(r.log_probability - sum(map(best, parts[r.doc_id]))) < 1e-6 and r.n_words == 5 for r in found)
    odd = {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()}
    assert odd[4] == odd[5] == 0 and odd[6] == 3 and count_tokens(nothing).count() == 0


def test_wide_pieces_and_long_words_are_segmented_whole(spark, monkeypatch):
    from carequal.llm import token_counts

    monkeypatch.setattr(token_counts, "BLOCK", 50)  # so that words also reach over several blocks
    pieces = {p: k for k, p in enumerate(read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)))}
    scores = piece_scores(len(pieces))

    def best(word: bytes) -> float:
        reach = [0.0]
        for j in range(1, len(word) + 1):
            reach.append(max(reach[i] + scores[pieces[word[i:j]]] for i in range(max(0, j - 128), j) if word[i:j] in pieces))
        return reach[-1]

    texts = [" responsibilities", "-" * 64, "=" * 200, "日本語の文章には空白がありません。" * 9, "https://example.com/" + "path/to/telecommunications" * 20]
    rows = [(k, text) for k, text in enumerate(texts)]
    got = {r.doc_id: r for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert got[0].n_tokens == got[1].n_tokens == 1
    assert all(abs(got[k].log_probability - best(text.encode())) < 1e-6 for k, text in rows)


def test_piece_scores_follow_the_corpus(spark):
    """Two corpora that differ only in how often they have each word."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    often, seldom = pieces.index(b" house"), pieces.index(b" garden")
    for first, second in ((30, 10), (10, 30)):
        rows = [(1, " house" * first), (2, " garden" * second), (3, None)]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
        scores = learn_piece_scores(docs)
        assert abs(scores[often] - scores[seldom] - np.log((first + 0.1) / (second + 0.1))) < 1e-9
        got = {r.doc_id: r for r in count_tokens(docs, scores=scores).collect()}
        assert got[1].n_tokens == first and abs(got[1].log_probability - first * scores[often]) < 1e-6
    assert np.ptp(learn_piece_scores(docs.limit(0))) == 0


def test_hash_index_finds_only_its_own():
    words = [str(k).encode() for k in range(3000)]
    index = HashIndex(hashes_of(words[:2000]))
    assert index(hashes_of(words)).tolist() == [*range(2000), *[-1] * 1000]


def test_toxicity_is_learned_from_document_labels(spark, docs, nothing):
    """The offending word is made up and labelled only by document."""
    rows = [(k, f"{prose(k, 12)}. {prose(k + 999, 6)}{' grumblok' * (k % 4 == 0)} end. {prose(k + 5000, 9)}.") for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = train_toxicity_model(table, labels)
    for r in score_toxicity(table.where("doc_id >= 300"), model).collect():
        assert (r.toxicity >= 0.7) == (r.doc_id % 4 == 0) == ("grumblok" in " ".join(s.sentence for s in r.offending))
    assert all(0 <= r.toxicity < 0.5 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(nothing, model).count() == 0
    assert all(r.toxicity == 0 for r in score_toxicity(docs, train_toxicity_model(docs, labels.limit(0))).collect())


def test_each_of_many_license_notices_is_reported_once(spark):
    notice = next(text for _, text in NOTICES if text.startswith("Licensed under the Apache License, Version 2.0 ("))
    text = " ".join(f"file {k} {notice}" for k in range(120))
    got = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert len(got) == 120 and all(a.end <= b.start for a, b in zip(got, got[1:]))


def test_license_notices_are_found_with_small_changes(spark, docs, nothing):
    text = "é code. Licensed under the Apache License, Version 2.0. More. Permission is hereby granted, free of charge, to any one person obtaining a copy of this software and associated documentation files (the Software), to deal in the software without restriction."
    got = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert [r.license for r in got] == ["Apache-2.0", "MIT"] and got[0].coverage == 1 and 0.9 < got[1].coverage <= 1
    assert text[got[0].start : got[0].end] == "Licensed under the Apache License, Version 2.0"
    assert scan_licenses(docs).count() == 0 == scan_licenses(nothing).count()


def test_whole_license_texts_are_told_from_their_openings_and_relatives(spark):
    texts = dict(license_texts())
    rows = [(k, f"Copyright some author\n{text}\nint main") for k, text in enumerate(texts.values())]
    rows.append((100, texts["BSD-2-Clause"].split(":")[0]))
    rows.append((101, "Licensed under CC BY-SA 3.0. Licensed under CC BY-SA 3.0."))
    rows.append((102, texts["MIT"].replace("\n", "\n * ") + texts["ISC"] + texts["MIT"]))
    got = defaultdict(list)
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("start").collect():
        got[r.doc_id].append((r.license, r.part, r.coverage))
        if r.doc_id < 100:
            whole = re.findall("[a-z0-9]+", texts[r.license].lower())
            assert re.findall("[a-z0-9]+", rows[r.doc_id][1][r.start : r.end].lower()) == whole
    assert [got[k] for k in range(len(texts))] == [[(name, "text", 1)] for name in texts]
    assert got[100] == [("LicenseRef-BSD", "opening", 1)]
    assert got[101] == [("CC-BY-SA-3.0", "notice", 1)] * 2
    assert [name for name, *_ in got[102]] == ["MIT", "ISC", "MIT"]


def test_digest_of_normalised_text(spark):
    from carequal.llm.exact_duplicates import normalised
    from pyspark.sql import functions as F

    row = spark.createDataFrame([("a \t\n b ",)], "text string").select(F.sha2(normalised(F.col("text")), 256)).first()
    assert row[0] == hashlib.sha256("a b ".encode()).hexdigest()


def test_words_count_in_every_text_around_a_value(spark):
    # Made-up texts: in each of four surroundings of one address, one text of ten goes on with a telling word.
    sides = ["north of the old harbour and the mill ", "south of the new station and the inn ",
             "east of the long bridge and the farm ", "west of the small chapel and the well "]
    texts = [f"{side * 2}kim@mail.example {side * 2}{k} {'quillon' if k == 7 else 'other'}" for side in sides for k in range(10)]
    texts += [f"nothing to see here {k}" for k in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"]
             for r in find_personal_data(docs).where("doc_id < 40").collect()}
    assert all(("quillon" in words) == (k % 10 == 7) for k, words in found.items())
