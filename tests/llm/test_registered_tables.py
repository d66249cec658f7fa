"""The jobs over a folder of tables, compared with plain Python that follows their definitions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from carequal.llm import queries

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sho") for b in ("n", "rda", "pel", "st", "vi")]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: prose, near and exact copies, benchmark passages, personal data and odd rows."""
    rng = random.Random(5)
    items = [(f"item-{k}", prose(rng, n)) for k, n in enumerate([30, 13, 14, 6, 1])] + [("none", None), ("blank", " - ")]
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(60)]
    for k in range(12):
        words = texts[k].split()
        texts.append("  ".join(words) if k % 2 else " ".join(words + ["extra"]))
        texts.append(" ".join([*texts[k + 20].split(), *items[k % 4][1].upper().split()[: 13 + k], *texts[k + 30].split()]))
    made_up = ["jo.doe@mail.example.com", "a@b", "x@y.z.", "10.0.0.256", "1.2.3.4.5", "192.0.2.7", "4111 1111 1111 1111", "4111-1111-1111-1112",
               "+1 (555) 010-9999", "+12", "++44 20 7946 0000", "é@ü.de", "a@b.c@d.e", "5500005555555559"]
    texts += [" ".join(part for k in range(40) for part in (rng.choice(WORDS), rng.choice(made_up))) for _ in range(12)]
    texts += [None, "", " ", "\n\t", "...", "a", "a b c d", "A b  c D"]
    docs = [(k, "site", "en", len(t or ""), t) for k, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), {k: t or "" for k, *_, t in docs}, dict(items)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_personal_data(spark, folder):
    path, texts, _ = folder
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = {row.doc_id: row for row in queries.personal_data(spark, path).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text) if valid(m[0])]
        row = found[doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[3] == kind for s in spans) for kind in kinds]
        assert row.base_sha256 == sha(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)))


def test_exact_duplicates(spark, folder):
    path, texts, _ = folder
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t) for k, t in texts.items()}
    for row in queries.exact_duplicates(spark, path).collect():
        same = [k for k, t in plain.items() if t == plain[row.doc_id]]
        assert tuple(row) == (row.doc_id, min(same), len(same), row.doc_id == min(same), sha(plain[row.doc_id]))


def test_near_duplicates(spark, folder):
    path, texts, _ = folder
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicates(spark, path).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_contaminated_documents(spark, folder):
    path, texts, items = folder
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items.items():
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    for row in queries.contaminated_documents(spark, path).collect():
        words, hit, seen = split(texts[row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit, seen = hit | set(range(i, i + size)), seen | owners
        want = (len(words), len(hit), len(seen), sha(",".join(sorted(seen))), bool(hit) and 20 * len(hit) >= len(words))
        assert tuple(row)[1:6] == want
