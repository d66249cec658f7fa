"""The piece encoder against the library that defines the vocabulary's format."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from carequal.llm.pieces import PieceEncoder, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up bits of text: parts of words, runs of spaces and signs, characters outside the vocabulary, names of special tokens.
BITS = ["a", "the", "ing", "er", "ation", " ", "  ", "\n", "\t", "é", "é", "日本", "한", "🧿", "▁", "\x00", "==", "--", "12", "²", ".", "<s>", "<0x41>", "ﬁ"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(MODEL)


@settings(deadline=None, max_examples=400)
@given(st.one_of(st.text(), st.lists(st.sampled_from(BITS), max_size=60).map("".join)))
def test_any_text_is_split_as_by_the_library(encoder, library, text):
    whole = encoder.ids(encoder.split(library.normalize(text)))
    assert [*whole, library.eos_id()] == library.encode(text, add_eos=True)
    assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_eos=True))


def test_whole_tables_are_encoded_and_decoded(spark, library):
    texts = [None, "", "  two  spaces ", "x" * 50_000, "日本語" * 5_000, "same", "same", "a\x00b 🧿"]
    docs = spark.createDataFrame([(i if i != 3 else None, t, "old", "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string, lang string")
    got = decode_pieces(encode_pieces(docs)).collect()
    want = [library.encode(text or "", add_eos=True) for text in texts]
    assert sorted((r.ids, r.text) for r in got) == sorted((ids, library.decode(ids)) for ids in want)
    assert {r.doc_id for r in got} == {None, 0, 1, 2, 4, 5, 6, 7}
    assert encode_pieces(docs.limit(0)).count() == 0
