"""Encoding and decoding against the tokenizers library itself."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stridekit.llm import bpe


@pytest.fixture(scope="module")
def tokenizer_json():
    return bpe.read_tokenizer()


# Made up for the test: runs without spaces, contractions, marks, special tokens and odd spaces.
ODD = ["", " ", "a", "Hello, World.", "it's 'stop' we'll!!'s", "x" * 900, "ab" * 700, "'re" * 400, "1234567890" * 50,
       "<|endoftext|>" * 60, "!'" * 300, "é" * 500, "각" * 300, "ÉLÈVEİ" * 80, "\x1c\x85\xa0 " * 90,
       "tab\tand\r\nline\x0bfeeds ", "BELEDİYESİ, ANKARA", "İ. Aİ!? İİ, ", "\U0001f600\U0001f468‍\U0001f469" * 100, "the<|ENDOFTEXT|>end," * 40, "Word.Word,word..,," * 40]


def library_ids(tokenizer_json, text):
    return Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ODD)
@pytest.mark.parametrize("size", [1, 7, 150, 10_000])
def test_pieces_join_to_the_ids_of_the_whole_text(tokenizer_json, text, size):
    enc = bpe.encoder(tokenizer_json)
    parts = bpe.cut(text, size)
    assert "".join(parts) == text
    ids = bpe.join_tree(enc, parts, [enc.encode(p) for p in parts])
    assert ids.tolist() == library_ids(tokenizer_json, text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["the", "ing", "'s", "'", "re", "!", "?!", "İ", "Sİ,", "A", "7", "é", "é", " ", "\n", "zz", "<|endoftext|>", ",", "."]),
                min_size=40, max_size=400), st.integers(3, 200))
def test_random_texts_join_exactly(pieces, size):
    tokenizer_json = bpe.read_tokenizer()
    enc = bpe.encoder(tokenizer_json)
    text = "".join(pieces)
    parts = bpe.cut(text, size)
    assert bpe.join_tree(enc, parts, [enc.encode(p) for p in parts]).tolist() == enc._library_ids(text)


def test_documents_match_the_library(spark, tokenizer_json):
    rows = [(i, t, "x", i) for i, t in enumerate(ODD)] + [(3, ODD[3], "x", 0), (None, "no id", None, 1), (99, None, None, 2), (2**60 + 1, "big id", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, piece int")
    out = bpe.encode_documents(docs, tokenizer_json, piece_chars=300).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    want = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, np.frombuffer(bytes(r.token_ids), "<u4").tolist(), r.decoded) for r in out]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_an_empty_table_gives_no_rows(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(docs, tokenizer_json).count() == 0


def test_a_tokenizer_that_keeps_spaces_is_refused():
    with pytest.raises(ValueError, match="white space"):
        bpe.Encoder(bpe.read_tokenizer(name="byte_bpe_50k.json"))
