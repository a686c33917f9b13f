"""Token alignment against a plain version that compares byte ranges pair by pair."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stridekit.llm import alignment


@pytest.fixture(scope="module")
def files():
    return alignment.read_tokenizers()


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


# Made up for the test: odd spaces, marks, special tokens as text, rare letters, control characters.
TEXTS = ["", "a", "The quick brown fox, it's 12345 jumping!", "  two  spaces ", "<|endoftext|><s></s>", "▁ mark",
         "Größe \U0001f600 각하 ÉLÈVE", "x" * 500, "line\r\n\ttabs\n\n", "\x00\x01<0x41>", "  wide", "the the the", "the the the"]


def spans(widths):
    ends = np.cumsum(widths).tolist()
    return list(zip([0, *ends], ends, strict=False))


def plain(libraries, texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text."""
    a_lib, b_lib = libraries
    byte_of = {c: b for c, b in zip(map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]), [*range(33, 127), *range(161, 173), *range(174, 256)], strict=True)}
    for b in range(256):
        if b not in byte_of.values():
            byte_of[chr(256 + len(byte_of) - 188)] = b
    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = a_lib.encode(" " + (text or ""), add_special_tokens=False).ids, b_lib.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_lib.id_to_token(i)) for i in a]
        pieces = [b_lib.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) and b_lib.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, pieces, strict=True)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            docs.append(([], [], [], ""))
            continue
        sa, sb = spans(list(map(len, a_bytes))), spans(list(map(len, b_bytes)))
        links = [(a[i], b[j]) for i, x in enumerate(sa) for j, y in enumerate(sb) if max(x[0], y[0]) < min(x[1], y[1])]
        cuts = sorted({e for _, e in sa} & {e for _, e in sb})
        parts = []
        for lo, hi in zip([0, *cuts], cuts, strict=False):
            parts.append("|".join(",".join(str(t) for t, s in zip(ids, sp, strict=True) if lo <= s[0] < hi) for ids, sp in ((a, sa), (b, sb))))
        docs.append((a, b, links, ";".join(parts)))
    held = Counter(p for _, _, links, _ in docs for p in set(links))
    top = Counter()
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    return [(len(a), len(b), g.count(";") + 1 if g else 0, len(links), sum(held[p] == top[p[0]] for p in links), sum(held[p] for p in links), g)
            for a, b, links, g in docs]


@pytest.mark.parametrize("frequent", [1, 60, 1_000_000])
def test_every_text_matches_the_plain_version(spark, files, libraries, frequent):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(2**60 + 1, "big id", "x"), (None, "no id", None), (50, None, None), (1, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    got = alignment.align_tokens(docs, *files, frequent=frequent).collect()
    want = [(r[0], *w) for r, w in zip(rows, plain(libraries, [r[1] for r in rows]), strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_an_empty_table_gives_no_rows(spark, files):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 5), min_size=1, max_size=30), st.lists(st.integers(1, 5), min_size=1, max_size=30), st.integers(1, 40))
def test_links_are_the_overlapping_and_the_grouped_tokens(a, b, entries):
    short = sum(a) - sum(b)
    (b if short > 0 else a).append(abs(short)) if short else None
    a_ends, b_ends = np.cumsum(a), np.cumsum(b)
    before, alignment.PRODUCT_ENTRIES = alignment.PRODUCT_ENTRIES, entries
    try:
        overlap = {(int(x), int(y)) for x, y in zip(*alignment.overlap_links(a_ends, b_ends), strict=True)}
        grouped = {(int(x), int(y)) for x, y in zip(*alignment.shared_group_links(a_ends, b_ends), strict=True)}
    finally:
        alignment.PRODUCT_ENTRIES = before
    sa, sb = spans(a), spans(b)
    assert overlap == {(i, j) for i, x in enumerate(sa) for j, y in enumerate(sb) if max(x[0], y[0]) < min(x[1], y[1])}
    common = sorted({e for _, e in sa} & {e for _, e in sb})
    group = lambda span: sum(c <= span[0] for c in common)
    assert grouped == {(i, j) for i, x in enumerate(sa) for j, y in enumerate(sb) if group(x) == group(y)}
