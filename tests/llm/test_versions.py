"""Version fingerprints against plain sets of paragraphs."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stridekit.llm import versions

NUMBERS = st.sets(st.integers(0, 2**64 - 1), max_size=120)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), min_size=1, max_size=5))
def test_peeling_recovers_every_difference(triples):
    ones = [np.array(sorted(a | c), np.uint64) for a, b, c in triples]
    others = [np.array(sorted(b | c), np.uint64) for a, b, c in triples]
    want = [len((a | c) ^ (b | c)) for a, b, c in triples]
    assert versions.differences(ones, others).tolist() == want


def test_repeated_paragraphs_count():
    assert len(set(versions.digests("same\nsame\nsame\nother").tolist())) == 4


def test_every_document_meets_the_next(spark):
    pick = random.Random(3)
    rows = [(i * 3 - 50, "".join(pick.choice("ab é.\n") for _ in range(pick.randint(0, 90))), 1.0) for i in range(300)]
    rows += [(10_000, None, 0.0), (10_001, "x\n" * 30_000, 0.0)]
    texts = [t or "" for _, t, _ in rows]
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, _range double").repartition(5)
    out = sorted(versions.compare_versions(docs).collect(), key=lambda r: r.doc_id)
    assert len(out) == len(rows)
    for i, row in enumerate(out):
        own, following = texts[i], texts[(i + 1) % len(texts)]
        half = len(own) // 2
        assert row.n_chars == len(own) and row.edited_text == own[:len(own) - half] + following[:half]
        for other, near in ((row.edited_text, row.near_edited), (following, row.near_next)):
            a, b = set(versions.digests(own).tolist()), set(versions.digests(other).tolist())
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9
        assert (row.fingerprint == row.edited_fingerprint) == (
            set(versions.digests(own).tolist()) == set(versions.digests(row.edited_text).tolist()))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, "one. two"), (5, "one. two"), (None, "lost"), (None, None)], "doc_id long, text string")
    out = versions.compare_versions(docs).collect()
    assert sorted((r.doc_id or 0, r.edited_text) for r in out) == [(0, ""), (0, "lo"), (5, "one.one."), (5, "one.one.")]
    assert versions.compare_versions(docs.where("doc_id IS NULL")).count() == 2
    assert versions.compare_versions(docs.limit(0)).count() == 0
    one = versions.compare_versions(docs.where("doc_id = 5").limit(1)).collect()
    assert [(r.edited_text, r.near_next) for r in one] == [("one.one.", 1.0)]
