"""Fingerprints and groups against plain versions."""

import random

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from stridekit.llm import simhash


def plain_fingerprint(text, n=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ")
             .replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["a", "É", "THE", " ", "\t\n", "\x1f", "\xa0", "word"]), max_size=60))
def test_fingerprint(parts):
    text = "".join(parts)
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def plain_groups(prints, distance):
    best = {n: n for n, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, fa in prints:
            for b, fb in prints:
                if (fa ^ fb).bit_count() <= distance and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


@pytest.mark.parametrize("distance", [1, 2, 3, 5, 7])
@pytest.mark.parametrize("crowd", [500, 3])
def test_every_close_pair_is_found(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    pick = random.Random(distance)
    prints = {pick.getrandbits(64) for _ in range(20)}
    while len(prints) < 250:  # chains of small changes
        value = pick.choice(sorted(prints))
        for _ in range(pick.randint(1, distance + 1)):
            value ^= 1 << pick.randrange(64)
        prints.add(value)
    rows = list(enumerate(sorted(prints)))
    signed = [(n, f - (1 << 64) if f >> 63 else f) for n, f in rows]
    got = simhash.close_pairs(spark.createDataFrame(signed, "node long, fingerprint long"), distance).collect()
    want = {(a, b) for a, fa in rows for b, fb in rows if a < b and (fa ^ fb).bit_count() <= distance}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_groups(spark):
    pick = random.Random(5)
    base = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 5) for _ in range(300)) for _ in range(6)]
    rows = [(i, base[i % 6].replace("a", "z", i // 6 % 3), None) for i in range(60)]
    rows += [(100, None, None), (101, "", "x"), (102, "one", None), (102, "one", None), (103, " \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == plain_groups([(n, plain_fingerprint(t)) for n, t, _ in rows], 3)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d"), (1, "a b c d"), (1, "a b c d"), (1, "its id is taken"), (2, "something else entirely"), (None, "a b c d"),
            (None, "no id at all"), (None, "no id at all"), (9, None), (8, "")]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, _id int, name int")
    kept = sorted((r.doc_id or 0, r.text) for r in simhash.without_near_duplicates(docs).collect())
    assert kept == [(0, "no id at all"), (1, "a b c d"), (1, "its id is taken"), (2, "something else entirely"), (8, "")]


def test_rows_without_an_id_link_others(spark, monkeypatch):
    prints = {"a": 0b0, "b": 0b111, "c": 0b111111}
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, **_: docs.selectExpr("doc_id", "xxhash64(text) text_key", "fingerprint"))
    docs = spark.createDataFrame([(5, "a", prints["a"]), (None, "b", prints["b"]), (2**60 + 1, "c", prints["c"])], "doc_id long, text string, fingerprint long")
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()} == {(5, 5), (None, 5), (2**60 + 1, 5)}


def test_an_empty_table_gives_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
