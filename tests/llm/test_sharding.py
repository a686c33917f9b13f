"""Shards: equal counts, gapless slots and the mixture of the whole in each."""

import zlib
from collections import Counter

import pytest

from stridekit.llm import sharding


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_match_the_mixture(spark, shards):
    rows = [(i, f"text {i % 50}", "big" if i % 3 else f"s{i % 4}" if i % 9 else None, 5) for i in range(1500)]
    rows += [(1500, None, "s1", 0), (7, "text 7", "big", 5), (None, "", "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    out = sharding.interleaved_shards(docs, shards).collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    counts = Counter(r.shard for r in out)
    assert set(counts) == set(range(shards)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(count))
    text, source = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    assert all(r["size"] == len(text[r.doc_id] or "") + 16 and r.text_crc32 == zlib.crc32((text[r.doc_id] or "").encode()) for r in out)
    whole = Counter(source[r.doc_id] for r in out)
    inside = Counter((source[r.doc_id], r.shard) for r in out)
    assert all(abs(inside[s, k] - n / shards) < 2 for s, n in whole.items() for k in range(shards))
    again = sharding.interleaved_shards(docs.repartition(3), shards).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in out}


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "doc_id long, text string, source string")
    assert sorted(r.slot for r in sharding.interleaved_shards(docs, 40).collect()) == [0, 0]
    assert sharding.interleaved_shards(docs.limit(0), 40).count() == 0


def test_many_sources_of_one_row_spread_over_all_shards(spark):
    rows = [(i, "", "big" if i < 1000 else f"s{i}") for i in range(2000)]
    out = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 40).collect()
    big = Counter(r.shard for r in out if r.doc_id < 1000)
    assert len(big) == 40 and all(10 <= n <= 40 for n in big.values())
