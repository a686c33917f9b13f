"""Exact duplicates against a plain grouping, in one go and batch by batch."""

import hashlib

from pyspark.sql import functions as F

from stridekit.llm import exact_dedup
from stridekit.session import work_path

ROWS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "A"), (7, "a "), (8, "é"), (9, "é"), (None, "b"), (None, "only"), (None, "only"),
        (2**60 + 1, "big"), (2**60, "big"), (10, "x" * 100_000), (11, "x" * 100_000), (12, "x" * 99_999), (13, "dup"), (13, "dup")]


def plain(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted(map(tuple, df.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest"))).collect()), key=str)


def test_each_text_keeps_its_largest_id(spark):
    docs = spark.createDataFrame([(*r, b"", 1) for r in ROWS], "doc_id long, text string, digest binary, keep_id int")
    for batches in (1, 2, 5):
        assert found(exact_dedup.mark_duplicates(docs, batches=batches)) == plain(ROWS)


def test_a_crowded_text_and_many_single_ones(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i}" if i % 7 else f"twin {i // 2}") for i in range(6000)]
    assert found(exact_dedup.mark_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == plain(rows)


def test_empty_table_and_equal_ids(spark):
    assert exact_dedup.mark_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(7, "a"), (7, "b")]
    assert found(exact_dedup.mark_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == plain(rows)


def test_the_index_persists_and_is_not_shuffled(spark):
    path = work_path(spark, "digest-index-test")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    digests = [exact_dedup.text_digests(spark.createDataFrame(r, "doc_id long, text string")) for r in (
        [(1, "a"), (2, "b")], [(9, "a"), (8, "c"), (7, "c")])]
    index = exact_dedup.open_index(spark, name, path, 8)
    exact_dedup.append_new(digests[0], index)
    spark.sql(f"DROP TABLE {index}")  # the files of an external table stay
    index = exact_dedup.open_index(spark, name, path, 8)
    exact_dedup.append_new(digests[1], index)
    exact_dedup.append_new(digests[1], index)  # repeated after a failure, say
    assert sorted(r.keep_id for r in spark.table(index).collect()) == [1, 2, 8]
    assert sorted((r.doc_id, r.kept) for r in exact_dedup.duplicates(digests[1], index).collect()) == [(7, False), (8, True), (9, False)]
    # Only the batch is exchanged: the index is read in its buckets.
    batch = digests[1].groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    joined = batch.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
