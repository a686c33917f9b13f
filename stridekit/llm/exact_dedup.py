"""Exact duplicates by a persistent index of text digests.

The index is a table of digests, bucketed and sorted by digest, that outlives a
run. New documents are reduced to one row per digest, deduplicated by a
sort-merge anti-join against the index, for which the index itself is neither
shuffled nor collected, and appended. What a digest's first batch kept stays:
later copies are dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.storage import stored
from stridekit.session import work_path

#: Digests that one bucket is planned for: some 50 MB.
BUCKET_DIGESTS = 1_000_000
#: A text with more than this share of all rows counts as crowded; there are fewer than 1 / share of them.
CROWDED_SHARE = 1 / 1024


def open_index(spark: SparkSession, name: str, path: str, buckets: int) -> str:
    """Make or reopen the digest index ``name`` whose files lie at ``path``; returns its table name.

    An index keeps the number of buckets that it was made with.
    """
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS `{name}` (digest BINARY, keep_id BIGINT) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")
    return f"`{name}`"


def text_digests(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of every whole text; null counts as empty."""
    whole = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    return docs.select(F.col(id).cast("long").alias("doc_id"), F.unhex(F.sha2(whole, 256)).alias("digest"))


def append_new(digests: DataFrame, index: str) -> None:
    """Add to the index the digests that it doesn't have, each with its largest ``doc_id`` (null only if all are).

    Running it again with the same rows adds nothing, so a failed run can be repeated.
    """
    spark = digests.sparkSession
    # Written first: the optimizer would otherwise join before it aggregates, and all copies of a text would meet in one task.
    batch = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id")), "digest-batch")
    batch.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti").write.insertInto(index)


def duplicates(digests: DataFrame, index: str) -> DataFrame:
    """Every row of ``digests`` with the document that the index keeps for its text.

    Adds ``keep_id``, ``group_size`` (rows of ``digests`` with this text) and
    ``kept``; where rows share the kept id and text, all of them are marked as
    kept. Crowded texts are looked up in a broadcast table, whose size is bounded by
    their share of all rows, so that no task gets all rows of one text.
    """
    known = digests.sparkSession.table(index).hint("merge")
    groups = stored(digests.groupBy("digest").agg(F.count("*").alias("group_size")).join(known, "digest"), "digest-groups")
    crowded = F.col("group_size") > F.lit((groups.agg(F.sum("group_size")).first()[0] or 0) * CROWDED_SHARE)
    few = F.broadcast(groups.where(crowded))
    rows = digests.join(few, "digest").unionByName(
        digests.join(few, "digest", "left_anti").join(groups.where(~crowded).hint("merge"), "digest"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def mark_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", batches: int = 2) -> DataFrame:
    """Which document stays of each set of equal texts: the one with the largest id.

    One row per input row: ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and
    ``kept``. The documents go through a new index in ``batches``, largest ids
    first, so that what the index keeps is never replaced; rows without an id come
    last, and one of them stays only if no equal text has an id. Null texts equal
    empty ones. Other columns are not read.
    """
    spark = docs.sparkSession
    digests = stored(text_digests(docs, id=id, text=text), "digests")
    rows, low, high = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    path = work_path(spark, "digest-index")
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / BUCKET_DIGESTS))
    index = open_index(spark, path.rsplit("/", 1)[-1].replace("-", "_"), path, buckets)
    # Batch 0 has the largest ids; ids are cut into equal ranges, rows without one belong to the last.
    batch = F.lit(batches - 1) if low is None or low == high else F.coalesce(
        F.least(F.floor((F.lit(high) - F.col("doc_id").cast("double")) / (high - low) * batches), F.lit(batches - 1)), F.lit(batches - 1))
    for number in range(batches):
        append_new(digests.where(batch == number), index)
    return duplicates(digests, index)
