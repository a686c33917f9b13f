"""Shards that all hold the mixture of sources of the whole corpus.

Proportional stratified interleaving: within each source, rows are shuffled by
a seeded hash and ranked; a row's fractional rank is its place in its source,
from 0 to 1. Sorted by fractional rank, the sources interleave in proportion,
and any contiguous cut has the mixture of the whole. Shards are equal cuts.

Ranks are counted in two levels, so that no source, however large, passes
through one task: rows are ranked inside thin slices of the order, and each
slice starts where the slices before it end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.llm.storage import group_key

#: Slices of one source's shuffled rows, and of the interleaved order.
SLICES = 1024


def _ranked(rows: DataFrame, within: list[str], piece: str, order: list[str], rank: str, total: str) -> DataFrame:
    """Number rows from 0 by ``piece``, then ``order``, separately for each ``within``; ``total`` is how many there are."""
    pieces = rows.groupBy(*within, piece).agg(F.count("*").alias("_n"))
    # At most SLICES rows for each group.
    group = Window.partitionBy(*(within or [F.lit(0)]))
    earlier = group.orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumns({"_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
                                  total: F.sum("_n").over(group)}).drop("_n")
    inside = F.row_number().over(Window.partitionBy(*within, piece).orderBy(*order))
    return (rows.withColumn("_inside", inside).join(offsets, [*within, piece])
            .withColumn(rank, F.col("_before") + F.col("_inside") - 1).drop("_before", "_inside"))


def interleaved_shards(docs: DataFrame, shards: int = 40, *, id: str = "doc_id", text: str = "text",
                       source: str = "source", seed: int = 42) -> DataFrame:
    """Assign every row to one of ``shards`` shards of equal row counts (at most one apart).

    One row per input row: ``doc_id``, ``size`` (bytes of the text and 16 of
    overhead), ``text_crc32``, ``shard`` and ``slot``, the row's gapless place
    in its shard. A null source is a source of its own; a null text has no
    bytes; repeated rows get slots of their own. The same rows and seed always
    give the same shards. Fewer rows than shards leave some shards empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id).alias("doc_id"), (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), group_key(source).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(id)).alias("_shuffle"))
    rows = rows.withColumn("_slice", F.shiftrightunsigned("_shuffle", 54))
    order = ["_shuffle", "doc_id", "text_crc32", "size"]
    # Where a source starts is left to the seed: else all sources of one row would meet in the middle.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source"), 11) / F.lit(float(1 << 53))
    placed = _ranked(rows, ["_source"], "_slice", order, "_rank", "_rows").withColumn(
        "_fraction", (F.col("_rank") + offset) / F.col("_rows"))
    placed = placed.withColumn("_part", F.floor(F.col("_fraction") * SLICES))
    placed = _ranked(placed, [], "_part", ["_fraction", "_source", "_rank"], "_place", "_total")
    shard = F.expr(f"(_place * {shards}L) div _total")
    first = F.expr(f"(shard * _total + {shards - 1}L) div {shards}L")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first)
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot"))
