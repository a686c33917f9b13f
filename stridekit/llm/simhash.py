"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the majority vote, bit by bit, of the hashes
of its word shingles; near copies differ in few bits. Pairs are found by
pigeonring filtering: with the fingerprint as a ring of eight segments and at
most ``d`` differing bits, some chain of consecutive segments has, for each of
its lengths ``l``, at most ``l * d / 8`` differences. The chain's first
segments must therefore be equal, and the next ones differ in one bit at most,
so one of their halves is equal too: both together are the join key, far more
selective than one equal segment. The whole chain is then checked, and at full
length it is the Hamming distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.llm.storage import id_text, stored
from stridekit.operators.graph import connected_components

SEGMENTS = 8
#: Shingles whose bits are counted at a time.
BLOCK = 65_536
#: Fingerprints that may share a join key before the key gets longer.
CROWD = 500
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the shingles of ``words`` words, A to Z in lower case; 0 without words."""
    parts = (text or "").encode().translate(LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *ends[:-words].tolist()] if len(parts) >= words else [0]
    stops = (ends[words - 1:] - 1).tolist() if len(parts) >= words else [len(joined)]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts[at:at + BLOCK], stops[at:at + BLOCK], strict=True)], dtype=">u8")
        votes += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, *, id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (its 64 bits as a signed long) of every whole text."""
    def compute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([fingerprint(t, words) for t in frame["text"]], dtype="u8").view("i8")
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_key": frame["text_key"], "fingerprint": prints})

    rows = docs.select(id_text(id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    return rows.mapInPandas(compute, "doc_id string, text_key long, fingerprint long").withColumn("doc_id", F.col("doc_id").cast("long"))


def _turn(value: Column, start: Column) -> Column:
    """Rotate 64 bits so that segment ``start`` comes first."""
    bits = start * (64 // SEGMENTS)
    return F.call_function("shiftleft", value, bits).bitwiseOR(F.call_function("shiftrightunsigned", value, 64 - bits))


def _bits(value: Column, low: int, count: int) -> Column:
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << count) - 1))


def close_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes whose fingerprints differ in 1 to ``distance`` bits (7 at most).

    ``prints`` has a row per distinct fingerprint: ``node`` and ``fingerprint``.
    """
    if not 1 <= distance < SEGMENTS:
        raise ValueError(f"distance must be from 1 to {SEGMENTS - 1}")
    width = 64 // SEGMENTS
    equal = width * (math.ceil(SEGMENTS / distance) - 1)  # bits without any difference
    half = (width * min(SEGMENTS, math.ceil(2 * SEGMENTS / distance) - 1) - equal) // 2  # two of these have one at most
    rest = 64 - equal - half
    # Where many fingerprints share a key, one of distance + 1 parts of their other bits is equal too.
    part = math.ceil(rest / (distance + 1))

    turned = F.col("turned")
    top, after = _bits(turned, 64 - equal, equal), 64 - equal - 2 * half
    keys = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftleft(top, half).bitwiseOR(_bits(turned, after + half, half)).alias("key"),
                 _bits(turned, 0, rest).alias("other")),
        F.struct(F.lit(1).alias("half"), F.shiftleft(top, half).bitwiseOR(_bits(turned, after, half)).alias("key"),
                 F.shiftleft(_bits(turned, after + half, half), after).bitwiseOR(_bits(turned, 0, after)).alias("other")))
    keyed = (
        prints.select("node", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("start"))
        .withColumn("turned", _turn(F.col("fingerprint"), F.col("start")))
        .select("node", "fingerprint", "start", F.explode(keys).alias("k")).select("node", "fingerprint", "start", "k.*")
    )
    crowd = F.count("*").over(Window.partitionBy("start", "half", "key"))
    parts = F.array(*[F.struct(F.lit(i).alias("part"), _bits(F.col("other"), i * part, part).alias("value"))
                      for i in range(distance + 1)])
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("value")))
    keyed = (keyed.withColumn("crowd", crowd).where("crowd > 1")
             .select("node", "fingerprint", "start", "half", "key",
                     F.explode(F.when(F.col("crowd") > CROWD, parts).otherwise(whole)).alias("p"))
             .select("node", "fingerprint", "start", "half", "key", "p.*"))
    on = ["start", "half", "key", "part", "value"]
    pairs = keyed.withColumnsRenamed({"node": "a", "fingerprint": "fa"}).join(
        keyed.withColumnsRenamed({"node": "b", "fingerprint": "fb"}), on).where("a < b")
    differing = _turn(F.col("fa").bitwiseXOR(F.col("fb")), F.col("start"))
    chain = F.lit(True)
    for length in range(1, SEGMENTS + 1):
        chain &= F.bit_count(F.shiftrightunsigned(differing, 64 - width * length)) <= length * distance // SEGMENTS
    return pairs.where(chain).select("a", "b").distinct()


def _first_rows(prints: DataFrame, distance: int, order: list[Column]) -> DataFrame:
    """Every distinct fingerprint with its ``component`` (the smallest fingerprint that links lead to) and ``first`` row by ``order``.

    Rows are reduced to their fingerprints before anything is dealt by group.
    """
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(F.struct(*order)).alias("first")), "simhash-nodes")
    pairs = stored(close_pairs(firsts.select("fingerprint", F.col("fingerprint").alias("node")), distance), "simhash-pairs")
    linked = pairs.select(F.col("a").alias("fingerprint")).union(pairs.select("b")).distinct()
    components = connected_components(linked, pairs, [], "fingerprint")
    return firsts.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", words: int = 3,
                    distance: int = 3) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Documents link when their fingerprints differ in ``distance`` bits at most;
    ``component_id`` is the smallest id that links lead to, its own included.
    One row per input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``. Null and empty texts have fingerprint 0 and link like any
    other. Rows without an id link too; their group is null if it has no id at
    all. Equal fingerprints are compared once, so groups of copies cost no more
    than one document.
    """
    prints = stored(fingerprints(docs, id=id, text=text, words=words), "simhash")
    groups = _first_rows(prints, distance, [F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id")])
    smallest = groups.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    of_print = stored(groups.join(smallest, "component").select("fingerprint", "component_id"), "simhash-groups")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", words: int = 3,
                            distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows without an id come after all others. Of rows that share this id, one
    stays; a different text with the same id belongs to a group of its own.
    """
    prints = stored(fingerprints(docs, id=id, text=text, words=words), "simhash")
    order = [F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("text_key")]
    name = F.coalesce(F.col("first.doc_id").cast("string"), F.lit(""))
    chosen = (_first_rows(prints, distance, order).groupBy("component").agg(F.min("first").alias("first"))
              .select(name.alias("name"), F.col("first.text_key").alias("text_key")))
    # A row is wrapped, so that its column names can't clash with those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(id_text(id), F.lit("")).alias("name"), F.xxhash64(text).alias("text_key"))
    place = F.row_number().over(Window.partitionBy("name", "text_key").orderBy(F.lit(0)))
    return rows.join(chosen, ["name", "text_key"], "left_semi").withColumn("place", place).where("place = 1").select("row.*")
