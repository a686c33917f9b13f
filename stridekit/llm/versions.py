"""Document fingerprints that tell how two versions differ.

A fingerprint is an invertible Bloom lookup table of paragraph digests: every
digest is added to three cells, each holding a count, the exclusive-or of its
digests and that of their check sums. Subtracting one table from another
cancels all common paragraphs; peeling cells that hold a single digest then
recovers exactly the paragraphs found in only one version. A table too small
for the difference fails to peel, and a larger one is tried.

Cells of a whole batch of documents lie in numpy arrays and are peeled
together.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of each of the three parts of a fingerprint; retries double them.
CELLS = 3
#: A paragraph ends with its line, or after a word with punctuation, so that long lines have several.
BREAK = re.compile(r"\n+|(?<=[^\w\s]) +")
#: Peeling ends long before, or else by chance matches that a larger table won't have.
ROUNDS = 200
MIX = np.uint64(0x9E3779B97F4A7C15)


def digests(text: str) -> np.ndarray:
    """64-bit digests of the paragraphs; a repeated one differs by how often it came before."""
    seen: Counter[str] = Counter()
    out = []
    for paragraph in BREAK.split(text):
        if paragraph:
            out.append(xxhash.xxh64_intdigest(paragraph, seen[paragraph]))
            seen[paragraph] += 1
    return np.array(out, dtype=np.uint64)


def _check(keys: np.ndarray) -> np.ndarray:
    return ((keys ^ (keys >> np.uint64(29))) * MIX) >> np.uint64(32)


def _cells(keys: np.ndarray, size: int) -> np.ndarray:
    """The cell of each key in each of the three parts; other sizes deal the keys anew."""
    out = []
    for part in range(3):
        mixed = (keys + np.uint64(size * 3 + part)) * MIX
        mixed ^= mixed >> np.uint64(32)
        out.append((mixed * MIX >> np.uint64(33)) % np.uint64(size) + np.uint64(part * size))
    return np.stack(out).astype(np.int64)


class Tables:
    """Lookup tables of one size for a batch of documents."""

    def __init__(self, sets: list[np.ndarray], size: int) -> None:
        self.size = size
        shape = (len(sets), 3 * size)
        self.count = np.zeros(shape, np.int64)
        self.keys, self.checks = np.zeros(shape, np.uint64), np.zeros(shape, np.uint64)
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        self._add(owners, np.concatenate(sets) if sets else np.zeros(0, np.uint64), 1)

    def _add(self, owners: np.ndarray, keys: np.ndarray, signs: np.ndarray | int) -> None:
        checks = _check(keys)
        for cells in _cells(keys, self.size):
            np.add.at(self.count, (owners, cells), signs)
            np.bitwise_xor.at(self.keys, (owners, cells), keys)
            np.bitwise_xor.at(self.checks, (owners, cells), checks)

    def packed(self) -> list[str]:
        """Each table as text."""
        columns = [self.count.astype("<u2"), self.keys.astype("<u8"), self.checks.astype("<u4")]
        return [base64.b64encode(b"".join(c[i].tobytes() for c in columns)).decode() for i in range(len(self.count))]

    def subtract(self, other: Tables) -> None:
        self.count -= other.count
        self.keys ^= other.keys
        self.checks ^= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """How many digests each table holds, and which tables could be emptied."""
        found = np.zeros(len(self.count), np.int64)
        for _ in range(ROUNDS):
            single = (np.abs(self.count) == 1) & (_check(self.keys) == self.checks)
            owners, cells = np.nonzero(single)
            own = _cells(self.keys[owners, cells], self.size)
            real = own[cells // self.size, np.arange(len(cells))] == cells  # else a chance match of check sums
            owners, cells, own = owners[real], cells[real], own[:, real]
            if not len(owners):
                break
            keys, signs = self.keys[owners, cells], self.count[owners, cells]
            # A digest alone in several of its cells counts in the first of them.
            first = np.ones(len(owners), bool)
            for part in range(2):
                first &= ~((cells >= (part + 1) * self.size) & single[owners, own[part]]
                           & (self.keys[owners, own[part]] == keys))
            owners, keys, signs = owners[first], keys[first], signs[first]
            self._add(owners, keys, -signs)
            np.add.at(found, owners, 1)
        return found, ~(self.count.any(axis=1) | self.keys.any(axis=1))


def differences(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many digests each two sets don't share, from their tables alone."""
    out = np.zeros(len(ones), np.int64)
    # The difference in counts is a lower bound; smaller tables couldn't peel.
    least = np.array([abs(len(a) - len(b)) for a, b in zip(ones, others, strict=True)], dtype=np.int64)
    todo, size = np.arange(len(ones)), CELLS
    while len(todo):
        now = todo[least[todo] <= 3 * size]
        tables = Tables([ones[i] for i in now], size)
        tables.subtract(Tables([others[i] for i in now], size))
        found, done = tables.peel()
        out[now[done]] = found[done]
        todo = np.setdiff1d(todo, now[done])
        size *= 2
    return out


def likeness(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Share of common paragraphs among all paragraphs of each two texts; 1 if neither has any."""
    both = np.array([len(a) + len(b) for a, b in zip(ones, others, strict=True)], dtype=np.int64)
    apart = differences(ones, others)
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def with_next_text(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next higher id; after the last comes the first.

    Ids are cut into ranges, a few for each shuffle partition; each range also
    gets the first row of the next one, so texts are shuffled once and no task
    sees more than its ranges. Rows without an id have an empty next text. Null
    texts are empty. Rows with equal ids follow each other by text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.select(F.col(id).cast("double").alias("id")).stat.approxQuantile(
        "id", [i / parts for i in range(1, parts)], 1 / (4 * parts))))
    ranges = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="_id", outputCol="_range",
                        handleInvalid="keep") if bounds else None
    rows = rows.withColumn("_id", F.col("doc_id").cast("double"))
    rows = ranges.transform(rows) if ranges else rows.withColumn("_range", F.lit(0.0))
    # One row per range, so this list is small for any number of documents.
    starts = sorted((r["_first"], r["_range"]) for r in rows.where("doc_id IS NOT NULL").groupBy("_range").agg(
        F.min("doc_id").alias("_first")).collect())
    ends = [(first, starts[i - 1][1], i == 0) for i, (first, _) in enumerate(starts)]
    seams = spark.createDataFrame(ends, "doc_id long, _before double, _wraps boolean")
    placed = rows.join(F.broadcast(seams), "doc_id", "left").select("doc_id", "text", F.explode(F.array_compact(F.array(
        F.struct(F.col("_range").alias("range"), F.lit(0).alias("after")),
        F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("range"), F.lit(1).alias("after")))
    ))).alias("_at")).select("_at.*", "doc_id", "text")

    def pair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                if last is not None and not last.after:
                    out.append((last.doc_id, last.text, row.text if row.range == last.range else ""))
                last = row if not pd.isna(row.doc_id) else None
                if last is None:
                    out.append((None, row.text, ""))
            yield _pairs(out)
        if last is not None and not last.after:
            yield _pairs([(last.doc_id, last.text, "")])

    return (placed.repartition(parts, "range").sortWithinPartitions("range", "after", "doc_id", "text")
            .mapInPandas(pair, "doc_id long, text string, next_text string"))


def _pairs(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["doc_id", "text", "next_text"])
    return out.astype({"doc_id": "Int64"})


def edited(text: str, other: str) -> str:
    """``text`` whose last half is replaced by as many first characters of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def compare_versions(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited version, and how like they are.

    The edited version ends with the beginning of the next document (see
    :func:`edited`). One row per input row: ``doc_id``, ``n_chars``,
    ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (likeness to the edited version and to the next document).
    """
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at:at + 500]
                changed = [edited(a, b) for a, b in zip(part["text"], part["next_text"], strict=True)]
                own, new = ([digests(t) for t in texts] for texts in (part["text"], changed))
                # The next text is mostly that of the next row.
                after = zip([*part["text"].iloc[1:], None], [*own[1:], None], part["next_text"], strict=True)
                following = [known if text == wanted else digests(wanted) for text, known, wanted in after]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array, "n_chars": part["text"].str.len().array, "edited_text": changed,
                    "fingerprint": Tables(own, CELLS).packed(), "edited_fingerprint": Tables(new, CELLS).packed(),
                    "near_edited": likeness(own, new), "near_next": likeness(own, following)})

    return with_next_text(docs, id=id, text=text).mapInPandas(
        compare, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
