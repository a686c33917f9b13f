"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the same bytes, so each gives a sparse incidence matrix of
tokens by bytes, kept in compressed rows. Its product with the transpose of the
other, row by row after Gustavson, links the tokens that share bytes. Where
tokens of both end at the same byte, the text falls into groups; matrices of
groups by tokens link the tokens of a group in the same way.

Texts are encoded once, in blocks, and their ids are stored. How many documents
hold a pair of ids linked is counted over the whole corpus. The frequent pairs,
whose number has a proven bound, are broadcast; links of the rare ones meet
their counts in a join.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stridekit.llm.storage import id_text, stored

#: How byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that are aligned together; a longer text is a block of its own.
BLOCK_CHARS = 1_000_000
#: Entries of a left matrix that are multiplied at a time.
PRODUCT_ENTRIES = 4_000_000
#: At most so many pairs of ids are broadcast with their counts.
FREQUENT_PAIRS = 1_000_000
#: Pairs of ids that a Python worker counts before it hands them on.
COUNTED_PAIRS = 1_000_000


class Rows(NamedTuple):
    """A sparse 0/1 matrix in compressed rows: row i has its entries in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def spans_matrix(ends: np.ndarray) -> Rows:
    """Row i holds the positions from the end of row i - 1 to ``ends[i]``."""
    total = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate([[0], ends]), np.arange(total), total)


def transpose(matrix: Rows) -> Rows:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    order = np.argsort(matrix.columns, kind="stable")
    sizes = np.bincount(matrix.columns, minlength=matrix.width)
    return Rows(np.concatenate([[0], sizes.cumsum()]), rows[order], len(matrix.starts) - 1)


def multiply(left: Rows, right: Rows) -> tuple[Rows, np.ndarray]:
    """The product of two matrices (Gustavson) and the values of its entries.

    A row of the product is the sum of the rows of ``right`` that the row of
    ``left`` names. Rows are taken in blocks of limited size.
    """
    sizes, rows, columns, values = np.diff(right.starts), [], [], []
    at, last = 0, len(left.starts) - 1
    while at < last:
        stop = max(at + 1, int(np.searchsorted(left.starts, left.starts[at] + PRODUCT_ENTRIES, side="right")) - 1)
        named = left.columns[left.starts[at]:left.starts[stop]]
        brought = sizes[named]
        before = brought.cumsum() - brought
        row = np.repeat(np.repeat(np.arange(at, stop), np.diff(left.starts[at:stop + 1])), brought)
        column = right.columns[np.arange(len(row)) + np.repeat(right.starts[named] - before, brought)]
        cells = row * right.width + column
        if (cells[1:] < cells[:-1]).any():
            cells.sort()
        first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(cells) else np.zeros(0, np.int64)
        rows.append(cells[first] // right.width)
        columns.append(cells[first] % right.width)
        values.append(np.diff(first, append=len(cells)))
        at = stop
    if not rows:
        return Rows(np.zeros(last + 1, np.int64), np.zeros(0, np.int64), right.width), np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.bincount(np.concatenate(rows), minlength=last).cumsum()])
    return Rows(starts, np.concatenate(columns), right.width), np.concatenate(values)


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of both sides that share bytes, pair by pair in order."""
    links, _ = multiply(spans_matrix(a_ends), transpose(spans_matrix(b_ends)))
    return np.repeat(np.arange(len(a_ends)), np.diff(links.starts)), links.columns


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[Rows, Rows]:
    """Groups between common ends, as matrices of groups by tokens of each side."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return tuple(spans_matrix(np.searchsorted(ends, common, side="right")) for ends in (a_ends, b_ends))


def shared_group_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of both sides that lie in the same group."""
    a_groups, b_groups = groups(a_ends, b_ends)
    links, _ = multiply(transpose(a_groups), b_groups)
    return np.repeat(np.arange(len(a_ends)), np.diff(links.starts)), links.columns


class Tokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer (B), and the bytes of their tokens."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        model = json.loads(byte_level_json)
        special = {t["content"] for t in model.get("added_tokens", ())}
        # Byte-level files write each byte as a printable character: itself, or one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["model"]["merges"]]
        order = [model["model"]["vocab"][token] for token in merged]
        if order != sorted(order):
            raise ValueError("the byte-level tokenizer doesn't number its tokens in the order of its merges")
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        if max(*ranks.values(), self.b.get_piece_size() - 1) >= 1 << 16:
            raise ValueError("ids are kept in 16 bits, which is too few for one of the vocabularies")
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_widths = np.array(list(map(len, a_bytes)))
        self.b_widths = np.array(list(map(len, self.b_bytes)))
        # Decimal ids with what follows them in the text of the groups.
        self.a_names = [np.array([f"{i}{mark}" for i in range(len(a_bytes))], dtype=object) for mark in ",|"]
        self.b_names = [np.array([f"{i}{mark}" for i in range(len(names))], dtype=object) for mark in ",;"]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides; none if the text is missing or a side doesn't give its bytes back."""
        if not text:
            return [], []
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        whole = (" " + text).encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole or int(self.a_widths[a].sum()) != len(whole):
            return [], []
        return a, b


@lru_cache(maxsize=1)
def tokenizers(byte_level_json: str, piece_model: bytes) -> Tokenizers:
    """The Python worker's tokenizers, kept from task to task."""
    return Tokenizers(byte_level_json, piece_model)


def read_tokenizers(folder: str | None = None, byte_level: str = "byte_bpe_50k.json", piece: str = "piece_bpe_32k.model") -> tuple[str, bytes]:
    """The contents of two stored tokenizers; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, piece), "rb") as b:
        return a.read(), b.read()


def _blocks(sizes: list[int]) -> Iterator[slice]:
    """Neighbouring rows that have at most ``BLOCK_CHARS`` together, or one row each."""
    at, held = 0, 0
    for i, size in enumerate(sizes):
        if i > at and held + size > BLOCK_CHARS:
            yield slice(at, i)
            at, held = i, 0
        held += size
    if at < len(sizes):
        yield slice(at, len(sizes))


def _linked_ids(tools: Tokenizers, a: np.ndarray, b: np.ndarray, a_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of linked ids in each text of a block: the text, the pair and its number of links.

    ``a`` and ``b`` are the ids of all texts after each other, ``a_of`` the text
    of each A token. A text's bytes are its own, so no link leaves it.
    """
    first, second = overlap_links(tools.a_widths[a].cumsum(), tools.b_widths[b].cumsum())
    cells, links = np.unique((a_of[first] << 32) | (a[first] << 16) | b[second], return_counts=True)
    return cells >> 32, cells & 0xFFFFFFFF, links


def _group_texts(tools: Tokenizers, a: np.ndarray, b: np.ndarray, a_starts: np.ndarray) -> list[str]:
    """The groups of each text of a block as text: ``a1,a2|b1;a3|b2,b3``."""
    a_ends, b_ends = tools.a_widths[a].cumsum(), tools.b_widths[b].cumsum()
    a_groups, b_groups = groups(a_ends, b_ends)
    pieces = np.empty(len(a) + len(b), dtype=object)
    a_last, b_last = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    a_last[a_groups.starts[1:] - 1] = 1
    b_last[b_groups.starts[1:] - 1] = 1
    a_place = np.arange(len(a)) + np.repeat(b_groups.starts[:-1], np.diff(a_groups.starts))
    b_place = np.arange(len(b)) + np.repeat(a_groups.starts[1:], np.diff(b_groups.starts))
    pieces[a_place] = np.where(a_last, tools.a_names[1][a], tools.a_names[0][a])
    pieces[b_place] = np.where(b_last, tools.b_names[1][b], tools.b_names[0][b])
    bounds = np.append(a_place, len(pieces))[a_starts].tolist()
    return ["".join(pieces[x:y].tolist())[:-1] for x, y in zip(bounds, bounds[1:], strict=False)]


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, *, id: str = "doc_id", text: str = "text",
                 derive: dict[str, Column] | None = None, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers overlap in every whole text.

    The byte-level tokenizer (A) reads a space and the text; the piece
    tokenizer (B) puts that space there itself. One row per input row:
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    tokens that share bytes), ``n_best`` (links whose pair of ids is linked in
    the most documents of all pairs with that A id, ties included),
    ``count_sum`` (over the links, in how many documents their pair is linked)
    and the columns of ``derive``, expressions over ``groups``, the groups' ids as
    ``a1,a2|b1;a3|b2,b3``; by default that text itself.

    Texts that are null or empty, or whose tokens don't give the bytes back,
    have no tokens and no groups. Repeated rows count as documents of their own;
    null ids stay; other columns are not read.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((byte_level_json, piece_model))
    derive = derive or {"groups": F.col("groups")}

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = tokenizers(*files.value)
        for frame in frames:
            for part in _blocks(frame["text"].str.len().tolist()):
                rows = frame.iloc[part]
                ids = [tools.encode(t) for t in rows["text"]]
                a, b = (np.array([i for pair in ids for i in pair[side]], dtype=np.int64) for side in (0, 1))
                _, pairs, _ = _linked_ids(tools, a, b, np.repeat(np.arange(len(ids)), [len(x) for x, _ in ids]))
                pairs, documents = np.unique(pairs, return_counts=True)
                counted = [np.stack([pairs, documents]).astype("<i8").tobytes()] + [None] * (len(ids) - 1)
                yield pd.DataFrame({"doc_id": rows["doc_id"], "a": [np.array(x, "<u2").tobytes() for x, _ in ids],
                                    "b": [np.array(x, "<u2").tobytes() for _, x in ids], "counted": counted})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = pd.Series(dtype="int64")
        for frame in frames:
            blocks = [np.frombuffer(c, "<i8").reshape(2, -1) for c in frame["counted"]]
            pairs = np.concatenate([seen.index.to_numpy("int64"), *[c[0] for c in blocks]])
            documents = np.concatenate([seen.to_numpy("int64"), *[c[1] for c in blocks]])
            seen = pd.Series(documents).groupby(pairs).sum()
            if len(seen) > COUNTED_PAIRS:
                yield pd.DataFrame({"pair": seen.index, "documents": seen.to_numpy()})
                seen = seen.iloc[:0]
        yield pd.DataFrame({"pair": seen.index, "documents": seen.to_numpy()})

    rows = docs.select(id_text(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    tokens = stored(rows.mapInPandas(encode, "doc_id string, a binary, b binary, counted binary")
                    .withColumn("row", F.monotonically_increasing_id()), "alignment-tokens")
    pairs = (tokens.where("counted IS NOT NULL").select("counted").mapInPandas(count, "pair long, documents long")
             .groupBy("pair").agg(F.sum("documents").alias("documents")))
    pairs = stored(pairs.withColumn("a", F.shiftright("pair", 16)), "alignment-pairs")
    highest = pairs.groupBy("a").agg(F.max("documents").alias("highest"))
    pairs = pairs.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    # No more than ``frequent`` pairs can have so large a share of all documents' pairs.
    total = pairs.agg(F.sum("documents")).first()[0] or 0
    is_frequent = F.col("documents") * F.lit(frequent) >= F.lit(total)
    known = pairs.where(is_frequent).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((known["pair"].to_numpy("int64"), known["documents"].to_numpy("int64"), known["best"].to_numpy("int64")))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = tokenizers(*files.value)
        keys, documents, best = shared.value
        for frame in frames:
            for part in _blocks([2 * len(a) for a in frame["a"]]):
                rows = frame.iloc[part]
                a, b = (np.frombuffer(b"".join(rows[side]), "<u2").astype(np.int64) for side in ("a", "b"))
                n_a, n_b = (rows[side].str.len().to_numpy("int64") // 2 for side in ("a", "b"))
                text_of, pair, links = _linked_ids(tools, a, b, np.repeat(np.arange(len(rows)), n_a))
                place = np.minimum(np.searchsorted(keys, pair), max(0, len(keys) - 1))
                found = keys[place] == pair if len(keys) else np.zeros(len(pair), dtype=bool)

                def total(values: np.ndarray, of: np.ndarray = text_of, texts: int = len(rows)) -> np.ndarray:
                    out = np.zeros(texts, dtype=np.int64)
                    np.add.at(out, of, values)
                    return out

                def split(values: np.ndarray, of: np.ndarray = text_of[~found], texts: int = len(rows)) -> list[np.ndarray]:
                    return np.split(values, np.searchsorted(of, np.arange(1, texts)))

                known_links = np.where(found, links, 0)
                if not len(keys):
                    n_best = count_sum = np.zeros(len(rows), dtype=np.int64)
                else:
                    n_best, count_sum = total(known_links * best[place]), total(known_links * documents[place])
                texts = _group_texts(tools, a, b, np.concatenate([[0], n_a.cumsum()]))
                yield pd.DataFrame({
                    "row": rows["row"], "doc_id": rows["doc_id"], "n_a": n_a, "n_b": n_b,
                    "n_groups": [t.count(";") + 1 if t else 0 for t in texts], "n_links": total(links), "n_best": n_best,
                    "count_sum": count_sum, "groups": texts, "rare": split(pair[~found]), "rare_links": split(links[~found])})

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = f"row long, doc_id string, {', '.join(f'{n} long' for n in numbers)}, groups string, rare array<long>, rare_links array<long>"
    aligned = tokens.select("row", "doc_id", "a", "b").mapInPandas(align, schema)
    aligned = stored(aligned.select("row", F.col("doc_id").cast("long").alias("doc_id"), *numbers, "rare", "rare_links",
                                    *[column.alias(name) for name, column in derive.items()]), "alignment")
    rare = (aligned.select("row", F.explode(F.arrays_zip("rare", "rare_links")).alias("r"))
            .select("row", F.col("r.rare").alias("pair"), F.col("r.rare_links").alias("links"))
            .join(pairs.where(~is_frequent), "pair").groupBy("row")
            .agg(F.sum(F.col("links") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("links") * F.col("documents")).alias("_sum")))
    more = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    return aligned.join(rare, "row", "left").withColumns(more).select("doc_id", *numbers, *derive)
