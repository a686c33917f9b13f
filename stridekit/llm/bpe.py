"""Byte-pair encoding and decoding of whole texts with a stored tokenizer.

The tokenizer (a ``tokenizers`` JSON file) is read once by the driver and
broadcast as text: its size is that of a vocabulary, never of the data.

Long texts are encoded by tree concatenation. A text longer than
``piece_chars`` is cut into pieces, blindly, so also inside words; tasks all
over the cluster encode the pieces; neighbours are then joined pairwise, level
by level. A join re-encodes a window around the cut and grows it until the
window's tokens agree with both sides, which makes the joined ids those of the
whole text (see :func:`join_ids`).
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridekit.llm.storage import id_text

#: Texts of more code points than this are cut into pieces of this size.
PIECE_CHARS = 32_768
#: Encodings of short words kept by a Python worker; when full it starts anew.
KNOWN_WORDS = 800_000
#: Tokens this many bytes from a cut no longer depend on how the cut fell
#: (longest special token, contraction suffixes).
MARGIN = 32

SCHEMA = "doc_id string, token_ids binary, decoded string"


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a stored tokenizer; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Token ids of words, packed; a missing word is encoded on first use."""

    def __init__(self, encoder: Encoder) -> None:
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self.encoder.encode_word(word)
        if len(word) <= 64:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes like the tokenizer it wraps, remembering words it has met.

    Only for tokenizers that drop white space and never merge across it
    (checked on creation): there the ids of a text are those of its words.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._library_ids("a b\nc") != [i for w in "abc" for i in self._library_ids(w)]:
            raise ValueError("the tokenizer keeps white space, so its words can't be encoded apart")
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.model = self.tokenizer.model
        self.words = _Words(self)
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        # Bytes of text that a token stands for: one character of its name each.
        suffix = getattr(self.model, "end_of_word_suffix", None) or ""
        self.widths = np.array([len(n.removesuffix(suffix) if suffix else n) for n in self.names], dtype=np.int64)
        self.letters: dict[str, str] = {}

    def _library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _normal(self, letter: str) -> str:
        """A letter as the model sees it."""
        if self.tokenizer.normalizer:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def encode_word(self, word: str) -> bytes:
        """Packed ids of a text without spaces or line feeds.

        Punctuation after letters is a word of its own, unless lower case adds a mark
        to them (as to a dotted capital I), which goes with the punctuation. Words of
        composed Latin letters, most of a text, are one word to the tokenizer
        too and normalize letter by letter, so the model gets them directly;
        anything else takes the library's whole way.
        """
        stem = word.rstrip(punctuation)
        if len(stem) < len(word) and stem.isalpha() and stem.lower().isalpha():
            return self.words[stem] + self.words[word[len(stem):]]
        if word.isalpha() and max(word) < "\u0250" and word.lower().isalpha():
            try:
                name = "".join(map(self.letters.__getitem__, word))
            except KeyError:
                self.letters |= {c: self._normal(c) for c in word}
                name = "".join(map(self.letters.__getitem__, word))
            return self._pack([t.id for t in self.model.tokenize(name)])
        return self._pack(self._library_ids(word) if word else [])

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, word by word."""
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=self.dtype)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``, special tokens included."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, ids.tolist()))  # what the library does without a decoder

    def width(self, text: str) -> int:
        """Bytes that all tokens of ``text`` stand for."""
        return int(self.widths[self.encode(text)].sum())


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """The Python worker's encoder, kept from task to task with its words."""
    return Encoder(tokenizer_json)


def _settle(text: str, at: int) -> int:
    """The last place up to ``at`` where no character combines with the one before."""
    while 0 < at < len(text) and (unicodedata.category(text[at])[0] == "M" or "ᅠ" <= text[at] <= "ᇿ"):
        at -= 1
    return at


def cut(text: str, size: int) -> list[str]:
    """``text`` in pieces of about ``size`` code points; joined they give it back."""
    places = sorted({0, *(_settle(text, at) for at in range(size, len(text), size)), len(text)})
    return [text[a:b] for a, b in zip(places, places[1:], strict=False)] or [""]


def _agree(one: np.ndarray, one_ends: np.ndarray, other: np.ndarray, other_ends: np.ndarray,
           low: float, high: float, widths: np.ndarray) -> tuple[int, int] | None:
    """Where both encodings of a stretch have the same first token, if all tokens between low and high are equal."""
    a = np.flatnonzero((one_ends - widths[one] >= low) & (one_ends <= high))
    b = np.flatnonzero((other_ends - widths[other] >= low) & (other_ends <= high))
    if len(a) == 0 or len(a) != len(b) or (one[a] != other[b]).any() or (one_ends[a] != other_ends[b]).any():
        return None
    return int(a[0]), int(b[0])


def join_ids(enc: Encoder, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
    """Ids of ``left + right`` from the ids of both, mended around the join.

    Merges run by priority, so a sequence of tokens is the encoding of its text
    as soon as each two neighbours are the encoding of theirs. Tokens a margin
    away from a cut have right neighbours in their own piece; the window has
    right neighbours inside. Where window and piece share tokens outside both
    margins, going from one to the other keeps every pair right. Without such
    tokens the window doubles, at most to the whole of both texts.
    """
    size = 4 * MARGIN
    widths = enc.widths
    while True:
        start, stop = _settle(left, max(0, len(left) - size)), _settle(right, min(len(right), size))
        ids = enc.encode(left[start:] + right[:stop])
        # Positions count the bytes that tokens stand for, from the join.
        before = enc.width(left[start:])
        ends = widths[ids].cumsum() - before
        head, tail = 0, len(ids)
        kept_left, kept_right = left_ids[:0], right_ids[:0]
        agreed = True
        if start:
            left_ends = widths[left_ids].cumsum()
            left_ends -= left_ends[-1] if len(left_ends) else 0
            if found := _agree(left_ids, left_ends, ids, ends, MARGIN - before, -MARGIN, widths):
                kept_left, head = left_ids[:found[0]], found[1]
            else:
                agreed = False
        if stop < len(right):
            right_ends = widths[right_ids].cumsum()
            last = ends[-1] - MARGIN if len(ends) else 0
            if found := _agree(right_ids, right_ends, ids, ends, MARGIN, last, widths):
                kept_right, tail = right_ids[found[0]:], found[1]
            else:
                agreed = False
        if agreed:
            return np.concatenate([kept_left, ids[head:tail], kept_right])
        size *= 2


def join_tree(enc: Encoder, texts: list[str], ids: list[np.ndarray]) -> np.ndarray:
    """Ids of the joined ``texts``: neighbours join pairwise until one is left."""
    while len(texts) > 1:
        pairs = range(0, len(texts) - 1, 2)
        odd = len(texts) % 2 == 1
        ids = [join_ids(enc, texts[i], ids[i], texts[i + 1], ids[i + 1]) for i in pairs] + ids[-1:] * odd
        texts = [texts[i] + texts[i + 1] for i in pairs] + texts[-1:] * odd
    return ids[0]


def encode_documents(docs: DataFrame, tokenizer_json: str, *, id: str = "doc_id", text: str = "text",
                     piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    One row per input row: ``doc_id``, ``token_ids`` (little-endian unsigned
    32-bit integers, no special tokens added) and ``decoded``. A null or empty
    text has no ids and decodes to an empty string. Repeated rows and null ids
    stay as they are; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(id_text(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.char_length("text") > piece_chars

    def out(doc_ids: list, ids: list[np.ndarray], enc: Encoder) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": doc_ids,
                             "token_ids": [i.astype("<u4").tobytes() for i in ids],
                             "decoded": [enc.decode(i) for i in ids]})

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(shared.value)
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at:at + 500]
                yield out(part["doc_id"].tolist(), [enc.encode(t) for t in part["text"]], enc)

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                parts = cut(row.text, piece_chars)
                yield pd.DataFrame({"doc_id": [row.doc_id] * len(parts), "row": row.row,
                                    "piece": range(len(parts)), "text": parts})

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(shared.value)
        for frame in frames:
            yield frame.assign(ids=[enc.encode(t).tobytes() for t in frame["text"]])

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        enc = encoder(shared.value)
        frame = frame.sort_values("piece")
        ids = join_tree(enc, frame["text"].tolist(), [np.frombuffer(i, dtype=enc.dtype) for i in frame["ids"]])
        return out(frame["doc_id"].tolist()[:1], [ids], enc)

    short = rows.where(~is_long).mapInPandas(whole, SCHEMA)
    long = (
        rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
        .mapInPandas(pieces, "doc_id string, row long, piece int, text string")
        .repartition("row", "piece")  # the pieces of one text go to many tasks
        .mapInPandas(encoded, "doc_id string, row long, piece int, text string, ids binary")
        .groupBy("row").applyInPandas(joined, SCHEMA)
    )
    return short.unionByName(long).withColumn("doc_id", F.col("doc_id").cast("long"))
