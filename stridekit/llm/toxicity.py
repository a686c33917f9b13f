"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term. A factorization machine also gives
every term a short vector, and each pair of terms in a text adds the product of
their vectors: an insult next to a group's name can weigh more than both alone.
The pairs cost nothing extra, since their sum follows from sums over single
terms.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Hashed terms; the model has this many weights and vectors, whatever the corpus.
TERMS = 1 << 18


def _term(word: str) -> int:
    return zlib.crc32(word.encode()) % TERMS


class _Terms(dict):
    """Hashed terms of words met before; starts anew when it has many."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = term = _term(word)
        return term


_known = _Terms()


def text_terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a whole text, lower-cased; letters only."""
    words = set(WORD.findall((text or "").lower()))
    return np.unique(np.fromiter(map(_known.__getitem__, words), np.int64, len(words)))


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # one per term
    factors: np.ndarray  # one row per term

    def raw(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log odds of texts whose terms lie one after the other in ``terms``."""
        linear, sums, squares = _sums(self.weights[terms], self.factors[terms], lengths)
        return self.bias + linear + 0.5 * (sums ** 2 - squares).sum(axis=1)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of being toxic for texts given by their terms."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        return _logistic(self.raw(np.concatenate(texts) if texts else np.zeros(0, np.int64), lengths))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _sums(weights: np.ndarray, factors: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums over each text's terms of the weights, the factors and their squares."""
    out = []
    starts = np.cumsum(lengths) - lengths
    some = lengths > 0
    for values in (weights, factors, factors ** 2):
        total = np.zeros((len(lengths), *values.shape[1:]), np.float64)
        if some.any():
            total[some] = np.add.reduceat(values, starts[some], axis=0)
        out.append(total)
    return tuple(out)


def _signal(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Chi-square statistic of each term's presence with the labels."""
    terms, n = np.concatenate(texts), len(texts)
    present = np.bincount(terms, minlength=TERMS)
    toxic = np.bincount(terms, np.repeat(labels, [len(t) for t in texts]), TERMS)
    share = labels.mean()
    expected = present * share
    spread = expected * (1 - share) * (1 - present / n)
    return np.divide((toxic - expected) ** 2, spread, out=np.zeros(TERMS), where=spread > 0)


def train(texts: list[np.ndarray], labels: np.ndarray, *, rank: int = 4, steps: int = 3000, rate: float = 0.3,
          penalty: float = 1e-4, least_signal: float = 20.0, seed: int = 42) -> FactorizationMachine:
    """Fit by mini-batches with adaptive steps on the logistic loss.

    Only terms whose chi-square statistic with the labels is at least
    ``least_signal`` take part. The others, nearly all of a vocabulary, would let
    the model learn the texts by heart; they keep zero weights.
    """
    pick = np.random.default_rng(seed)
    weights, factors = np.zeros(TERMS), np.zeros((TERMS, rank))
    if not len(texts):
        return FactorizationMachine(0.0, weights, factors)
    common = np.flatnonzero(_signal(texts, labels) >= least_signal)
    place = np.full(TERMS, -1)
    place[common] = np.arange(len(common))
    texts = [(p := place[t])[p >= 0] for t in texts]
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(mean / (1 - mean)))
    w, v = np.zeros(len(common)), pick.normal(0, 0.01, (len(common), rank))
    w_seen, v_seen, b_seen = np.full(w.shape, 1e-6), np.full(v.shape, 1e-6), 1e-6
    batches = max(1, len(texts) // 64)
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(pick.permutation(len(texts)), batches):
            lengths = np.array([len(texts[i]) for i in batch])
            terms = np.concatenate([texts[i] for i in batch])
            linear, sums, squares = _sums(w[terms], v[terms], lengths)
            error = _logistic(bias + linear + 0.5 * (sums ** 2 - squares).sum(axis=1)) - labels[batch]
            own, at = np.unique(terms, return_inverse=True)
            each = np.repeat(error, lengths)
            pull = np.bincount(at, each, len(own))
            gw = pull / len(batch) + penalty * w[own]
            gv = np.stack([np.bincount(at, each * np.repeat(sums[:, f], lengths), len(own)) for f in range(rank)], axis=1)
            gv = (gv - pull[:, None] * v[own]) / len(batch) + penalty * v[own]
            w_seen[own] += gw ** 2
            v_seen[own] += gv ** 2
            w[own] -= rate * gw / np.sqrt(w_seen[own])
            v[own] -= 0.1 * rate * gv / np.sqrt(v_seen[own])
            b_seen += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(b_seen)
    weights[common], factors[common] = w, v
    return FactorizationMachine(bias, weights, factors)


def train_on_labels(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", label: str = "toxic",
                    most_texts: int = 8000, seed: int = 42) -> FactorizationMachine:
    """Fit a model on documents labelled 0 or 1.

    ``labels`` has ``id`` and ``label``; rows lacking either don't count. Of more
    than ``most_texts`` labelled rows, that many with the smallest seeded hash of
    their id are used: the only bound, and what keeps the fit on the driver
    small. Of documents that share an id, one counts. Without labelled documents
    the model scores everything alike.
    """
    known = (labels.where(F.col(id).isNotNull() & F.col(label).isNotNull())
             .select(F.col(id).cast("long").alias("doc_id"), F.col(label).cast("double").alias("label")).distinct()
             .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label").limit(most_texts))

    def terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"],
                                "terms": [text_terms(t).astype("<i4").tobytes() for t in frame["text"]]})

    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).join(known, "doc_id")
    one_each = rows.mapInPandas(terms, "doc_id long, label double, terms binary").groupBy("doc_id", "label").agg(
        F.min("terms").alias("terms"))
    found = sorted(one_each.collect())
    return train([np.frombuffer(r["terms"], "<i4").astype(np.int64) for r in found],
                 np.array([r["label"] for r in found]), seed=seed)


def with_toxicity(docs: DataFrame, model: FactorizationMachine, *, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(shared.value.scores([text_terms(t) for t in texts]), dtype="float64")

    compute.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(score, F.pandas_udf(compute, "double")(text))
