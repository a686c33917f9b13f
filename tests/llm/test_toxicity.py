"""Toxicity scores on held-out texts; all texts are made up for the test."""

import random

import numpy as np

from stridekit.llm import toxicity


def make(n, seed):
    """Texts are toxic when an insult and a group's name meet; either alone is harmless."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        words = [f"word{chr(97 + pick.randrange(26))}{chr(97 + pick.randrange(26))}" for _ in range(pick.randrange(5, 60))]
        insult, group = pick.random() < 0.5, pick.random() < 0.5
        words += ["blockheads"] * insult + ["neighbours"] * group
        pick.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    return rows


def test_pairs_of_terms_are_learned(spark):
    rows = make(1500, 1)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, label double")
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows] + [(1, None, "x"), (None, 1, "x")], "doc_id long, toxic int, text string")
    model = toxicity.train_on_labels(docs, labels)
    test = make(500, 2)
    scored = toxicity.with_toxicity(spark.createDataFrame(test, "doc_id long, text string, toxic int"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.97


def test_factor_sums_equal_all_pairs():
    pick = np.random.default_rng(0)
    model = toxicity.FactorizationMachine(0.3, pick.normal(size=toxicity.TERMS), pick.normal(size=(toxicity.TERMS, 4)))
    terms = np.array([5, 9, 77, 1000])
    pairs = sum(model.factors[a] @ model.factors[b] for i, a in enumerate(terms) for b in terms[:i])
    want = 0.3 + model.weights[terms].sum() + pairs
    assert np.allclose(model.raw(np.concatenate([terms, terms[:0]]), np.array([4, 0])), [want, 0.3])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "ha " * 100_000), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train_on_labels(docs, none)
    assert [r.score for r in toxicity.with_toxicity(docs, model).collect()] == [0.5] * 4
    assert toxicity.with_toxicity(docs.limit(0), model).count() == 0
