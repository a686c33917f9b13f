"""Mixtures: budgets, caps and repeatability."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridekit.llm import mixing


def closest(sizes, counts, budget):
    return max(t for n in itertools.product(*(range(c + 1) for c in counts)) if (t := int((n * sizes).sum())) <= budget)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 12) | st.integers(3_000, 32_000), st.integers(1, 3), min_size=1, max_size=5), st.floats(0, 1))
def test_small_budgets_are_met_as_closely_as_possible(lengths, part):
    sizes, counts = np.array(list(lengths)), np.array(list(lengths.values()))
    budget = int(part * (sizes * counts).sum())
    taken = mixing.fill_budget(sizes, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all() and (taken * sizes).sum() == closest(sizes, counts, budget)


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.integers(3_000, 32_000), st.integers(1, 3), min_size=1, max_size=5), st.floats(0, 1))
def test_budgets_that_are_too_large_for_the_whole_programme(lengths, part):
    sizes, counts = np.array(list(lengths)), np.array(list(lengths.values()))
    budget = int(part * (sizes * counts).sum())
    before, mixing.WHOLE_WORDS = mixing.WHOLE_WORDS, 0
    try:
        taken = mixing.fill_budget(sizes, counts, budget)
    finally:
        mixing.WHOLE_WORDS = before
    assert (taken >= 0).all() and (taken <= counts).all() and (taken * sizes).sum() == closest(sizes, counts, budget)


def test_a_long_document_displaces_shares_of_shorter_ones():
    assert (mixing.fill_budget(np.array([30_187, 3_049]), np.array([1, 3]), 33_372) == [1, 1]).all()


@pytest.mark.parametrize("lengths, budget, words", [
    ({90_000: 1, 80_000: 1}, 100_000, 90_000), ({500_000: 1, 1_000: 500}, 800_000, 800_000),
    ({60_000: 1, 30_000: 1}, 85_000, 60_000), ({100_000: 3, 70_000: 2, 7: 1}, 240_010, 240_007)])
def test_documents_longer_than_the_fine_range(lengths, budget, words):
    sizes, counts = np.array(list(lengths)), np.array(list(lengths.values()))
    taken = mixing.fill_budget(sizes, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all() and (taken * sizes).sum() == words


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(mixing.FINE_WORDS, 9 * mixing.FINE_WORDS), st.integers(1, 2), min_size=1, max_size=6), st.floats(0, 1))
def test_long_documents_come_as_close_as_they_can(lengths, part):
    sizes, counts = np.array(list(lengths)), np.array(list(lengths.values()))
    budget = int(part * (sizes * counts).sum())
    taken = mixing.fill_budget(sizes, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    assert (taken * sizes).sum() == max(t for n in itertools.product(*(range(c + 1) for c in counts)) if (t := (n * sizes).sum()) <= budget)


def test_many_long_documents():
    sizes = np.unique(np.random.default_rng(1).integers(mixing.FINE_WORDS, 2_000_000, 3_000))
    for budget in (10_000_000, 40_000_000, 1_234_567_890, int(sizes.sum()) - 7_000_000):
        taken = mixing.fill_budget(sizes, np.ones_like(sizes), budget)
        assert taken.max() == 1 and 0 <= budget - (taken * sizes).sum() < 100


def plain_targets(sizes, weights, most):
    """Share by weight and pass on what a full source can't take, until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / sum(weight[s] for s in rest) if rest else 0
        over = [s for s in rest if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in rest}
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("shape", [[300, 3, 40, 5, 500], [1, 900], [50, 50, 50], [7]])
def test_mixture(spark, shape):
    rows, n = [], 0
    for s, count in enumerate(shape):
        for i in range(count):
            rows.append((n, "w " * (1 + (i * 7 + s) % 23), None if s == 2 else f"s{s}", -1))
            n += 1
    rows += [(n, None, "s0", 0), (n + 1, " \n", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mixing.mix_documents(docs).collect()
    assert sorted(r.doc_id for r in out) == [r[0] for r in rows]
    source, sizes, taken = {r[0]: r[2] for r in rows}, defaultdict(int), defaultdict(int)
    for r in out:
        assert r["size"] == len((rows[r.doc_id][1] or "").split()) and 0 <= r.taken <= 3 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
    targets = plain_targets(sizes, (5, 2, 1), 3)
    for r in out:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])
    assert all(0 <= targets[s] - taken[s] < 23 for s in targets)
    again = mixing.mix_documents(docs.repartition(5)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in out}


def test_texts_without_words_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [r.taken for r in mixing.mix_documents(docs).collect()] == [0, 0]
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_come_as_often_as_each_is_taken(spark):
    rows = [(7, "w " * n, "s", 0) for n in (1, 2, 3, 4, 5)] + [(7, "w", "s", 0), (None, "w w", None, 1), (None, "w w", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int")
    taken = mixing.mix_documents(docs).groupBy("size").sum("taken").collect()
    mixed = defaultdict(int)
    for r in mixing.mixture(docs).collect():
        mixed[len(r.text.split())] += len(r.text.split())
    assert mixed == {r["size"]: r["sum(taken)"] for r in taken if r["sum(taken)"]}
