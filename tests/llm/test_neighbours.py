"""Neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridekit.llm import neighbours


def brute_force(rows, k):
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i, v in rows:
        if i % 20 == 0:
            scores = (data * v).sum(axis=1)
            out[i] = [int(ids[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
    return out


@pytest.mark.parametrize("block", [8192, 100])
def test_recall_and_scores(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "DATA_BLOCK", block)
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(12, 16))
    data = centres[pick.integers(0, 12, 1500)] + 0.3 * pick.normal(size=(1500, 16))
    data[:300] = data[0]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [1.0] * 15 + [None]), (5060, [float("nan")] * 16), (5080, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:3]], "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20).collect()
    want = brute_force([(i, np.array(v)) for i, v in rows], 20)
    got = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in want}
    assert {r.query_id for r in found} == set(want) and all(len(set(v)) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) > 0.95
    assert got[0] == list(range(1, 21))
    assert all(np.isclose(r.score, data[r.query_id] @ data[r.vec_id], rtol=1e-12) for r in found)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 2.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 3.0), (0, 2, 1, 0.5)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(table, F.lit(False)).count() == 0


def test_chi_square():
    assert abs(neighbours.chi_square(0.95, 8) - 15.507) < 1e-3
