"""Neighbours found through the tree are mostly those of a brute-force search, with exact distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierpay.llm import neighbours
from tierpay.llm.neighbours import VectorTree, nearest_neighbours


def brute_force(rows, count=10):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for query, vector in zip(ids, vectors):
        if query % 100 == 0:
            far = np.sqrt(((vectors - vector) ** 2).sum(1))
            order = [i for i in np.lexsort((ids, far)) if ids[i] != query][:count]
            out[int(query)] = [(int(ids[i]), far[i]) for i in order]
    return out


@pytest.mark.parametrize("hot", [0, 1500])
def test_recall_and_exact_distances(spark, monkeypatch, hot):
    monkeypatch.setattr(neighbours, "LEAF_SAMPLE", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, 4000)] + 0.4 * rng.normal(size=(4000, 8))).astype(np.float32)
    vectors[:hot] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(10000, None), (10100, [0.0] * 8), (10200, [float("nan")] * 8), (10300, [None] * 8), (10400, [1.0]), (None, [1.0] * 8),
           (10500, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS leaf")
    got = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
        assert np.isclose(r.score, np.linalg.norm(vectors[r.vec_id].astype(float) - vectors[r.query_id]), rtol=1e-12, atol=0)
    want = brute_force(rows)
    assert got.keys() == want.keys()
    found = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert found / sum(map(len, want.values())) >= 0.9


def test_isolated_vectors_among_close_copies(spark):
    """400 groups of 30 near copies set the typical query; 240 vectors far from all others need a wider search."""
    rng = np.random.default_rng(4)
    copies = np.repeat(rng.normal(size=(400, 16)), 30, axis=0) + 0.001 * rng.normal(size=(12000, 16))
    vectors = np.concatenate([copies, 3 * rng.normal(size=(240, 16))])
    rows = [(i * 100 if i >= 12000 or i % 10 == 0 else i * 100 + 1, v.tolist()) for i, v in enumerate(vectors)]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = {q: {i for i, _ in near} for q, near in brute_force(rows).items()}
    assert got.keys() == want.keys() and all(len(near) == 10 for near in got.values())
    alone = [q for q in want if q >= 1200000]
    assert sum(len(got[q] & want[q]) for q in alone) / (10 * len(alone)) >= 0.9


def test_walk_goes_on_until_it_holds_enough_vectors():
    tree = VectorTree.fit(np.random.default_rng(1).normal(size=(2000, 4)))
    order = list(tree.best_bins(np.zeros(4)))
    assert tree.opened(np.zeros(4), 2, dict.fromkeys(order, 3), 11) == order[:4]
    assert tree.opened(np.zeros(4), 2, dict.fromkeys(order, 30), 11) == order[:2]
    assert tree.opened(np.zeros(4), 2, {}, 11) == order


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 2.0]), (100, [4.0, 6.0])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.0), (0, 2, 100, 5.0), (100, 1, 0, 5.0), (100, 2, 1, 5.0)]
    assert nearest_neighbours(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_walk_opens_every_leaf_once():
    tree = VectorTree.fit(np.random.default_rng(1).normal(size=(2000, 4)))
    order = list(tree.best_bins(np.zeros(4)))
    assert sorted(order) == [i for i, c in enumerate(tree.children) if not c]
