"""Lattice near-dedup and tree search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import kmeans_tree, lattice
from tidemark.llm.kmeans_tree import nearest_vectors
from tidemark.llm.lattice import near_duplicate_vectors, nearest_points, shortest_vectors

SCHEMA = "vec_id long, embedding array<float>, node int, label int"
NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [NAN] * 16, [INF] + [1.0] * 15]


def made_up_vectors():
    """Random vectors, made up for the test, some with many close copies."""
    rng = np.random.default_rng(2)
    rows = list(rng.standard_normal((300, 16)))
    for size in (1, 3, 150):
        rows += list(rng.standard_normal(16) + 0.08 * rng.standard_normal((size, 16)))
    rows += [rows[0]] * 9 + [rows[1] * 2]
    return np.array(rows, dtype=np.float32)


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(made_up_vectors())]
    return spark.createDataFrame(rows + [(1000 + i, v, 1, 1) for i, v in enumerate(ODD)], SCHEMA)


def cosines():
    units = made_up_vectors().astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return units @ units.T


def test_lattice_points():
    steps = shortest_vectors()
    assert len(np.unique(steps, axis=0)) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    x = np.random.default_rng(1).standard_normal((200, 8)) * 3
    near = nearest_points(x)
    around = near[:, None] + steps
    assert (((x - near) ** 2).sum(axis=1) <= ((x[:, None] - around) ** 2).sum(axis=2).min(axis=1) + 1e-9).all()


def test_links_match_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(lattice, "CHUNK_VECTORS", 40)
    linked = cosines() >= 0.95
    label = np.arange(len(linked))
    for _ in range(20):
        label = np.where(linked, label, len(label)).min(axis=1)
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors, 0.95).collect()}
    assert len(got) == len(linked) + len(ODD)
    right = sum(got[i].n_links == linked[i].sum() - 1 for i in range(len(linked)))
    assert right >= 0.99 * len(linked)
    assert [got[i].component_id for i in range(len(linked))] == label.tolist()
    for i in range(len(ODD)):
        assert tuple(got[1000 + i]) == (1000 + i, 0, 1000 + i, True)


def test_dedup_of_odd_tables(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    v = [1.0, 2.0, 3.0]
    rows = [(5, v, 0, 0), (5, v, 0, 0), (None, v, 0, 0), (3, v, 0, 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, 3, 3, False), (5, 3, 3, False), (None, 3, None, False), (3, 3, 3, True)], key=str)


def test_neighbours(vectors, monkeypatch):
    monkeypatch.setattr(kmeans_tree, "LEAF_SAMPLE", 20)
    monkeypatch.setattr(kmeans_tree, "CHUNK_VECTORS", 50)
    exact = cosines()
    np.fill_diagonal(exact, -2)
    got = nearest_vectors(vectors, "vec_id % 10 = 0", 5).collect()
    queries = range(0, len(exact), 10)
    assert len(got) == 5 * len(queries)
    found = 0
    for q in queries:
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(r.score == pytest.approx(exact[q, r.vec_id], abs=1e-12) for r in own)
        found += len({r.vec_id for r in own} & set(np.argsort(-exact[q], kind="stable")[:5].tolist()))
    assert found >= 0.9 * 5 * len(queries)


def test_ties_and_small_tables(spark):
    rows = [(i, [1.0, 1.0], 0, 0) for i in (9, 4, 7)] + [(1, [1.0, 0.0], 0, 0)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id = 9").collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == [(1, 4), (2, 7), (3, 1)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), "vec_id = 9").count() == 0
