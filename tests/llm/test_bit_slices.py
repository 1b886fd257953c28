"""The bit-sliced search against all inner products."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import bit_slices
from tidemark.llm.bit_slices import SlicedBlock, largest_products, top_rows

NAN, INF = float("nan"), float("inf")
ODD = [None, [None, 1.0], [NAN, 1.0], [1.0, -INF], [3e38, 1.0]]


def ranked(rows, queries, count, scale=256):
    """What the search must return, by comparing every pair."""
    whole = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]
    result = []
    for q, (query_id, query) in enumerate(whole):
        if query_id in queries:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for r, (i, v) in enumerate(whole) if r != q)
            result += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:count], 1)]
    return sorted(result)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(bit_slices, "BLOCK_ROWS", 70)
    monkeypatch.setattr(bit_slices, "CHUNK_QUERIES", 5)
    random = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in random.standard_normal((230, 7)).astype(np.float32)]
    rows = list(enumerate(vectors + [vectors[0]] * 20 + [[], [2.5], [0.0] * 7, [-1000.0] * 9]))
    rows.append((7, vectors[8]))  # an id that occurs twice
    odd = [(1000 + i, v) for i, v in enumerate(ODD)] + [(None, vectors[1])]
    df = spark.createDataFrame([(i, v, 1, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, node int, block int")
    asked = {i for i, _ in rows if i % 7 == 0}
    found = largest_products(df, "vec_id % 7 = 0", 5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(rows, asked, 5)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [-1.0]), (50, [0.5])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, largest_products(df, "vec_id % 50 = 0").collect())) == [
        (0, 1, 50, 32768), (0, 2, 1, -65536), (50, 1, 0, 32768), (50, 2, 1, -32768)]
    assert largest_products(df.where("vec_id = 0"), "true").count() == 0
    assert largest_products(df.limit(0), "true").count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 4).flatmap(lambda width: st.tuples(
    st.lists(st.lists(st.integers(-2**20, 2**20), min_size=width, max_size=width), min_size=1, max_size=140),
    st.lists(st.integers(-2**20, 2**20), min_size=width, max_size=width))), st.integers(1, 9))
def test_block_scores(rows_and_query, count):
    rows, query = map(np.array, rows_and_query)
    block = SlicedBlock.of(rows)
    everyone = bit_slices._bitmaps(np.ones((1, len(rows))))[0]
    best, scores = block.best(query, count, everyone)
    exact = rows @ query
    assert scores == exact[best].tolist()
    assert sorted(best.tolist()) == sorted(np.lexsort((np.arange(len(rows)), -exact))[:count].tolist())


def test_boundary_ties_take_the_first_rows():
    slices = bit_slices._bitmaps(np.array([[1, 0, 1, 1, 1], [1, 1, 0, 1, 0]]))
    everyone = bit_slices._bitmaps(np.ones((1, 5)))[0]
    assert top_rows(slices, everyone, 4).tolist() == [0, 1, 3, 2]
