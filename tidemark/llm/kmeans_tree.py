"""Nearest neighbours through a hierarchical k-means tree.

A bounded sample gives the tree: k-means splits it again and again until its
leaves are small.  Every vector of the table is filed under one leaf.  A query
walks the tree best bin first: a priority queue holds the branches seen so far
and the nearest is opened next.  How many leaves a query opens is calibrated
on the sample, widened until the wanted share of true neighbours is found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.vectors import HAS_DIRECTION, matrix, unit_rows
from tidemark.session import checkpointed

SAMPLE_VECTORS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 100
CALIBRATION_QUERIES = 300
CHUNK_VECTORS = 4000


class KMeansTree:
    """Nodes in one list: each has the centres of its branches and, per
    branch, a node number or, below zero, a leaf (-1 is leaf 0)."""

    def __init__(self, units: np.ndarray):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self._rng = np.random.Generator(np.random.PCG64(3))
        self.root = self._grow(units)

    def _grow(self, units: np.ndarray) -> int:
        label = None
        if len(units) > LEAF_SAMPLE:
            centres = units[self._rng.choice(len(units), BRANCHES, replace=False)]
            for _ in range(10):
                label = (units @ centres.T).argmax(axis=1)
                used = np.unique(label)
                sums = np.stack([units[label == c].sum(axis=0) for c in used])
                centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
            label = (units @ centres.T).argmax(axis=1)
        if label is None or len(np.unique(label)) < 2:  # few vectors, or all alike
            self.leaves += 1
            return -self.leaves
        number = len(self.nodes)
        self.nodes.append((centres, []))
        self.nodes[number][1].extend(self._grow(units[label == c]) for c in range(len(centres)))
        return number

    def leaf_of(self, units: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under: the nearest branch each time."""
        at = np.full(len(units), self.root)
        while len(inner := np.flatnonzero(at >= 0)):
            for number in np.unique(at[inner]):
                here = np.flatnonzero(at == number)
                centres, below = self.nodes[number]
                at[here] = np.array(below)[(units[here] @ centres.T).argmax(axis=1)]
        return -at - 1

    def nearest_leaves(self, unit: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, self.root)]
        while queue:
            _, number = heapq.heappop(queue)
            if number < 0:
                yield -number - 1
                continue
            centres, below = self.nodes[number]
            for nearness, branch in zip((centres @ unit).tolist(), below):
                heapq.heappush(queue, (-nearness, branch))


def leaves_to_open(tree: KMeansTree, units: np.ndarray, neighbours: int, recall: float) -> int:
    """The fewest leaves with which queries from the sample find ``recall`` of
    their true nearest neighbours in it."""
    leaf, needed = tree.leaf_of(units), []
    for q in np.linspace(0, len(units) - 1, min(len(units), CALIBRATION_QUERIES)).astype(int).tolist():
        nearness = units @ units[q]
        nearness[q] = -2
        place = {number: i for i, number in enumerate(tree.nearest_leaves(units[q]))}
        needed += [place[leaf[i]] + 1 for i in np.argsort(-nearness)[:neighbours].tolist() if i != q]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _best_in_cell(neighbours: int):
    """The nearest vectors of one part of a leaf for each query that opens it.
    Scores are summed row by row, so equal vectors score alike everywhere."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("vec_id")
            ids, all_vectors = vectors["vec_id"].to_numpy(), matrix(vectors["embedding"])
            units, rows = unit_rows(all_vectors), vectors["node"].to_numpy()
            norms = np.sqrt((all_vectors * all_vectors).sum(axis=1))
            own, query_rows = matrix(queries["embedding"]), queries["node"].to_numpy()
            for q, (query_id, query) in enumerate(zip(queries["vec_id"].to_pylist(), own)):
                nearness = units @ query / np.sqrt((query * query).sum())
                nearness[rows == query_rows[q]] = -2
                if len(ids) > neighbours:
                    least = np.partition(nearness, -neighbours)[-neighbours]
                    near = np.flatnonzero(nearness >= least - 1e-12)
                else:
                    near = np.arange(len(ids))
                near = near[nearness[near] > -1.5]
                score = (all_vectors[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query * query).sum()))
                best = np.lexsort((ids[near], -score))[:neighbours]
                found += zip([int(query_rows[q])] * len(best), [query_id] * len(best),
                             ids[near[best]].tolist(), score[best].tolist())
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                        ["node", "query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: str, neighbours: int = 5, recall: float = 0.97) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``neighbours`` nearest rows by
    cosine for every row of ``vectors`` that meets the condition ``queries``.

    A query never finds its own row; ties go to the smaller ``vec_id``.  With
    fewer rows than asked for, all are returned.  Vectors that are NULL, empty
    or zero, or hold a part that is NULL or not finite, and rows without an id
    take no part.  Rows that repeat an id are rows of their own.  Other
    columns are ignored.  All usable vectors must be equally long.

    The tree is fitted on about ``SAMPLE_VECTORS`` rows chosen by a hash of
    their id; all rows are indexed.
    """
    usable = checkpointed(vectors.where(HAS_DIRECTION).where("vec_id is not null").select(
        F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long"), "embedding"))
    share = min(1.0, SAMPLE_VECTORS / max(1, usable.count()))
    sample = usable.where(F.expr("pmod(xxhash64(vec_id, node), 1000000)") < share * 1_000_000).select(
        "embedding").toArrow()
    if not sample.num_rows:
        sample = usable.select("embedding").limit(1).toArrow()
    units = unit_rows(matrix(sample["embedding"])) if sample.num_rows else np.ones((1, 1))
    tree = KMeansTree(units)
    opened = leaves_to_open(tree, units, neighbours, recall)
    shipped = vectors.sparkSession.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shipped.value.leaf_of(unit_rows(matrix(batch["embedding"]))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(leaf, pa.int32())], ["node", "leaf"])

    filed = checkpointed(usable.select("node", "embedding").mapInArrow(file, "node long, leaf int"))
    sizes = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row per leaf of the tree

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, leaves, parts = [], [], []
            for node, unit in zip(batch["node"].to_pylist(), unit_rows(matrix(batch["embedding"])) if batch.num_rows else ()):
                seen = 0
                for i, leaf in enumerate(shipped.value.nearest_leaves(unit)):
                    if i >= opened and seen > neighbours:
                        break
                    size = sizes.get(leaf, 0)
                    seen += size
                    for part in range(-(-size // CHUNK_VECTORS)):
                        nodes.append(node)
                        leaves.append(leaf)
                        parts.append(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(leaves, pa.int32()), pa.array(parts, pa.int32())],
                ["node", "leaf", "part"])

    asked = usable.where(queries)
    visits = asked.select("node", "embedding").mapInArrow(open_leaves, "node long, leaf int, part int").join(asked, "node")
    parts = F.create_map(*[F.lit(x) for leaf, size in sorted(sizes.items()) for x in (
        leaf, -(-size // CHUNK_VECTORS))]) if sizes else F.create_map(F.lit(0), F.lit(1))
    indexed = filed.withColumn("part", F.pmod(F.xxhash64("node"), parts[F.col("leaf")]).cast("int")).join(usable, "node")
    best = visits.groupBy("leaf", "part").cogroup(indexed.groupBy("leaf", "part")).applyInArrow(
        _best_in_cell(neighbours), "node long, query_id long, vec_id long, score double")
    order = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
