"""Near duplicates among embeddings by lattice hashing.

Random projections take every vector to a few blocks of eight numbers, and
each block to the nearest point of the E8 lattice.  Vectors that point the
same way get the same points, or points next to one another, so each vector is
filed under its own cell and the most likely neighbouring ones, in several
tables.  Only ids are filed.  Vectors connected through shared cells form
blocks, and inside a block every pair is compared by its cosine.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import block_cells, connected_components
from tidemark.llm.vectors import HAS_DIRECTION, matrix, unit_rows
from tidemark.llm.words import mix
from tidemark.session import checkpointed

TABLES = 16
BLOCKS = 2
NEIGHBOURS = 4
# Cell width in units of the distance between two vectors that just link.
CELL_WIDTH = 1.4
CHUNK_VECTORS = 2000


@functools.cache
def shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of E8 to its nearest neighbours."""
    whole = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in itertools.combinations(range(8), 2) for a in (-1, 1) for b in (-1, 1)]
    halves = [signs for signs in itertools.product((-0.5, 0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array([*whole, *halves], dtype=np.float64)


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The point of E8 nearest to each row of ``x``: whole numbers with an
    even sum, or the same moved by a half in every direction."""
    def even_sum(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        rows = np.flatnonzero(point.sum(axis=1) % 2)
        off = y[rows] - point[rows]
        worst = np.abs(off).argmax(axis=1)
        point[rows, worst] += np.where(off[np.arange(len(rows)), worst] >= 0, 1, -1)
        return point
    a, b = even_sum(x), even_sum(x - 0.5) + 0.5
    nearer = ((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1)
    return np.where(nearer[:, None], a, b)


def lattice_cells(units: np.ndarray, least_cosine: float) -> np.ndarray:
    """Cell numbers per row and table: the own cell first, then those where
    one block has one of the points nearest to its own instead."""
    rng = np.random.Generator(np.random.PCG64(11))
    width = CELL_WIDTH * np.sqrt(2 - 2 * least_cosine)
    steps, tables = shortest_vectors(), []
    for _ in range(TABLES):
        own_cell, moves = np.full(len(units), rng.integers(2**63, dtype=np.uint64)), []
        for salt in rng.integers(1, 2**63, (BLOCKS, 8), dtype=np.uint64) | np.uint64(1):
            x = units @ rng.standard_normal((units.shape[1], 8)) / (np.sqrt(8) * width)
            own = nearest_points(x)
            likely = np.argsort(-((x - own) @ steps.T), axis=1, kind="stable")[:, :NEIGHBOURS]

            def number(points: np.ndarray) -> np.ndarray:
                return ((2 * points).astype(np.int64).view(np.uint64) * salt).sum(axis=-1, dtype=np.uint64)
            own_cell += number(own)
            moves.append(number(steps)[likely])
        tables.append(mix(own_cell[:, None] + np.concatenate([np.zeros((len(units), 1), np.uint64), *moves], axis=1)))
    return np.stack(tables, axis=1).view(np.int64)


def _filed(least_cosine: float, own_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_VECTORS):
                part = batch.slice(at, CHUNK_VECTORS)
                cells = lattice_cells(unit_rows(matrix(part["embedding"])), least_cosine)
                if own_only:
                    cells = cells[:, :, :1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part["node"].to_numpy(), cells[0].size)), pa.array(cells.ravel())],
                    ["node", "cell"])
    return run


def lowest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per item the lowest item that the links ``a``-``b`` lead to."""
    label = np.arange(count)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _compared(least_cosine: float):
    """Per vector of a cell: how many of the others it links to, and one
    vector that it hangs together with, so links are never listed in full."""
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        nodes, units = cell["node"].to_numpy(), unit_rows(matrix(cell["embedding"]))
        chunk, i, j = cell["chunk"].to_numpy(), cell["i"][0].as_py(), cell["j"][0].as_py()
        left, right = np.flatnonzero(chunk == i), np.flatnonzero(chunk == j)
        linked = units[left] @ units[right].T >= least_cosine
        if i == j:
            np.fill_diagonal(linked, False)
        count = np.zeros(len(nodes), dtype=np.int64)
        count[left] = linked.sum(axis=1)
        count[right] = linked.sum(axis=0)
        a, b = np.nonzero(linked)
        low = lowest_reachable(len(nodes), left[a], right[b])
        found = count > 0
        return pa.table({"a": nodes[found], "b": nodes[low][found], "n": count[found]})
    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``least_cosine`` or
    more, ``component_id`` is the smallest ``vec_id`` that links lead to,
    itself included, and ``kept`` marks the row that has it.  Vectors that are
    NULL, empty or zero, or hold a part that is NULL or not finite, link with
    nothing.  Rows that repeat a ``vec_id`` are rows of their own; one without
    an id counts as a link but has a NULL component and is not kept.  Other
    columns are ignored.  All usable vectors must be equally long.
    """
    rows = checkpointed(vectors.select(
        F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long"), "embedding"))
    usable = rows.where(HAS_DIRECTION).select("node", "embedding")
    filed = usable.mapInArrow(_filed(least_cosine, own_only=False), "node long, cell long")
    first = usable.mapInArrow(_filed(least_cosine, own_only=True), "node long, cell long").groupBy("cell").agg(
        F.min("node").alias("b"))
    shared = filed.join(first, "cell").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    blocks = connected_components(shared).withColumnRenamed("component", "block")
    compared = checkpointed(
        block_cells(blocks, CHUNK_VECTORS).join(usable, "node").groupBy("block", "i", "j")
        .applyInArrow(_compared(least_cosine), "a long, b long, n long"))
    counts = compared.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(compared.select("a", "b"))
    found = rows.select("node", "vec_id").join(counts, "node", "left").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = found.where("n_links > 0").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("smallest", "vec_id"))
    return found.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"))
