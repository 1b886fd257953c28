"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers.  The index keeps them in blocks, and in a
block one bitmap per attribute and binary digit: bit ``r`` of a slice is that
digit of row ``r``.  A query adds the slices that its own digits select, which
gives all scores of a block as slices again, 64 rows per machine word.  Walking
these from the most significant one down leaves the best rows; rows that tie at
the boundary are settled by their id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed

# Rows of one index block, and queries that a task answers on it.
BLOCK_ROWS = 32_768
CHUNK_QUERIES = 256
# Two quantised vectors shorter than this have an inner product of 63 bits.
LONGEST = float(1 << 31)

_INDEX = "block int, nodes array<long>, vec_ids array<long>, least array<long>, digits array<int>, slices binary"


def _bitmaps(digits: np.ndarray) -> np.ndarray:
    """Rows of zeros and ones as rows of 64-bit words, the first value lowest."""
    padded = np.zeros((len(digits), -(-digits.shape[1] // 64) * 64), dtype=np.uint8)
    padded[:, : digits.shape[1]] = digits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add_bitmaps(bitmaps: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The sum of ``bitmaps`` as slices, lowest digit first; bitmap ``i`` counts
    ``2**places[i]``.  Three bitmaps of one place become one there and a carry
    for the next, so nothing is added row by row."""
    total, carried, place = [], [], 0
    highest = int(places.max()) if len(places) else -1
    while place <= highest or carried:
        stack, carried = np.concatenate([bitmaps[places == place], *carried]), []
        while len(stack) > 1:
            if len(stack) == 2:
                stack = np.concatenate([stack, np.zeros_like(stack[:1])])
            thirds = len(stack) // 3
            a, b, c = stack[: 3 * thirds].reshape(3, thirds, -1)
            either = a ^ b
            carried.append((a & b) | (either & c))
            stack = np.concatenate([either ^ c, stack[3 * thirds:]])
        total.append(stack[0] if len(stack) else np.zeros_like(bitmaps[0]))
        place += 1
    return np.array(total, dtype=np.uint64).reshape(len(total), bitmaps.shape[1])


def top_rows(slices: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` rows of the bitmap ``candidates`` with the largest values,
    in any order; of rows that tie for the last places, the first ones."""
    chosen, tied = np.zeros_like(candidates), candidates
    for digit in slices[::-1]:
        larger = tied & digit
        if int(np.bitwise_count(chosen | larger).sum()) > count:
            tied = larger
        else:
            chosen, tied = chosen | larger, tied & ~digit
    best = _rows(chosen)
    return np.concatenate([best, _rows(tied)[: count - len(best)]])


class SlicedBlock:
    """The digit slices of one block of rows.

    ``slices`` holds those of the first attribute, lowest digit first, then
    those of the second and so on; ``digits`` says how many each has.  An
    attribute counts from its smallest value in the block, ``least``, so that
    its slices are few and need no sign."""

    def __init__(self, least: np.ndarray, digits: np.ndarray, slices: np.ndarray):
        self.least, self.digits, self.slices = least, digits, slices
        self._attribute = np.repeat(np.arange(len(digits)), digits)
        self._place = np.arange(len(slices)) - np.repeat(np.cumsum(digits) - digits, digits)

    @classmethod
    def of(cls, values: np.ndarray) -> SlicedBlock:
        least = values.min(axis=0)
        above = (values - least).T
        digits = np.array([int(column.max()).bit_length() for column in above], dtype=np.int64)
        slices = [_bitmaps((column >> np.arange(count)[:, None]) & 1) for column, count in zip(above, digits)]
        return cls(least, digits, np.concatenate([_bitmaps(np.zeros((0, len(values)))), *slices]))

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Inner products with ``query`` as slices, and what to add to each.

        A negative factor takes the complement of an attribute: with ``d``
        digits, ``-v`` is ``(2**d - 1 - v) - (2**d - 1)``."""
        base = sum(q * (low + ((1 << d) - 1 if q < 0 else 0))
                   for q, low, d in zip(query.tolist(), self.least.tolist(), self.digits.tolist()))
        factor = query[self._attribute]
        signed = np.where((factor < 0)[:, None], ~self.slices, self.slices)
        size = np.abs(factor)
        used = [np.flatnonzero(size >> place & 1) for place in range(int(size.max()).bit_length() if len(size) else 0)]
        rows = np.concatenate([np.zeros(0, dtype=np.int64), *used])
        places = np.concatenate([np.zeros(0, dtype=np.int64), *(self._place[u] + i for i, u in enumerate(used))])
        return add_bitmaps(signed[rows], places), base

    def best(self, query: np.ndarray, count: int, candidates: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The best ``count`` rows among ``candidates`` and their exact scores."""
        slices, base = self.scores(query)
        rows = top_rows(slices, candidates, count)
        ones = (slices[:, rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
        return rows, [base + sum(1 << i for i in np.flatnonzero(column).tolist()) for column in ones.T]


def quantised(vectors: DataFrame, queries: str, scale: int) -> DataFrame:
    """``(node, vec_id, asked, parts)``: each part times ``scale``, rounded
    down, of every vector that can take part in a search."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    size = F.aggregate(parts, F.lit(0.0), lambda total, x: total + x * x)
    return vectors.where(
        "vec_id is not null and embedding is not null and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))").select(
        F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long"),
        F.coalesce(F.expr(queries), F.lit(False)).alias("asked"),
        F.when(size < LONGEST ** 2, parts).cast("array<long>").alias("parts")).where("parts is not null")


def _padded(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of a matrix; shorter ones end in zeros."""
    lists = lists.combine_chunks()
    values = np.zeros((len(lists), width), dtype=np.int64)
    values[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return values


def _index_block(width: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("vec_id", "ascending"), ("node", "ascending")])
        block = SlicedBlock.of(_padded(rows["parts"], width))
        return pa.Table.from_pylist([{
            "block": rows["block"][0].as_py(), "nodes": rows["node"].to_numpy(), "vec_ids": rows["vec_id"].to_numpy(),
            "least": block.least, "digits": block.digits, "slices": block.slices.tobytes()}], pa.schema([
                ("block", pa.int32()), ("nodes", pa.list_(pa.int64())), ("vec_ids", pa.list_(pa.int64())),
                ("least", pa.list_(pa.int64())), ("digits", pa.list_(pa.int32())), ("slices", pa.binary())]))
    return run


def _best_in_cell(width: int, count: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        for row in index.to_pylist() if queries.num_rows else ():
            ids, nodes = np.array(row["vec_ids"]), np.array(row["nodes"])
            digits = np.array(row["digits"], dtype=np.int64)
            block = SlicedBlock(np.array(row["least"], dtype=np.int64), digits, np.frombuffer(
                row["slices"], dtype=np.uint64).reshape(int(digits.sum()), -(-len(ids) // 64)))
            for node, query_id, query in zip(
                    queries["node"].to_pylist(), queries["vec_id"].to_pylist(), _padded(queries["parts"], width)):
                best, scores = block.best(query, count, _bitmaps((nodes != node)[None])[0])
                found += zip([node] * len(best), [query_id] * len(best), ids[best].tolist(), scores)
        return pa.table([pa.array(c, pa.int64()) for c in list(zip(*found)) or [()] * 4],
                        ["node", "query_id", "vec_id", "score"])
    return run


def largest_products(vectors: DataFrame, queries: str, neighbours: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row of ``vectors`` that
    meets the condition ``queries``, the ``neighbours`` rows with the largest
    inner product of the quantised vectors.  The result is exact.

    A query never finds its own row; ties go to the smaller ``vec_id``.  With
    fewer rows than asked for, all are returned.  Vectors that are NULL or
    hold a part that is NULL or not finite, rows without an id, and vectors
    whose quantised form is 2**31 long or longer take no part: all scores fit
    64 bits.  Of vectors of different lengths, the shorter one counts as
    filled up with zeros; an empty one scores 0.  Rows that repeat an id are
    rows of their own.  Other columns are ignored.

    Blocks of the index meet chunks of queries, both of bounded size, and each
    meeting returns at most ``neighbours`` rows per query.
    """
    usable = checkpointed(quantised(vectors, queries, scale))
    rows, asked, width = usable.agg(F.count("*"), F.count_if("asked"), F.max(F.size("parts"))).first()
    blocks, chunks, width = max(1, -(-rows // BLOCK_ROWS)), max(1, -(-asked // CHUNK_QUERIES)), width or 0

    def dealt(number: int) -> F.Column:
        return F.pmod(F.xxhash64("node"), F.lit(number)).cast("int")

    def every(number: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    index = checkpointed(usable.select("node", "vec_id", "parts", dealt(blocks).alias("block")).groupBy("block").applyInArrow(
        _index_block(width), _INDEX))
    best = index.withColumn("chunk", every(chunks)).groupBy("block", "chunk").cogroup(
        usable.where("asked").select("node", "vec_id", "parts", dealt(chunks).alias("chunk"), every(blocks).alias("block"))
        .groupBy("block", "chunk")).applyInArrow(
        _best_in_cell(width, neighbours), "node long, query_id long, vec_id long, score long")
    order = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
