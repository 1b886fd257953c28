"""N-gram Jaccard join of documents: which texts share most of their shingles.

``100 * |A & B| >= percent * |A | B|`` links two documents.  The work grows
with the number of texts and true near copies:

1. Equal shingle sets become one node, however many documents share them.
2. Nodes that can link meet through runs.  Lay the shingles of two linked sets
   on a circle in hash order: the few that differ cut it into so few arcs that
   one arc holds at least ``percent / (100 - percent)`` shared shingles in a row.
   Each set is therefore known by its runs of that length.  Unlike a single
   shingle, a run is not shared by documents that merely quote one passage.
   Sets of up to ``RUNS`` shingles give all their runs, and no link is lost.
   Longer ones give about ``RUNS``, chosen by the hash of the first shingle, so
   that both sets choose alike; as a link has a third or more of all runs in
   common, the chance to miss it is below one in a billion.
3. What is left falls into blocks of sets that may be linked.  Each block is
   joined by a signature tree; a large one is split into cells, and each pair
   of its chunks meets in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import block_cells, connected_components
from tidemark.llm.signature_tree import SignatureTree
from tidemark.llm.words import in_slices, mix, shingle_sets
from tidemark.operators.small_sides import broadcast_if_small
from tidemark.session import checkpointed, run_output_dir

CHUNK_SETS = 1000
RUNS = 64
# Up to so many places in cells (about 30 MB) are sent to where the texts are.
BROADCAST_CELLS = 500_000


def _runs(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the runs that stand for a set of hashes in ascending order."""
    length = max(1, percent // max(1, 100 - percent))
    if len(tokens) < length:
        return tokens[:0]
    mixed = mix(tokens)
    sums = np.cumsum(np.concatenate([[np.uint64(0)], mixed, mixed[: length - 1]]))
    keys = sums[length:] - sums[:-length]
    if len(tokens) > RUNS:
        return keys[mixed < np.uint64((RUNS << 64) // len(tokens))]
    return np.unique(keys)


def _sketches(words: int, percent: int):
    """Per document: size and 128-bit key of its shingle set, and its runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            columns = [[] for _ in range(4)]
            for tokens in shingle_sets(batch["text"], words):
                size = len(tokens)
                for column, value in zip(columns, (
                        size, int(mix(tokens).sum().view(np.int64)) if size else 0,
                        int(mix(tokens ^ np.uint64(size)).sum().view(np.int64)) if size else 0,
                        _runs(tokens, percent).view(np.int64))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"]] + [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                ["doc_id", "digest", "n_shingles", "key", "key2", "runs"])
    return run


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder; as Parquet its columns
    take less space than in a checkpoint and are read one by one."""
    folder = run_output_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _cell_links(words: int, percent: int):
    def run(cell: pa.Table) -> pa.Table:
        ids, rows = np.unique(cell["node"].to_numpy(), return_index=True)  # a row may be there twice
        cell = cell.take(rows)
        sets = [s for part in in_slices(cell.select(["text"]).to_batches()) for s in shingle_sets(part["text"], words)]
        links = SignatureTree(sets, percent).links()
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})
    return run


def _candidate_links(nodes: DataFrame) -> DataFrame:
    """``(a, b)`` links that connect every two sets which may be similar."""
    entries = nodes.select("node", F.explode("runs").alias("run"))
    shared = entries.groupBy("run").agg(
        F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return entries.join(shared.select("run", "first"), "run").select(
        F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included; two documents link when their sets of ``words``-word shingles
    overlap by ``percent`` of their union.  Texts with fewer words are one
    shingle.  NULL, empty and blank texts have ``n_shingles`` 0 and link with
    nothing.  Rows that repeat a ``doc_id`` are rows of their own with that
    id; rows without one are kept, link with nothing and have a NULL
    component.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).select(
        "doc_id", F.xxhash64("text").alias("digest"), "text")
    sketches = _stored(texts.mapInArrow(
        _sketches(words, percent),
        "doc_id long, digest long, n_shingles long, key long, key2 long, runs array<long>"), "sketches")
    keys = ["n_shingles", "key", "key2"]
    nodes = _stored(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*keys).agg(
            F.min(F.struct("doc_id", "digest")).alias("first"), F.first("runs").alias("runs")).select(
            F.monotonically_increasing_id().alias("node"), *keys, "first.*", "runs"), "nodes")
    blocks = connected_components(_candidate_links(nodes)).withColumnRenamed("component", "block")
    cells = broadcast_if_small(
        block_cells(blocks, CHUNK_SETS).join(nodes.select("node", "doc_id", "digest"), "node"), BROADCAST_CELLS)
    links = (
        texts.join(cells, ["doc_id", "digest"])
        .groupBy("block", "i", "j")
        .applyInArrow(_cell_links(words, percent), "a long, b long"))
    found = checkpointed(connected_components(links).join(nodes.select("node", "doc_id"), "node"))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = nodes.select(*keys, "node", "doc_id").join(
        found.join(smallest, "component").select("node", "component_id"), "node", "left").select(
        *keys, F.coalesce("component_id", "doc_id").alias("component_id"))
    return sketches.select("doc_id", *keys).join(groups, keys, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id"))
