"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def _to_smallest(links: DataFrame) -> DataFrame:
    """Hang every neighbour ``b`` of ``a`` on the smallest node next to ``a``.

    The smallest neighbour is an aggregate joined back, never a gathered
    neighbour list, so a node with millions of links stays spread out."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component
    is its smallest node.  Self links keep their node; direction and repeats
    do not matter.

    Each pass first links larger neighbours to the smallest one, then every
    node's smaller neighbours; stars remain after a few passes (logarithmic
    in the longest chain).  Links and passes are checkpointed, so the work
    that finds the links is done once.
    """
    links = checkpointed(links.select("a", "b"))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    down = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_smallest(large.distinct())
        down = checkpointed(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return nodes.join(down.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))


def block_cells(blocks: DataFrame, chunk_size: int) -> DataFrame:
    """``(node, chunk, block, i, j)`` from ``(node, block)``: blocks of two nodes or
    more are dealt into chunks of about ``chunk_size``, and every pair of
    chunks, also a chunk with itself, becomes a cell that one task can hold."""
    chunks = blocks.groupBy("block").agg(F.count("*").alias("nodes")).where("nodes > 1").select(
        "block", F.ceil(F.col("nodes") / chunk_size).cast("int").alias("chunks"))
    return blocks.join(chunks, "block").withColumn("chunk", F.expr("pmod(xxhash64(node), chunks)")).withColumn(
        "other", F.explode(F.expr("sequence(0, chunks - 1)"))).select(
        "node", "chunk", "block", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))
