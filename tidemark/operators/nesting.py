"""Nesting: flat records plus an ordered list of levels become a JSON tree.

The tree has one object per level, keyed by each record's value at that
level; the last level maps to an array of the records' remaining fields in
input order, duplicates kept.  Instead of walking one dictionary per record,
the tree is built bottom-up with one ``groupBy`` per level:

1. every record gets its ``path`` (the key text at each level) and its
   ``leaf`` (the remaining fields as JSON text);
2. leaves are grouped by ``(doc, path, chunk)``, sorted by position and
   joined into array text; chunks bound the rows one task sorts at once;
3. chunks are concatenated in order, then each level folds its children
   into ``{"key": child, ...}`` text, deepest level first.

``split_depth`` keeps the first levels as row keys instead of folding them:
1 returns one row per document and top-level key, the usual output, so a
single Spark value never has to hold a whole large document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import json_key_text, json_string_literal

# Records sorted together in one leaf chunk.
LEAF_CHUNK_ROWS = 50_000


def record_path(record: str, levels: Column) -> Column:
    """Key text of ``record`` at each level, in level order."""
    return F.transform(levels, lambda lv: json_key_text(F.element_at(F.col(record), lv)))


def record_leaf(record: str, levels: Column) -> Column:
    """The record without its level fields, as JSON object text (``{}`` when
    nothing remains)."""
    rest = F.map_filter(F.col(record), lambda k, v: ~F.array_contains(levels, k))
    return F.to_json(rest)


def nest_paths(df: DataFrame, doc: Sequence[str], path: str, pos: str, leaf: str,
               depth: int, split_depth: int = 1,
               leaf_chunk_rows: int = LEAF_CHUNK_ROWS) -> DataFrame:
    """Build trees from ``(doc..., path, pos, leaf)`` rows.

    ``depth`` is the greatest path length among the documents.  Returns
    ``doc..., keys, subtree`` where ``keys`` holds the first ``split_depth``
    key texts and ``subtree`` the JSON text below them.  With
    ``split_depth=0`` ``keys`` is empty and ``subtree`` is the whole tree of
    each document that has records.
    """
    doc = list(doc)
    rows = df.select(*doc, F.col(path).alias("_path"), F.col(pos).alias("_pos"),
                     F.col(leaf).alias("_leaf"))
    chunk = F.floor(F.col("_pos") / F.lit(leaf_chunk_rows))
    leaves = (rows.groupBy(*doc, "_path", chunk.alias("_chunk"))
              .agg(F.array_sort(F.collect_list(F.struct("_pos", "_leaf"))).alias("_items"))
              .select(*doc, "_path", "_chunk",
                      F.array_join(F.transform("_items", lambda x: x["_leaf"]), ",").alias("_text")))
    level = (leaves.groupBy(*doc, "_path")
             .agg(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))).alias("_parts"))
             .select(*doc, "_path",
                     F.concat(F.lit("["),
                              F.array_join(F.transform("_parts", lambda x: x["_text"]), ","),
                              F.lit("]")).alias("_tree")))
    for k in range(depth, split_depth, -1):
        # One aggregate per level: rows at depth k fold into their parent;
        # shallower rows (documents with fewer levels) pass through alone.
        deep = F.size("_path") == k
        member = F.when(deep, F.concat(json_string_literal(F.element_at("_path", k)),
                                       F.lit(":"), F.col("_tree")))
        level = (level.groupBy(*doc, F.when(deep, F.slice("_path", 1, k - 1))
                               .otherwise(F.col("_path")).alias("_group"), deep.alias("_deep"))
                 .agg(F.collect_list(member).alias("_members"),
                      F.first(F.when(~deep, F.col("_tree")), ignorenulls=True).alias("_kept"))
                 .select(*doc, F.col("_group").alias("_path"),
                         F.when(F.col("_deep"), F.concat(F.lit("{"), F.array_join("_members", ","),
                                                         F.lit("}")))
                         .otherwise(F.col("_kept")).alias("_tree")))
    return level.select(*doc, F.col("_path").alias("keys"), F.col("_tree").alias("subtree"))
