"""Nested JSON documents as flat records again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import json_string_literal
from tidemark.sources.json_records import RECORD_MAP, with_json


def flatten_documents(documents: DataFrame, doc: str = "upload_id") -> DataFrame:
    """One row per record of ``documents(doc, levels, tree)``: ``(doc,
    level_values, position, record)``.

    ``level_values`` holds the record's keys from the top down, ``position`` its
    place in its array, and ``record`` its other fields and each level with its
    key as a string, as a JSON object.  A tree is opened one level at a time, so
    its branches are spread out as rows from the top on."""
    deepest = documents.agg(F.max(F.size("levels"))).first()[0] or 0
    nodes = with_json(documents, "tree", "_node").select(
        doc, "levels", F.array().cast("array<string>").alias("level_values"), "_node")
    for depth in range(deepest):
        below = F.size("levels") > depth
        children = F.when(below, F.expr(f"try_variant_get(_node, '$', '{RECORD_MAP}')")).otherwise(F.create_map(F.lit(""), "_node"))
        nodes = nodes.select(doc, "levels", "level_values", F.explode(children).alias("_key", "_node")).withColumn(
            "level_values", F.when(F.size("levels") > depth, F.array_append("level_values", F.col("_key"))).otherwise(
                F.col("level_values"))).drop("_key")
    records = nodes.select(doc, "levels", "level_values", F.posexplode(
        F.expr("try_variant_get(_node, '$', 'array<variant>')")).alias("position", "_record"))
    keys = F.transform("level_values", lambda key: F.parse_json(json_string_literal(key)))
    record = F.map_concat(F.expr(f"try_variant_get(_record, '$', '{RECORD_MAP}')"), F.map_from_arrays("levels", keys))
    return records.select(doc, "level_values", "position", F.to_json(record).alias("record"))
