"""Nesting of the JSON files in a folder.

``.json`` files hold one array of records, ``.jsonl`` files one record a line.
Large ``.jsonl`` files are split between tasks; their lines keep their order by
where the split begins and by their place in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.nesting import nest_paths, record_leaf, record_path
from tidemark.plans.nesting import line_file_status
from tidemark.session import checkpointed, run_output_dir
from tidemark.sources.json_records import RECORD_MAP, line_records, with_json

# Documents that one task writes, about.
FILES_PER_TASK = 100


def _files(reader, folder: str, names: str) -> DataFrame:
    return reader.option("pathGlobFilter", names).load(folder).withColumn("file_id", F.col("_metadata.file_name"))


def json_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all ``.jsonl`` files as ``line_records`` gives them; only line
    feeds end a line.

    Every line takes a byte at least, and a task reads no more bytes than a
    split has.  So the start of the split plus the number of the row in its
    task grows along the file."""
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    lines = _files(spark.read.format("text").option("lineSep", "\n"), folder, "*.jsonl").select(
        "file_id", (F.col("_metadata.file_block_start") + row).alias("line_no"), F.col("value").alias("line"))
    return line_records(lines).where("not blank").select("file_id", "line_no", "blank", "record", "is_object")


def json_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Elements of all ``.json`` files in the same form.  A file that is not a
    JSON array gives one row that is no object."""
    texts = _files(spark.read.format("text").option("wholetext", "true"), folder, "*.json")
    elements = with_json(texts, "value", "_whole").select("file_id", F.posexplode(F.coalesce(
        F.expr("try_variant_get(_whole, '$', 'array<variant>')"), F.array(F.lit(None).cast("variant")))).alias("line_no", "_element"))
    is_object = F.coalesce(F.schema_of_variant("_element").startswith("OBJECT"), F.lit(False))
    return elements.select("file_id", F.col("line_no").cast("bigint"), F.lit(False).alias("blank"),
                           F.when(is_object, F.expr(f"try_variant_get(_element, '$', '{RECORD_MAP}')")).alias("record"),
                           is_object.alias("is_object"))


def nest_json_folder(spark: SparkSession, folder: str, levels: Sequence[str]) -> DataFrame:
    """Validate and nest each file of ``folder`` by ``levels``:
    ``(file, status, tree)``.

    Statuses, first that applies: ``malformed``, ``key_sets_differ``,
    ``unknown_level``, ``bad_level_value``, ``ok``.  A file without records is
    an empty tree.  Files of zero bytes, which Spark's readers skip, give no row.
    The tree of each valid file is also written as a document of its own, below
    ``nested/folder`` in the work folder."""
    records = checkpointed(json_line_files(spark, folder).unionByName(json_array_files(spark, folder)))
    names = F.array(*[F.lit(level) for level in levels])
    status = checkpointed(line_file_status(records, list(levels)))
    valid = records.join(status.where("status = 'ok'"), "file_id", "left_semi").withColumns(
        {"_path": record_path("record", names), "_leaf": record_leaf("record", names)})
    trees = nest_paths(valid, ["file_id"], "_path", "line_no", "_leaf", len(levels), split_depth=0)
    files = _files(spark.read.format("binaryFile"), folder, "*.{json,jsonl}").select("file_id")
    answers = checkpointed(
        files.join(status, "file_id", "left").join(trees.select("file_id", "subtree"), "file_id", "left")
        .withColumn("status", F.coalesce("status", F.lit("ok")))
        .select(F.col("file_id").alias("file"), "status",
                F.when(F.col("status") == "ok", F.coalesce("subtree", F.lit("{}"))).alias("tree")))
    documents = answers.where("status = 'ok'").select("file", F.col("tree").alias("value"))
    # Opening a file takes longer than writing a tree, so tasks are sized by their number of files.
    tasks = 1 + documents.count() // FILES_PER_TASK
    documents.repartition(tasks, "file").write.partitionBy("file").text(run_output_dir(spark, "nested", "folder"))
    return answers
