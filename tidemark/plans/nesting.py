"""JSON jobs: read uploaded arrays and landed lines as records, check their
shape, give them ids, and nest them into trees keyed level by level.

Validation follows the order a request is checked in: the file must exist,
levels must be given, the body must be JSON, an array of objects, with one
key set, levels must name keys of the first record, no level may repeat and
no level value may be an array or object.  Only valid documents are nested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import variant_kind
from tidemark.operators.ids import prefix_offsets
from tidemark.operators.nesting import nest_paths, record_leaf, record_path
from tidemark.session import checkpointed, run_output_dir
from tidemark.sources.json_records import (
    RECORD_MAP, first_upload_record, line_records, parsed_uploads, sorted_keys, upload_elements)
from tidemark.sources.tables import read_table, reduced_transactions

# Levels of the landed-lines nesting job, in depth order.
LINE_LEVELS = ["currency", "country", "city"]


def _bad_level_value(record: Column, levels: Column) -> Column:
    return F.exists(levels, lambda lv: variant_kind(F.element_at(record, lv)).isin("array", "object"))


def _unknown(levels, keys) -> F.Column:
    return F.exists(levels, lambda lv: ~F.array_contains(keys, lv))


# ---------------------------------------------------------------- uploads

def upload_status(spark: SparkSession, uploads: DataFrame) -> DataFrame:
    """``upload_id, levels, status`` for every upload.

    Statuses, first that applies: ``no_file``, ``no_levels``, ``malformed``,
    ``not_array``, ``key_sets_differ``, ``unknown_level``, ``repeated_level``,
    ``bad_level_value``, ``ok``.
    """
    # Each upload is judged in its own row, so its body is parsed once and not shuffled.
    df = parsed_uploads(uploads).select(
        "upload_id", "levels", "parse_status",
        F.expr(f"transform(elements, e -> try_variant_get(e, '$', '{RECORD_MAP}'))").alias("records"))
    df = df.select(
        "upload_id", "levels", "parse_status",
        F.transform("records", sorted_keys).alias("keys"),
        F.exists("records", lambda r: _bad_level_value(r, F.col("levels"))).alias("bad_value"))
    df = df.withColumn("first_keys", F.get("keys", F.lit(0))).withColumn(
        "differ", F.exists("keys", lambda k: k != F.col("first_keys")))
    no_levels = F.col("levels").isNull() | (F.size("levels") == 0)
    status = (F.when(F.col("parse_status") == "no_file", "no_file")
              .when(no_levels, "no_levels")
              .when(F.col("parse_status") != "array", F.col("parse_status"))
              .when(F.coalesce(F.col("differ"), F.lit(False)), "key_sets_differ")
              .when(F.col("first_keys").isNotNull() & _unknown(F.col("levels"), F.col("first_keys")),
                    "unknown_level")
              .when(F.size(F.array_distinct("levels")) < F.size("levels"), "repeated_level")
              .when(F.coalesce(F.col("bad_value"), F.lit(False)), "bad_level_value")
              .otherwise("ok"))
    return df.select("upload_id", "levels", status.alias("status"))


def nest_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each uploaded JSON array against its requested levels and nest
    valid ones into one JSON tree (``{}`` for an empty array); ``tree`` is
    NULL for the others."""
    uploads = read_table(spark, source_dir, "json_uploads")
    answers = nest_upload_frame(spark, uploads).checkpoint(eager=True)
    write_documents(answers, run_output_dir(spark, "nested", "json_uploads"))
    return answers


def write_documents(answers: DataFrame, path: str) -> None:
    """Write one JSON document per valid upload as JSON Lines:
    ``{"upload_id": ..., "tree": {...}}``, the tree embedded as JSON."""
    doc = F.concat(F.lit('{"upload_id":'), F.col("upload_id").cast("string"),
                   F.lit(',"tree":'), F.col("tree"), F.lit("}"))
    answers.where(F.col("status") == "ok").select(doc.alias("value")).write.mode("errorifexists").text(path)


def nest_upload_frame(spark: SparkSession, uploads: DataFrame) -> DataFrame:
    """:func:`nest_uploads` over any frame of uploads (batch or micro-batch)."""
    status = checkpointed(upload_status(spark, uploads))
    ok = status.where(F.col("status") == "ok").select("upload_id")
    recs = (upload_elements(uploads.join(ok, "upload_id", "left_semi"))
            .withColumn("_path", record_path("record", F.col("levels")))
            .withColumn("_leaf", record_leaf("record", F.col("levels"))))
    depth_row = status.where(F.col("status") == "ok").agg(F.max(F.size("levels"))).first()
    depth = int(depth_row[0] or 0)
    if depth == 0:
        trees = None
    else:
        trees = nest_paths(recs, ["upload_id"], "_path", "position", "_leaf", depth, split_depth=0)
    out = status.select("upload_id", "status")
    if trees is not None:
        out = out.join(trees.select("upload_id", "subtree"), "upload_id", "left")
    else:
        out = out.withColumn("subtree", F.lit(None).cast("string"))
    tree = F.when(F.col("status") == "ok", F.coalesce("subtree", F.lit("{}")))
    return out.select("upload_id", "status", tree.alias("tree"))


def json_uploads_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per element of every upload whose body is a JSON array: its
    0-based position, the element as JSON text and its sorted top-level keys
    (NULL when not an object).  Uploads whose body does not parse as JSON are
    written to the quarantine folder ``quarantine/json_uploads``."""
    uploads = read_table(spark, source_dir, "json_uploads")
    parsed = parsed_uploads(uploads)
    (parsed.where(F.col("body").isNotNull() & F.col("parsed").isNull())
     .select("upload_id", "file_name", "uploaded_at", "body")
     .write.mode("errorifexists").parquet(run_output_dir(spark, "quarantine", "json_uploads")))
    elems = upload_elements(uploads, with_text=True)
    return elems.select("upload_id", "position", F.col("text").alias("record"),
                        F.when(F.col("record").isNotNull(), sorted_keys("record")).alias("keys"))


def check_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploads whose first record is an object but whose levels fail:
    ``no_levels``, ``unknown_level`` or ``repeated_level`` with the offending
    names in request order."""
    uploads = read_table(spark, source_dir, "json_uploads")
    first = first_upload_record(uploads).where(F.col("first").isNotNull())
    keys = F.map_keys("first")
    lv = F.col("levels")
    unknown = F.array_distinct(F.filter(lv, lambda x: ~F.array_contains(keys, x)))
    repeated = F.array_distinct(F.filter(lv, lambda x: F.size(F.filter(lv, lambda y: y == x)) > 1))
    problem = (F.when(lv.isNull() | (F.size(lv) == 0), "no_levels")
               .when(F.size(unknown) > 0, "unknown_level")
               .when(F.size(repeated) > 0, "repeated_level"))
    bad = (F.when(problem == "unknown_level", unknown)
           .when(problem == "repeated_level", repeated))
    return (first.select("upload_id", problem.alias("problem"), bad.alias("bad_levels"))
            .where(F.col("problem").isNotNull()))


def assign_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense record ids 1, 2, 3, ... over all uploaded records in
    ``(upload_id, position)`` order, without a global sort: each upload's
    offset comes from a range-partitioned prefix sum of element counts."""
    uploads = read_table(spark, source_dir, "json_uploads")
    counts = (parsed_uploads(uploads).where(F.col("elements").isNotNull())
              .select("upload_id", F.size("elements").cast("bigint").alias("n")))
    offsets = prefix_offsets(counts, ["upload_id"], "n")
    records = offsets.where(F.col("n") > 0).select(
        "upload_id", "offset",
        F.explode(F.sequence(F.lit(0), (F.col("n") - 1).cast("int"))).alias("position"))
    return records.select((F.col("offset") + F.col("position") + 1).cast("bigint").alias("record_id"),
                          "upload_id", F.col("position").cast("int").alias("position"))


# ---------------------------------------------------------------- landed lines

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_records(read_table(spark, source_dir, "record_lines"))


def check_uniform_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose key set differs from the first record of their file,
    with the keys they miss and the extra ones, each sorted."""
    recs = (_lines(spark, source_dir).where("is_object")
            .withColumn("keys", sorted_keys("record")))
    first = recs.groupBy("file_id").agg(F.min_by("keys", "line_no").alias("ref_keys"))
    joined = recs.join(first, "file_id")
    missing = F.array_sort(F.array_except("ref_keys", "keys"))
    extra = F.array_sort(F.array_except("keys", "ref_keys"))
    return (joined.select("line_id", "file_id", "line_no", missing.alias("missing"), extra.alias("extra"))
            .where((F.size("missing") > 0) | (F.size("extra") > 0)))


def record_key_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct key set per landed file, how many records carry it and
    the first line it appears on."""
    recs = (_lines(spark, source_dir).where("is_object")
            .withColumn("keys", sorted_keys("record")))
    return (recs.groupBy("file_id", "keys")
            .agg(F.count(F.lit(1)).alias("records"), F.min("line_no").alias("first_line_no")))


def typed_fields() -> list[Column]:
    """``country``, ``city``, ``currency`` and ``amount`` of a spend record."""
    def field(name: str) -> Column:
        return F.element_at(F.col("record"), name)

    def text(name: str) -> Column:
        return F.when(variant_kind(field(name)) == "string", field(name).cast("string")).alias(name)

    # One cast from the number's text: rounds half away from zero at the
    # fourth place, NULL when out of range.
    amount = F.when(variant_kind(field("amount")) == "number",
                    F.to_json(field("amount")).try_cast("decimal(18,4)"))
    return [text("country"), text("city"), text("currency"), amount.alias("amount")]


def record_lines_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines as typed spend records.  ``valid`` marks lines that are
    JSON objects; string fields keep exact text, ``amount`` is the JSON number
    as decimal(18,4) rounded half away from zero (NULL when absent, not a
    number or out of range).  Invalid lines go to ``quarantine/record_lines``."""
    lines = _lines(spark, source_dir)
    (lines.where(~F.col("is_object"))
     .select("line_id", "file_id", "line_no", "path", "line", "received_at")
     .write.mode("errorifexists").parquet(run_output_dir(spark, "quarantine", "record_lines")))
    return lines.select("line_id", "file_id", "line_no", F.col("is_object").alias("valid"), *typed_fields())


def line_file_status(lines: DataFrame, levels: list[str] = LINE_LEVELS) -> DataFrame:
    """``file_id, status`` per landed file: ``malformed``, ``key_sets_differ``,
    ``unknown_level``, ``bad_level_value`` or ``ok``."""
    lv = F.array(*[F.lit(x) for x in levels])
    # All key sets of a file are alike when the least and the greatest are.
    df = (lines.select("file_id", (~F.col("blank") & ~F.col("is_object")).alias("malformed"),
                       F.when(F.col("is_object"), sorted_keys("record")).alias("keys"),
                       _bad_level_value(F.col("record"), lv).alias("bad_value"))
          .groupBy("file_id")
          .agg(F.max("malformed").alias("malformed"), (F.min("keys") != F.max("keys")).alias("differ"),
               F.max("bad_value").alias("bad_value"),
               F.min("keys").alias("first_keys")))
    status = (F.when(F.coalesce("malformed", F.lit(False)), "malformed")
              .when(F.coalesce("differ", F.lit(False)), "key_sets_differ")
              .when(F.col("first_keys").isNull() | _unknown(lv, F.col("first_keys")), "unknown_level")
              .when(F.coalesce("bad_value", F.lit(False)), "bad_level_value")
              .otherwise("ok"))
    return df.select("file_id", status.alias("status"))


def nest_line_frame(lines: DataFrame, levels: list[str] = LINE_LEVELS) -> DataFrame:
    """:func:`nest_record_lines` over any frame of parsed lines."""
    status = checkpointed(line_file_status(lines, levels))
    ok = status.where(F.col("status") == "ok").select("file_id")
    lv = F.array(*[F.lit(x) for x in levels])
    recs = (lines.where(F.col("is_object")).join(ok, "file_id", "left_semi")
            .withColumn("_path", record_path("record", lv))
            .withColumn("_leaf", record_leaf("record", lv)))
    trees = nest_paths(recs, ["file_id"], "_path", "line_no", "_leaf", len(levels), split_depth=1)
    trees = trees.select("file_id", F.element_at("keys", 1).alias("top_key"), "subtree")
    return (status.join(trees, "file_id", "left")
            .select("file_id", "status",
                    F.when(F.col("status") == "ok", F.col("top_key")).alias("top_key"),
                    F.when(F.col("status") == "ok", F.col("subtree")).alias("subtree")))


def nest_record_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nest every landed file by currency, country and city: one row per file
    and top-level currency key for valid files, one row with NULLs for the
    others, each with its status."""
    return nest_line_frame(_lines(spark, source_dir))


# ---------------------------------------------------------------- typed table

def nest_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction table nested by currency, then user: one row per
    ``(currency, user_id)`` key pair with the user's transactions (id, ts,
    amount, er_id, loaded_at) as a JSON array in id order.

    Rows stay at depth two so no single value holds a whole currency; leaves
    are sorted in bounded chunks and then concatenated.
    """
    facts = reduced_transactions(spark, source_dir)

    def key(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    rows = facts.select(
        F.array(key("currency"), key("user_id")).alias("_path"),
        F.col("id").alias("_pos"),
        F.to_json(F.struct("id", "ts", "amount", "er_id", "loaded_at"),
                  {"ignoreNullFields": "false"}).alias("_leaf"),
        F.lit(0).alias("_doc"))
    trees = nest_paths(rows, ["_doc"], "_path", "_pos", "_leaf", 2, split_depth=2)
    return trees.select(F.element_at("keys", 1).alias("currency"),
                        F.element_at("keys", 2).alias("user_id"),
                        F.col("subtree").alias("transactions"))
