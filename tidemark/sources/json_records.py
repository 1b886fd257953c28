"""JSON records from the two JSON feeds.

* ``json_uploads``: each row carries one uploaded file whose body should be
  a JSON array of flat records.
* ``record_lines``: landed JSON Lines files, one record per row.

Parsing uses ``try_parse_json`` into ``VARIANT``, which keeps what schema
inference loses: a missing field differs from a null one, ``20`` stays a
number and ``"20"`` a string.  Records become ``MAP<STRING, VARIANT>`` so a
record's own key set is visible.  All of it runs in the JVM per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_MAP = "map<string,variant>"


# Follows every text that is parsed; drawn anew by each program, so that no
# text can hold it.
_END_MARK = uuid.uuid4().hex


def with_json(df: DataFrame, column: str, out: str) -> DataFrame:
    """``df`` with the variant ``out`` of a text that is one JSON value and
    nothing else, else NULL.  Of a key that an object repeats, the last value
    counts; the session is set to that.

    ``try_parse_json`` stops after the first value.  So the text is parsed as
    the first of two array elements; the second, a mark, is in its place only
    if the text was exactly one value."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.expr(f"""try_parse_json(concat('[', {column}, ',"{_END_MARK}"]'))""")
    return df.withColumn("_pair", pair).withColumn(out, F.expr(
        f"case when try_variant_get(_pair, '$[1]', 'string') = '{_END_MARK}' "
        "and try_variant_get(_pair, '$[2]', 'variant') is null then try_variant_get(_pair, '$[0]', 'variant') end")).drop("_pair")


def parsed_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads with ``parsed`` (variant of the body, NULL when it is not
    JSON), ``elements`` (array of variants, NULL when not an array) and
    ``parse_status``: ``no_file``, ``malformed``, ``not_array`` or ``array``.
    ``not_array`` also covers an array with an element that is not an object."""
    df = with_json(uploads, "body", "parsed")
    df = df.withColumn("elements", F.expr("try_variant_get(parsed, '$', 'array<variant>')"))
    objects_only = F.forall(
        "elements", lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    status = (F.when(F.col("body").isNull(), "no_file")
              .when(F.col("parsed").isNull(), "malformed")
              .when(F.col("elements").isNull() | ~objects_only, "not_array")
              .otherwise("array"))
    return df.withColumn("parse_status", status)


def upload_elements(uploads: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per element of every upload whose body is a JSON array:
    ``upload_id, position`` (0-based), ``element`` (variant) and ``record``
    (``MAP<STRING,VARIANT>``, NULL when the element is not an object).

    ``with_text`` adds ``text``, the element as JSON with an object's keys in
    their original order (a variant stores them sorted); it parses the body a
    second time, so only callers that need it ask for it.
    """
    df = parsed_uploads(uploads).where(F.col("elements").isNotNull())
    if not with_text:
        exploded = df.select("upload_id", "levels", F.posexplode("elements").alias("position", "element"))
        return exploded.withColumn("record", F.expr(f"try_variant_get(element, '$', '{RECORD_MAP}')"))
    # Pair each element with its own text, so an exploded row carries one
    # element, not the whole body.
    texts = F.coalesce(F.from_json("body", "array<string>"), F.array().cast("array<string>"))
    pairs = F.arrays_zip(F.col("elements").alias("e"), texts.alias("t"))
    exploded = df.select("upload_id", "levels", F.posexplode(pairs).alias("position", "_pair"))
    element = F.col("_pair.e")
    record = F.expr(f"try_variant_get(_pair.e, '$', '{RECORD_MAP}')")
    text = F.when(record.isNotNull(), F.col("_pair.t"))
    return (exploded.select("upload_id", "levels", "position", element.alias("element"),
                            record.alias("record"), F.coalesce(text, F.to_json(element)).alias("text")))


def first_upload_record(uploads: DataFrame) -> DataFrame:
    """The first element of each upload body as a record map (NULL when the
    body is not an array or its first element is not an object), without
    exploding the array."""
    df = with_json(uploads, "body", "parsed")
    return df.withColumn("first", F.expr(
        f"case when try_variant_get(parsed, '$', 'array<variant>') is null then null "
        f"else try_variant_get(parsed, '$[0]', '{RECORD_MAP}') end"))


def line_records(lines: DataFrame) -> DataFrame:
    """Landed lines with ``blank`` (NULL or only white space), ``record``
    (``MAP<STRING,VARIANT>`` when the line is one JSON object, else NULL) and
    ``is_object``."""
    blank = F.col("line").isNull() | ~F.col("line").rlike(r"\S")
    rec = F.expr(f"try_variant_get(_v, '$', '{RECORD_MAP}')")
    return (with_json(lines.withColumn("blank", blank), "line", "_v")
            .withColumn("record", F.when(F.col("_v").isNotNull()
                                         & F.schema_of_variant(F.col("_v")).startswith("OBJECT"), rec))
            .withColumn("is_object", F.col("record").isNotNull())
            .drop("_v"))


def sorted_keys(record) -> Column:
    """Top-level keys of a record map sorted by code point (UTF-8 byte order
    is code point order)."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.array_sort(F.map_keys(rec))
