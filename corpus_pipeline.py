"""A training corpus from raw documents, one written table per stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)``
and works on all rows that the stage before it kept.  All but the last return
the columns of ``documents``; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.jaccard_join import jaccard_components
from tidemark.llm.language import UNDETERMINED, fit_language_dictionaries, identify_languages
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import read_table, tokenizer_file
from tidemark.llm.secrets import redact_secrets
from tidemark.operators.small_sides import broadcast_if_small
from tidemark.session import bound_arrow_batches, run_output_dir

# Below this margin two languages explain a text about equally well.
LEAST_MARGIN = 0.01
# Up to so many row numbers (8 MB) are sent to the texts instead of the reverse.
KEPT_ROWS_SENT = 1_000_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, with ``lang`` set to it.  Texts that
    are NULL, have no letter or fit two languages alike go."""
    bound_arrow_batches(spark)
    model = fit_language_dictionaries(docs.select("text", "lang"))
    found = identify_languages(docs, model).where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_MARGIN))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near duplicates: the first one.

    Rows are compared whatever their ids, by their number in the table; like
    any table of files, ``docs`` gives its rows in the same order each time it
    is read.  All documents without words stay."""
    bound_arrow_batches(spark)
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    found = jaccard_components(numbered.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    first = broadcast_if_small(found.where("doc_id = component_id").select(F.col("doc_id").alias("_row")), KEPT_ROWS_SENT)
    return numbered.join(first, "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows."""
    bound_arrow_batches(spark)
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    bound_arrow_batches(spark)
    return pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage is written as Parquet
    under the shared work folder and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
