"""Stages of the corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _path string"
ENGLISH = "the quick brown fox jumps over the lazy dog and runs through the green field "
GERMAN = "der schnelle braune fuchs springt über den faulen hund und läuft durch das grüne feld "
ROWS = [
    (1, ENGLISH * 3, "en", "a"), (1, GERMAN * 3, "de", "a"), (2, ENGLISH * 3, "en", None), (None, ENGLISH * 3, None, "b"),
    (3, GERMAN * 3 + "heute", "de", "b"), (4, ENGLISH + "password = hunter2hunter2", "en", "b"), (5, None, "en", "b"), (6, "", None, None),
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in ROWS], SCHEMA).coalesce(2).write.parquet(folder)
    return spark.read.parquet(folder)


def test_stages_keep_their_columns(spark, docs):
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
        assert stage(spark, docs.limit(0), "").count() == 0
    assert STAGES[-1][1](spark, docs.limit(0), "").count() == 0


def test_one_of_similar_stays_whatever_its_id(spark, docs):
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    texts = [r.text for r in kept]
    assert texts.count(ENGLISH * 3) == 1 and sum("fuchs" in (t or "") for t in texts) == 1
    assert None in texts and "" in texts and len(kept) == 5


def test_clear_languages_stay(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.lang, r.text[:3]) for r in kept) == [("de", "der")] * 2 + [("en", "the")] * 4


def test_secrets_are_masked(spark, docs):
    texts = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs.where("doc_id > 3"), "").collect()}
    assert "hunter2" not in texts[4].text and texts[4].n_chars == len(texts[4].text)


def test_stages_send_texts_in_small_batches(spark, docs):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 2000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    for _, stage in STAGES:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        stage(spark, docs.limit(0), "")
        assert max(r["size"] for r in texts.mapInArrow(sizes, "size long").collect()) < 5_000_000
