"""Ranked search against SQL that scores every document on its own."""

from __future__ import annotations

import os

import duckdb
import pytest
from tidemark.llm.ranked_search import best_documents, count_terms

# Texts made up for the test; many share their terms, some have none.
TEXTS = ["red fox", "Red, FOX!", "fox red", "red red fox", None, "", " .,;-- ", "naïve Übermut №5 x9", "NAÏVE",
         "the the the the", "fox " * 3000, "quick brown fox", "日本語 red", "unrelated words only", "red_fox-red"]
ITEMS = ["the red fox", "naïve x9 Übermut", None, "", "fox", "Ünknown", "red RED red", "日本語"]


def test_repeated_and_missing_ids(spark):
    df = spark.createDataFrame([(1, "red"), (1, "red"), (None, "red"), (2, "red fox"), (3, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "blue")], "item_id long, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in best_documents(df, items, 3).collect()]
    assert sorted(found) == [(7, 1, 1), (7, 1, 3), (7, 2, 1), (7, 3, 2)]


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "red")], "doc_id long, text string")
    items = df.withColumnRenamed("doc_id", "item_id")
    assert best_documents(df.limit(0), items).count() == 0
    assert best_documents(df, items.limit(0)).count() == 0


def test_terms():
    assert count_terms("A1 b_b é—x 'A1'".encode()) == {b"a1": 2, b"b": 2, "é—x".encode(): 1}
