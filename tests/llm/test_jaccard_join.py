"""The Jaccard join against a brute-force statement over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tidemark.llm import jaccard_join
from tidemark.llm.jaccard_join import _runs, jaccard_components


def brute(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i: i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    label = {d: d for d in sets}
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            return {(d, len(sets[d]), label[d]) for d in ids}


def made_up_documents():
    """Texts made up for the test: chains of edited copies, shared passages,
    short, blank and missing texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.choice([4, 12, 40, 150, 300]))
        if rng.random() < 0.5:
            text[5:5] = passage
        for _ in range(rng.choice([1, 2, 6])):
            rows.append(" ".join(text))
            for _ in range(rng.choice([0, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rows += ["", "  \n\t ", None, "one", "ONE", "one two", "one  Two", "one two three", "É a b", "é a b", "x " * 5000]
    return list(enumerate(rows))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, monkeypatch, words, percent):
    rows = made_up_documents()
    monkeypatch.setattr(jaccard_join, "CHUNK_SETS", 4)
    documents = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, node long, block int")
    got = jaccard_components(documents, words, percent)
    assert {tuple(r) for r in got.collect()} == brute(rows, words, percent)


def test_empty_table_repeats_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert jaccard_components(spark.createDataFrame([], schema)).count() == 0
    # An id may also stand for different texts, with and without words.
    others = [(1, "p q r s t u"), (1, ""), (1, "a b c d e f g h i j k l m"), (2, "a b c d e f g h i j k l m n"), (2, "v w")]
    got = jaccard_components(spark.createDataFrame(others, schema)).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1), (1, 2, 1), (1, 9, 1), (2, 1, 2), (2, 10, 1)]
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f"), (None, "a b c d e f"), (7, None)]
    got = jaccard_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 2, None), (7, 0, 7)], key=str)


@pytest.mark.parametrize(("percent", "sizes"), [(90, (10, 60, 70, 400, 5000)), (80, (5, 60, 70, 400, 5000))])
def test_barely_similar_sets_share_a_run(percent, sizes):
    rng = np.random.default_rng(3)
    for size in sizes:
        for _ in range(300):
            union = rng.permutation(np.unique(rng.integers(1, 2**64 - 1, size, dtype=np.uint64)))
            apart = size * (100 - percent) // 100
            cut = rng.integers(0, apart + 1)
            a, b = np.sort(union[cut:]), np.sort(np.delete(union, np.s_[cut:apart]))
            assert np.intersect1d(_runs(a, percent), _runs(b, percent)).size
