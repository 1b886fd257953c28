"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import packing, tokens
from tidemark.llm.bpe import SpeculativeBpe, read_tokenizer, round_trip_digests
from tidemark.llm.packing import best_fit_decreasing, pack_documents, sequences_needed
from tidemark.llm.tokens import WordEncoder

# Texts made up for the test.
ODD_TEXTS = [
    None, "", " ", "  a  b \n\n c\t", "It's we'll they've I'd 's", "x² ½ Ⅷ ٣٤ १२", "naïve Übergröße éèê",
    "日本語のテキスト 한국어 🙂🙂🏽", "a\x1cb\x1d \x85c\xa0d", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>",
    "_under_score__ 12_3", "a" * 3000, "​  ﻿ é", "!!??...---" * 40, "ab " * 9000, "ſtrange K",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    content = read_tokenizer(tokenizer_path)
    return WordEncoder(content, SpeculativeBpe(content).encode_words)


def test_odd_texts_round_trip(spark, tokenizer_path, library, monkeypatch):
    documents = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for row in round_trip_digests(documents, tokenizer_path).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids), ODD_TEXTS[row.doc_id]
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text("aeinrst '\n\t.1é", max_size=60))
def test_any_text_matches_library(library, encoder, text):
    ids = np.frombuffer(encoder.encode(text), dtype="<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_long_texts_are_cut_between_words(library, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_SPAN_CHARS", 50)
    text = "some words  and   spaces\n\n in a text, that isn't short. " * 20
    assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == library.encode(text).ids


@pytest.mark.parametrize("limit", [0, 3, 10_000])
def test_texts_are_encoded_together(library, tokenizer_path, monkeypatch, limit):
    for name in ("_WAITING_WORDS", "_CACHED_WORDS"):
        monkeypatch.setattr(tokens, name, limit)
    content = read_tokenizer(tokenizer_path)
    texts = [text or "" for text in ODD_TEXTS * 2]
    for encode_words in (SpeculativeBpe(content).encode_words, packing._encoder(content)._encode_words):
        together = [np.frombuffer(ids, dtype="<u4").tolist() for ids in WordEncoder(content, encode_words).encode_all(texts)]
        assert together == [library.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("limit", [0, 3, 10_000])
def test_texts_are_encoded_one_by_one(library, tokenizer_path, monkeypatch, limit):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", limit)
    encoder = packing._encoder(read_tokenizer(tokenizer_path))
    texts = [text or "" for text in ODD_TEXTS * 2]
    found = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode_all(texts)]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_forgotten_words_are_learnt_again(library, tokenizer_path):
    encoder = packing._encoder(read_tokenizer(tokenizer_path))
    texts = [text or "" for text in ODD_TEXTS]
    first = list(encoder.encode_all(texts))
    encoder.forget()
    assert set(encoder._known) == set(encoder._special)
    assert list(encoder.encode_all(texts)) == first


def check_packing(rows, documents, library, capacity):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert set(pieces) == set(documents)
    for doc_id, text in documents.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // capacity)))
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start: r.start + r.length].tobytes())
    return len(sequences)


def test_packs_odd_texts(spark, tokenizer_path, library):
    documents = dict(enumerate(ODD_TEXTS))
    df = spark.createDataFrame([(d, t, 7) for d, t in documents.items()], "doc_id long, text string, part int")
    check_packing(pack_documents(df, tokenizer_path, 64).collect(), documents, library, 64)
    assert pack_documents(df.limit(0), tokenizer_path).count() == 0


def test_sample_is_packed_near_its_bound(spark, tokenizer_path, library, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 300)
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = pack_documents(df, tokenizer_path).collect()
    used = check_packing(rows, {r.doc_id: r.text for r in df.collect()}, library, 2048)
    assert used <= sequences_needed(np.array([r.length for r in rows]), 2048) + 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_bound_never_exceeds_a_packing(lengths):
    lengths = np.array(sorted(lengths, reverse=True))
    sequence, offset, free = best_fit_decreasing(lengths, 20)
    assert sequences_needed(lengths, 20) <= len(free)
    assert all(lengths[sequence == s].sum() == 20 - free[s] for s in range(len(free)))
