"""BPE encoding by speculation and verification, and decoding.

New words first take the greedy longest-match tokens.  A token sequence is the
BPE encoding of its bytes exactly when every two neighbours, encoded together,
come back as they are.  That is checked for all neighbours of all new words at
once.  Only words with a failing pair go through the merges one by one.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import WordEncoder
from tidemark.llm.words import in_slices

_SHORT_WORD = 50


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary of
    a byte-level tokenizer: itself where it is printable, else the next free
    one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class SpeculativeBpe:
    """Encodes words and decodes ids of a byte-level ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        plain = json.loads(tokenizer_json)
        to_byte = byte_characters()
        vocabulary = plain["model"]["vocab"]
        specials = {t["id"]: t["content"].encode() for t in plain["added_tokens"]}
        self.bytes_of = {i: bytes(map(to_byte.__getitem__, t)) for t, i in vocabulary.items() if i not in specials}
        self.id_of = {b: i for i, b in self.bytes_of.items()}
        self.bytes_of |= specials
        # Length of the longest token for each three bytes that one begins with.
        self._reach = {b[:3]: len(b) for b in sorted(self.id_of, key=len) if len(b) > 2}
        self._size = max(self.bytes_of) + 1
        self._merges = {}
        # Per token: the rank of the merge that makes it (-1: a byte) and its halves.
        self._made = np.full(self._size, -1, dtype=np.int64)
        self._halves = np.zeros((2, self._size), dtype=np.int64)
        for rank, merge in enumerate(plain["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, new = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if self._made[new] >= 0 or rank <= self._made[list(pair)].max():
                raise ValueError("every merge must make a new token from earlier ones")
            self._merges[pair] = (rank, new)
            self._made[new], self._halves[:, new] = rank, pair
        keys = np.array([a * self._size + b for a, b in self._merges] + [np.iinfo(np.int64).max])
        self._merge_ranks = np.argsort(keys)
        self._merge_keys = keys[self._merge_ranks]

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: the earliest merge that applies, leftmost
        first, until none does."""
        ids = [self.id_of[word[i: i + 1]] for i in range(len(word))]
        if len(ids) > _SHORT_WORD:
            return self._merge_long(ids)
        merges, none = self._merges, (len(self._merges), -1)
        options = [merges.get(pair, none) for pair in zip(ids, ids[1:])]
        while options and (best := min(options)) is not none:
            i = options.index(best)
            ids[i: i + 2] = [best[1]]
            del options[i]
            if i:
                options[i - 1] = merges.get((ids[i - 1], ids[i]), none)
            if i < len(options):
                options[i] = merges.get((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """The same with a queue, whose time grows little faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*m, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := self._merges.get((ids[i], ids[i + 1])))]
        queue = [(rank, i, new, a, b) for rank, new, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, new, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = new, None, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (m := self._merges.get((ids[left], ids[right]))):
                    heapq.heappush(queue, (m[0], left, m[1], ids[left], ids[right]))
        return [i for i in ids if i is not None]

    def _longest_match(self, word: bytes) -> list[int]:
        ids, at, known, reach = [], 0, self.id_of, self._reach
        while at < len(word):
            end = min(len(word), at + reach.get(word[at: at + 3], 2))
            while (found := known.get(word[at:end])) is None:
                end -= 1
            ids.append(found)
            at = end
        return ids

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the tokens ``a`` and ``b``, side by side, stay as they are.

        Their merges are undone from the latest to the earliest.  If the two
        tokens then next to the border could have merged before the step just
        undone, they would have."""
        valid, at = np.ones(len(a), dtype=bool), np.arange(len(a))
        before = np.full(len(a), len(self._merges))
        while len(at):
            key = a * self._size + b
            place = np.searchsorted(self._merge_keys, key)
            merged = (self._merge_keys[place] == key) & (self._merge_ranks[place] < before)
            valid[at[merged]] = False
            made_a, made_b = self._made[a], self._made[b]
            on = ~merged & (np.maximum(made_a, made_b) >= 0)
            at, a, b, made_a, made_b = at[on], a[on], b[on], made_a[on], made_b[on]
            left = made_a > made_b
            before = np.where(left, made_a, made_b + 1)  # of equal merges the left one comes first
            a, b = np.where(left, self._halves[1, a], a), np.where(left, b, self._halves[0, b])
        return valid

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, little-endian unsigned 32-bit numbers."""
        raw = [w.encode() for w in words]
        proposed = [self._longest_match(w) for w in raw]
        counts = np.array([len(p) for p in proposed])
        flat = np.fromiter((i for p in proposed for i in p), dtype=np.int64, count=int(counts.sum()))
        ends = np.cumsum(counts)
        inner = np.ones(len(flat), dtype=bool)
        inner[ends - 1] = False
        at = np.flatnonzero(inner)
        fits = self.compatible(flat[at], flat[at + 1])
        for i in np.unique(np.searchsorted(ends, at[~fits], "right")).tolist():
            proposed[i] = self.merge(raw[i])
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in proposed]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _coder(tokenizer_json: str) -> tuple[SpeculativeBpe, WordEncoder]:
    bpe = SpeculativeBpe(tokenizer_json)
    return bpe, WordEncoder(tokenizer_json, bpe.encode_words)


def read_tokenizer(path: str) -> str:
    """The content of a ``tokenizer.json`` file that the driver can read; it
    is sent to the executors, which need no copy of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``documents`` with the token ids of ``text`` in ``ids``: binary,
    little-endian unsigned 32-bit numbers.  NULL counts as an empty text,
    which has no ids.  A column ``ids`` that was there is replaced."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_coder(vocabulary.value)[1].encode_all(text or "" for text in texts)), dtype=object)
    return documents.withColumn("ids", encode(F.col("text").cast("string")))


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for.
    Bytes that are no UTF-8 become U+FFFD; NULL ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        bpe = _coder(vocabulary.value)[0]
        return ids.map(lambda i: bpe.decode(np.frombuffer(i or b"", dtype="<u4")))
    return encoded.withColumn("decoded", decode("ids"))


def round_trip_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: every text encoded
    and decoded again, as digests that two systems can compare.

    Ids are digested as decimal numbers joined by commas.  NULL counts as an
    empty text.  Each row gives one, also if ids or texts repeat; other columns
    are ignored.  Ids never leave the task, so each text is encoded once."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = _coder(vocabulary.value)
        for batch in in_slices(batches):
            rows = []
            for encoded in encoder.encode_all(text.as_py() or "" for text in batch["text"]):
                ids = np.frombuffer(encoded, dtype="<u4")
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string())))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
