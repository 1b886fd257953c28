"""Packing documents into fixed-length training sequences.

Best-fit decreasing packs groups of documents side by side.  A lower bound
from dual-feasible functions certifies each group: no packing needs fewer
sequences.  Groups above their bound hand the documents of all sequences with
free space on to new, fewer groups, which are packed again.  Certified groups
hand on only sequences with much free space, which other groups can use.
"""

from __future__ import annotations

import codecs
import functools
import json
import operator
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import byte_characters, read_tokenizer
from tidemark.llm.tokens import TextEncoder
from tidemark.llm.words import in_slices
from tidemark.session import checkpointed

GROUP_PIECES = 100_000


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    from tokenizers import models

    options = {name: value for name, value in json.loads(tokenizer_json)["model"].items() if name != "type" and value is not None}
    merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in options.pop("merges")]
    # The encoder remembers words itself; a second memory would only cost time.
    merge = models.BPE(merges=merges, cache_capacity=0, **options).tokenize
    character = {byte: c for c, byte in byte_characters().items()}
    alphabet, number = "".join(character[byte] for byte in range(256)), operator.attrgetter("id")

    def encode_words(words: list[str]) -> Iterator[bytes]:
        """Each word through the merges alone: it needs no further splitting."""
        for word in words:
            ids = [*map(number, merge(codecs.charmap_decode(word.encode(), "strict", alphabet)[0]))]
            yield struct.pack(f"<{len(ids)}I", *ids)
    return TextEncoder(tokenizer_json, encode_words)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the token ids of every
    text and ``end_id``, cut only where a document is longer than
    ``capacity``.  Then all pieces but the first are full, so that one
    remainder at most needs company.  A NULL text is empty: one end id."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in in_slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(text.as_py() or "" for text in batch["text"])):
                ids += end
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a: 4 * b])))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.forget()
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    For each threshold t up to half the capacity, lengths above
    ``capacity - t`` count as full, those below t as nothing and the rest as
    they are; this function is dual feasible, so the rounded-up sum is a
    bound."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    many = np.concatenate([[0], np.cumsum(counts)])
    volume = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    t = np.arange(0, capacity // 2 + 1)
    full = many[-1] - many[capacity - t + 1]
    middle = volume[capacity - t + 1] - volume[t]
    return int((full + -(-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the free space per sequence.
    ``lengths`` must fall; each piece goes where it leaves least space."""
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_spaces = 0
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i, length in enumerate(lengths.tolist()):
        if fitting := open_spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            into = by_space[space].pop()
            if not by_space[space]:
                open_spaces ^= 1 << space
        else:
            into, space = len(free), capacity
            free.append(capacity)
        sequence[i], offset[i] = into, capacity - space
        free[into] = left = space - length
        if left:
            by_space[left].append(into)
            open_spaces |= 1 << left
    return sequence, offset, np.array(free, dtype=np.int64)


def _pack_group(capacity: int, round_no: int, last: bool):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = group["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        certified = len(free) == sequences_needed(lengths, capacity)
        again = free >= (capacity // 64 if certified else 1)
        if last:
            again[:] = False
        number = (round_no << 56) + (group["part"][0].as_py() << 24) + sequence
        return group.drop_columns(["part"]).append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offset)).append_column("again", pa.array(again[sequence]))
    return run


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies.
    Pieces in a sequence follow one another without gaps from offset 0.  Ties
    between equal lengths go by ``doc_id`` and ``piece``."""
    columns = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    waiting, done, round_no = pieces, [], 0
    groups = None
    while True:
        count = waiting.count()
        before, groups = groups, -(-count // GROUP_PIECES)
        last = groups <= 1 or before is not None and groups >= before
        spread = F.expr(f"pmod(xxhash64(doc_id, piece, {round_no}), {max(1, groups)})")
        packed = checkpointed(waiting.withColumn("part", spread).groupBy("part").applyInArrow(
            _pack_group(capacity, round_no, last), f"{schema}, sequence_id long, offset long, again boolean"))
        done.append(packed.where("not again").drop("again"))
        if last:
            return functools.reduce(DataFrame.unionByName, done).select(*columns, "sequence_id", "offset")
        waiting, round_no = packed.where("again").select(*columns), round_no + 1


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Place every document in training sequences of ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id,
    offset)``.  NULL and empty texts take one end token; documents with equal
    ids or texts are each placed; an empty table gives no rows."""
    return pack_pieces(checkpointed(token_pieces(documents, tokenizer_path, capacity)), capacity)
