"""Word and shingle hashes of whole texts, computed a batch at a time.

A word is a run of bytes other than space and the ASCII controls 9 to 13;
A-Z count as a-z.  Both rules touch ASCII bytes only, so the UTF-8 buffer of
an Arrow string column is hashed in place, without a Python object per word.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_SPAN_BYTES = 1 << 20
_SLICE_BYTES = 1 << 22


@functools.cache
def _byte_values() -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    def run(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return run(_BASE), run(pow(_BASE, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _span_hashes(data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words in ``data``; rows begin at
    ``row_starts`` and no word crosses from one row into the next."""
    word = ~_SEPARATOR[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[row_starts] = word[row_starts]
    before = row_starts[row_starts > 0] - 1
    last[before] = word[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers(max(_SPAN_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def in_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about 4 MB of text, or one longer
    text, so that what a task works on at once does not grow with the batch.
    Memory that earlier batches and tasks left in the worker is given back."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a string column, in order, and where each
    row's words begin (one more entry than rows).  A NULL text has no words.

    Long batches are hashed in spans cut at separators, so memory beyond the
    hashes themselves stays at a few MB unless one word is longer.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]: offsets[-1]]
    rows = offsets - offsets[0]
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = at + _SPAN_BYTES
        while end < len(data):
            ahead = np.flatnonzero(_SEPARATOR[data[end: end + 4096]])
            if len(ahead):
                end += int(ahead[0])
                break
            end += 4096
        end = min(end, len(data))
        inside = rows[np.searchsorted(rows, at): np.searchsorted(rows, end)] - at
        h, s = _span_hashes(data[at:end], inside)
        hashes.append(h)
        starts.append(s + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), rows)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``words``-word shingles.  A
    shorter text is one shingle of all its words; no words, no shingles."""
    hashes, bounds = word_hashes(texts)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(parts[0]), len(parts), dtype=np.uint64)
        for part in parts:
            total = mix(total * np.uint64(_BASE) + part)
        return total

    count = max(0, len(hashes) - words + 1)
    shingles = joined([hashes[i: i + count] for i in range(words)])
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= words:
            sets.append(np.unique(shingles[begin: end - words + 1]))
        else:
            sets.append(joined([hashes[i: i + 1] for i in range(begin, end)]) if end > begin
                        else hashes[:0])
    return sets
