"""A signature tree over sets and its dual traversal for similar pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
_BLOCK_WORDS = 1 << 20


class SignatureTree:
    """Sets as leaves under nodes that hold the OR of their token bitmaps, the
    range of their sizes and the most tokens any bitmap below lost to shared
    bits.  ``similar_pairs`` walks the tree against itself and leaves out every
    pair of nodes whose largest possible overlap is too small for
    ``100 * intersection >= percent * union``."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0])))
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        bits = min(1 << 16, max(256, 1 << int(2 * sizes.max()).bit_length()))
        bitmaps = np.zeros((len(sizes), bits // 8), dtype=np.uint8)
        for row, tokens in zip(bitmaps, self.sets):
            used = np.zeros(bits, dtype=bool)
            used[(tokens >> np.uint64(20)) % np.uint64(bits)] = True
            row[:] = np.packbits(used)
        bitmaps = bitmaps.view(np.uint64)
        lost = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, lost)]
        while len(self.levels[-1][0]) > FANOUT:
            bitmaps, low, high, lost = self.levels[-1]
            cut = np.arange(0, len(low), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bitmaps, cut), np.minimum.reduceat(low, cut),
                np.maximum.reduceat(high, cut), np.maximum.reduceat(lost, cut)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether nodes ``a`` and ``b`` may hold a similar pair of sets."""
        bitmaps, low, high, lost = self.levels[level]
        smallest = self.percent * (low[a] + low[b])
        keep = ((100 + self.percent) * np.minimum(high[a], high[b]) >= smallest) & (
            100 * high[a] >= self.percent * low[b]) & (100 * high[b] >= self.percent * low[a])
        step = max(1, _BLOCK_WORDS // bitmaps.shape[1])
        for at in range(0, len(a), step):
            here = np.flatnonzero(keep[at: at + step]) + at
            left, right = a[here], b[here]
            shared = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(axis=1, dtype=np.int64)
            most = shared + np.minimum(lost[left], lost[right])
            keep[here] = (100 + self.percent) * most >= smallest[here]
        return keep

    def _candidates(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets below the node pairs ``a``, ``b``, a block at a time."""
        keep = self._possible(level, a, b)
        a, b = a[keep], b[keep]
        if level == 0:
            yield a[a < b], b[a < b]
            return
        count = len(self.levels[level - 1][0])
        for at in range(0, len(a), 4096):
            left, right = (np.broadcast_to(x, (min(4096, len(a) - at), FANOUT, FANOUT)).ravel() for x in (
                (a[at: at + 4096, None] * FANOUT + np.arange(FANOUT))[:, :, None],
                (b[at: at + 4096, None] * FANOUT + np.arange(FANOUT))[:, None, :]))
            inside = (left <= right) & (right < count)
            yield from self._candidates(level - 1, left[inside], right[inside])

    def links(self) -> list[tuple[int, int]]:
        """Similar pairs that join all sets similar to one another, directly or
        through others: a pair already joined is not compared again, so a
        crowd of near copies costs about one link per copy."""
        parent = list(range(len(self.sets)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        found = []
        top = len(self.levels[-1][0])
        a, b = np.triu_indices(top)
        for left, right in self._candidates(len(self.levels) - 1, a, b):
            for i, j in zip(left.tolist(), right.tolist()):
                x, y = root(i), root(j)
                if x != y and self._similar(self.sets[i], self.sets[j]):
                    parent[x] = y
                    found.append((self.order[i], self.order[j]))
        return found

    def _similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        at = np.searchsorted(b, a)
        at[at == len(b)] = 0
        overlap = int(np.count_nonzero(b[at] == a))
        return (100 + self.percent) * overlap >= self.percent * (len(a) + len(b))
