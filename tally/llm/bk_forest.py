"""BK-trees over 64-bit codes, many at a time.

In a BK-tree every child hangs on its parent by the integer Hamming distance
between their codes.  A search for codes within a radius r of a query that is d
away from a node only needs the children whose distance to that node lies in
[d - r, d + r].  All trees of a batch are built and searched level by level as
arrays.
"""

from __future__ import annotations

import numpy as np

#: Pairs of query and node held at once during a search.
FRONTIER = 2_000_000


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class BkForest:
    """One tree for each run of equal values in ``groups`` (sorted); ``codes`` are uint64."""

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        n = len(codes)
        self.codes = codes
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, n])
        self.root = np.repeat(starts, sizes)
        self.size = np.repeat(sizes, sizes)
        parent, edge = np.full(n, -1), np.zeros(n, np.int64)
        waiting, above = np.setdiff1d(np.arange(n), starts, assume_unique=True), self.root
        above = above[waiting]
        while len(waiting):
            away = _distance(codes[waiting], codes[above])
            parent[waiting], edge[waiting] = above, away
            # The first code at each distance becomes the child; the others go below it.
            _, first, cell = np.unique(above * 65 + away, return_index=True, return_inverse=True)
            child = waiting[first][cell]
            stays = child != waiting
            waiting, above = waiting[stays], child[stays]
        slots = np.where(parent < 0, -1, parent * 65 + edge)
        self.order = np.argsort(slots, kind="stable")
        self.slots = slots[self.order]

    def neighbours(self, radius: int):
        """Yield arrays (query, found) of positions whose codes lie within ``radius`` in the same tree."""
        load = np.cumsum(self.size)
        start = 0
        while start < len(self.codes):
            done = load[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(load, done + FRONTIER, side="right")))
            query = np.arange(start, stop)
            node = self.root[start:stop]
            while len(query):
                away = _distance(self.codes[query], self.codes[node])
                hit = (away <= radius) & (query != node)
                if hit.any():
                    yield query[hit], node[hit]
                low = np.searchsorted(self.slots, node * 65 + np.maximum(away - radius, 0))
                high = np.searchsorted(self.slots, node * 65 + np.minimum(away + radius, 64), side="right")
                many = high - low
                query = np.repeat(query, many)
                offset = np.arange(len(query)) - np.repeat(np.cumsum(many) - many, many)
                node = self.order[np.repeat(low, many) + offset]
            start = stop


def linked_groups(groups: np.ndarray, codes: np.ndarray, radius: int) -> np.ndarray:
    """For each position the first position that it reaches over links of at most ``radius`` bits within its group."""
    label = np.arange(len(codes))
    for a, b in BkForest(groups, codes).neighbours(radius):
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while not np.array_equal(label, up := label[label]):
                label = up
    return label
