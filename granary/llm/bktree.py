"""Many small BK-trees over 64-bit fingerprints, built and searched together.

A BK-tree hangs each value below its parent on an edge labelled with their
Hamming distance.  By the triangle inequality, everything within ``radius`` of
a query that is ``d`` bits away from a node lies on that node's edges labelled
``d - radius`` to ``d + radius``, so the search follows only those.

The trees of many groups form one forest held in three NumPy arrays, and all
queries descend it level by level.
"""

from __future__ import annotations

import numpy as np

_EDGES = 65  # possible Hamming distances between two 64-bit values

# Pairs of query and node that one search step may hold at once.
_STEP_PAIRS = 2_000_000


class BkForest:
    """One tree for each group of ``values``; values are distinct in a group.

    ``groups`` holds ascending group numbers starting from 0.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values
        self.roots = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        slots, children = [], []
        rest = np.delete(np.arange(len(values)), self.roots)
        above = self.roots[groups[rest]]
        while len(rest):
            slot = above * _EDGES + np.bitwise_count(values[rest] ^ values[above])
            taken, first, where = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken)
            children.append(rest[first])
            above = rest[first][where]
            below = above != rest
            rest, above = rest[below], above[below]
        slots = np.concatenate(slots) if slots else np.empty(0, np.int64)
        order = np.argsort(slots)
        self.slots = slots[order]
        self.children = np.concatenate(children)[order] if len(order) else slots

    def search(self, queries: np.ndarray, groups: np.ndarray, radius: int):
        """Yield arrays ``(query position, node position)`` of all pairs within
        ``radius``; each query looks in the tree of its own group."""
        todo = [(np.arange(len(queries)), self.roots[groups])]
        while todo:
            query, node = todo.pop()
            if len(query) > _STEP_PAIRS:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            if near.any():
                yield query[near], node[near]
            base = node * _EDGES
            low = np.searchsorted(self.slots, base + np.maximum(distance - radius, 0))
            high = np.searchsorted(
                self.slots, base + np.minimum(distance + radius, _EDGES - 1), side="right"
            )
            n = high - low
            total = int(n.sum())
            if total:
                start = np.repeat(low - np.r_[0, np.cumsum(n)[:-1]], n)
                todo.append((np.repeat(query, n), self.children[start + np.arange(total)]))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of ``a`` and ``b`` in place; a class is labelled by its
    smallest position."""
    while True:
        a, b = labels[a], labels[b]
        differ = a != b
        if not differ.any():
            break
        a, b = a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
