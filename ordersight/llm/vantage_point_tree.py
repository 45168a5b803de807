"""A vantage-point tree over integer points, for exact nearest-point search."""

from __future__ import annotations

import numpy as np

LEAF_POINTS = 4
_CELLS = 1 << 22  # vectors times tree nodes looked at together
_NONE = np.iinfo(np.int64).max


class VantagePointTree:
    """Finds the nearest of a set of points, ties going to the smaller number.

    An inner node has one point as its vantage point; the other points are split at the median
    distance from it, and each half knows its smallest and largest distance. A leaf has up to
    :data:`LEAF_POINTS` points. Components must stay below 2^27, so that squared distances fit
    into 64 bits.
    """

    def __init__(self, points: np.ndarray):
        self.points = np.asarray(points, np.int64)
        self._members: list[list[int]] = []
        self._children: list[list[tuple[int, float, float]]] = []
        if len(self.points):
            self._grow(np.arange(len(self.points)))
        nodes = len(self._members)
        self._slots = np.full((nodes, LEAF_POINTS), -1)
        self._child = np.full((nodes, 2), -1)
        self._ring = np.zeros((nodes, 2, 2))
        for node, (members, children) in enumerate(zip(self._members, self._children)):
            self._slots[node, : len(members)] = members
            for side, (child, low, high) in enumerate(children):
                self._child[node, side] = child
                self._ring[node, side] = low, high

    def _grow(self, numbers: np.ndarray) -> int:
        node = len(self._members)
        self._members.append([])
        self._children.append([])
        if len(numbers) <= LEAF_POINTS:
            self._members[node] = numbers.tolist()
            return node
        vantage, rest = numbers[0], numbers[1:]
        self._members[node] = [int(vantage)]
        away = np.sqrt(((self.points[rest] - self.points[vantage]) ** 2).sum(1))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            child = self._grow(rest[half])
            self._children[node].append((child, away[half[0]], away[half[-1]]))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest point and squared distance to it, for each vector."""
        step = max(1, _CELLS // max(1, len(self._members)))
        found = [self._search(vectors[i : i + step]) for i in range(0, len(vectors), step)]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(map(np.concatenate, zip(*found)))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of all vectors side by side, each with its own open nodes.

        ``least`` holds, per vector and open node, the least distance that a point under the
        node can have. Each vector opens its most promising node until none is as near as the
        best point found. A node at just that distance is still opened: it may hold a tie.
        """
        best = np.full(len(vectors), _NONE)
        number = np.full(len(vectors), -1)
        least = np.full((len(vectors), len(self._members)), np.inf)
        least[:, 0] = 0
        rows = np.arange(len(vectors))
        while True:
            node = least[rows].argmin(1)
            bound = least[rows, node]
            # Square roots are rounded; the margin is far above their error.
            near = bound <= np.sqrt(best[rows].astype(float)) * (1 + 1e-9) + 1e-6
            rows, node, bound = rows[near], node[near], bound[near]
            if not len(rows):
                return number, best
            least[rows, node] = np.inf
            away = None
            for slot in self._slots[node].T:
                some = np.flatnonzero(slot >= 0)
                if not len(some):
                    break
                gap = vectors[rows[some]] - self.points[slot[some]]
                square = np.einsum("ij,ij->i", gap, gap)
                away = np.sqrt(square) if away is None else away
                at, old = rows[some], best[rows[some]]
                wins = (square < old) | ((square == old) & (slot[some] < number[at]))
                best[at[wins]], number[at[wins]] = square[wins], slot[some][wins]
            for side in (0, 1):
                child = self._child[node, side]
                has = np.flatnonzero(child >= 0)
                low, high = self._ring[node[has], side].T
                gap = np.maximum(low - away[has], away[has] - high)
                least[rows[has], child[has]] = np.maximum(gap, bound[has])
