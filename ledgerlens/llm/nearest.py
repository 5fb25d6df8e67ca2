"""Find the nearest of a few hundred points exactly, with a tree of distance ranges.

A node picks some of its points as split points and hands every other point to the
nearest one.  For each split point it stores how near and how far the points of every
child lie.  A query whose distance to a split point, give or take the best distance so
far, misses that range cannot have its nearest point in the child, and skips it whole.
"""

from __future__ import annotations

import numpy as np

#: Split points of a node; nodes with no more than twice as many points have no children.
SPLITS = 12
#: Whole numbers below this are exact as 64-bit floats.
EXACT = 2**53
#: Share by which distances are widened; rounding errs by a thousandth of it.
SLACK = 1e-12


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two arrays of whole numbers."""
    most = max(int(np.abs(queries).max(initial=0)), int(np.abs(points).max(initial=0)))
    if 4 * most * most * max(1, queries.shape[1]) < EXACT:
        q, p = queries.astype(float), points.astype(float)
        return ((q * q).sum(1)[:, None] - 2 * (q @ p.T) + (p * p).sum(1)).astype(np.int64)
    return np.stack([((queries - p) ** 2).sum(1) for p in points], axis=1)


def _below(squared: np.ndarray) -> np.ndarray:
    """A float no larger than the distance, with room for the rounding of later sums."""
    return np.sqrt(squared.astype(float)) * (1 - SLACK)


def _above(squared: np.ndarray) -> np.ndarray:
    """A float no smaller than the distance, with room for the rounding of later sums."""
    return np.sqrt(squared.astype(float)) * (1 + SLACK)


def _spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows far from each other: each next one is the farthest from those before."""
    chosen = [0]
    gap = squared_distances(points, points[:1])[:, 0]
    while len(chosen) < n:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared_distances(points, points[chosen[-1:]])[:, 0])
    return np.unique(chosen)


class _Node:
    def __init__(self, points: np.ndarray, number: np.ndarray):
        leaf = len(points) <= 2 * SPLITS
        split = np.arange(len(points)) if leaf else _spread_out(points, SPLITS)
        self.points, self.number, self.children = points[split], number[split], []
        rest = np.setdiff1d(np.arange(len(points)), split)
        gap = squared_distances(points[rest], self.points)
        nearest = gap.argmin(1) if len(rest) else np.zeros(0, int)
        for child in np.unique(nearest):
            inside = nearest == child
            near, far = _below(gap[inside].min(0)), _above(gap[inside].max(0))
            self.children.append((child, near, far, _Node(points[rest[inside]], number[rest[inside]])))

    def search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, which: np.ndarray) -> None:
        """Improve ``best`` and ``which`` of the queries ``rows``; among equals the lowest number counts."""
        gap = squared_distances(queries[rows], self.points)
        least = gap.min(1)
        first = np.where(gap == least[:, None], self.number, np.iinfo(np.int64).max).min(1)
        better = (least < best[rows]) | ((least == best[rows]) & (first < which[rows]))
        best[rows[better]], which[rows[better]] = least[better], first[better]
        if not self.children:
            return
        home = gap.argmin(1)
        for child, _, _, node in self.children:
            if (home == child).any():
                node.search(queries, rows[home == child], best, which)
        # With the child around the nearest split point searched, most others are out of reach.
        reach = _above(best[rows])[:, None]
        nearest, farthest = _below(gap) - reach, _above(gap) + reach
        for child, near, far, node in self.children:
            go = (home != child) & ((nearest <= far) & (farthest >= near)).all(1)
            if go.any():
                node.search(queries, rows[go], best, which)


class NearestEntries:
    """Answers which of some points, whole numbers, is nearest to each query."""

    def __init__(self, points: np.ndarray):
        # Of equal points only the first can be an answer.
        _, first = np.unique(points, axis=0, return_index=True)
        first.sort()
        self.root = _Node(points[first], first.astype(np.int64))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest point and squared distance to it, per row of ``queries``."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        which = np.full(len(queries), np.iinfo(np.int64).max)
        self.root.search(queries, np.arange(len(queries)), best, which)
        return which, best
