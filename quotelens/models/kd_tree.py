"""A k-d tree (Bentley, 1975) with vectorised queries, used both to partition a table and to index rows within a task."""

from __future__ import annotations

import numpy as np

_LEAF = -1


def _find_best_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the best (axis, threshold) split, or None if no split leaves ``min_leaf_size`` points on both sides.

    Takes each axis's most balanced split between distinct values and picks the one with most between-group variance.
    """
    sorted_values = np.sort(points, axis=0)
    size = len(points)
    left_sizes = np.arange(1, size)[:, None]
    smaller_side = np.where(
        sorted_values[1:] > sorted_values[:-1],
        np.minimum(left_sizes, size - left_sizes),
        0,
    )
    axes = np.flatnonzero(smaller_side.max(axis=0) >= min_leaf_size)
    if not len(axes):
        return None
    split_idx = smaller_side.argmax(axis=0)[axes]
    deviation_sums = np.cumsum(sorted_values - sorted_values.mean(axis=0), axis=0)[
        split_idx, axes
    ]
    best = np.argmax(deviation_sums**2 / ((split_idx + 1) * (size - split_idx - 1)))
    return axes[best], sorted_values[split_idx[best], axes[best]]


class KdTree:
    """Splits nodes until they have at most ``leaf_size`` points, or no split leaves ``min_leaf_size`` on both sides.

    Equal values stay on the same side of a split, so a low-cardinality feature such as tier separates cleanly.

    Attributes:
        order, starts, sizes: A node's point indices are ``order[starts[node] : starts[node] + sizes[node]]``.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, min_leaf_size: int) -> None:
        self.order, spans, splits = np.arange(len(points)), [(0, len(points))], []
        for start, size in spans:
            indices = self.order[start : start + size]
            split = (
                _find_best_split(points[indices], min_leaf_size)
                if size > leaf_size
                else None
            )
            splits.append((*(split or (_LEAF, 0.0)), len(spans)))
            if split:
                is_right = points[indices, split[0]] > split[1]
                indices[:] = indices[np.argsort(is_right, kind="stable")]
                left_size = size - int(is_right.sum())
                spans += [(start, left_size), (start + left_size, size - left_size)]
        self._axes, self._values, self._lefts = map(np.array, zip(*splits))
        self.starts, self.sizes = map(np.array, zip(*spans))
        self._low, self._high = (
            np.full((len(spans), points.shape[1]), bound) for bound in (np.inf, -np.inf)
        )
        self.enclose(self.leaf_of(points), points, points)

    def enclose(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Expand the bounding boxes of ``leaves`` and their ancestors to include the given bounds."""
        np.minimum.at(self._low, leaves, low)
        np.maximum.at(self._high, leaves, high)
        for node in np.flatnonzero(self._axes != _LEAF)[::-1]:
            left = self._lefts[node]
            self._low[node] = np.minimum(self._low[left], self._low[left + 1])
            self._high[node] = np.maximum(self._high[left], self._high[left + 1])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each point."""
        nodes = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        while len(active := active[self._axes[nodes[active]] != _LEAF]):
            current = nodes[active]
            nodes[active] = self._lefts[current] + (
                points[active, self._axes[current]] > self._values[current]
            )
        return nodes

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indices, leaves) for leaves whose bounding box is within a point's radius, sorted by point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        matches = []
        while len(rows):
            queries = points[rows]
            deltas = queries - np.clip(queries, self._low[nodes], self._high[nodes])
            in_radius = euclidean_norms(deltas) <= radii[rows]
            is_leaf = self._axes[nodes] == _LEAF
            matches.append(np.stack([rows, nodes])[:, in_radius & is_leaf])
            descend = in_radius & ~is_leaf
            rows = np.repeat(rows[descend], 2)
            nodes = (self._lefts[nodes[descend], None] + (0, 1)).ravel()
        rows, leaves = np.concatenate(matches, axis=1)
        order = np.argsort(rows, kind="stable")
        return rows[order], leaves[order]


def euclidean_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each row's Euclidean norm. Axes are summed in a fixed order, so results do not depend on other rows."""
    return np.sqrt(sum(axis * axis for axis in vectors.T))
