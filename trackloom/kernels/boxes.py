"""A k-d tree that uses median splits to partition space into boxes with similar point counts.

Coordinate 0 of every point is its scope. Points in different scopes are treated as infinitely far apart.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np

_SPLIT_SAMPLE_SIZE = 512
_DISTANCE_BATCH_SIZE = 4_096


class KDTree(NamedTuple):
    """Array-backed k-d tree. Internal node i splits on `axis[i]` at `cut[i]` into `child[i]` and `child[i] + 1`."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf node index of each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int32)
        while (self.child[nodes] != nodes).any():
            nodes = self.child[nodes] + (
                points[rows, self.axis[nodes]] >= self.cut[nodes]
            )
        return nodes.astype(np.int32)

    def gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the corresponding node's bounding box."""
        offsets = points - np.clip(points, self.low[nodes], self.high[nodes])
        return np.where(
            offsets[:, 0] == 0, np.einsum("ij,ij->i", offsets, offsets), np.inf
        )

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point, leaf) index pairs within the point's squared radius, sorted by point."""
        rows, nodes = np.arange(len(points)), np.zeros(len(points), np.int32)
        matches = []
        while len(rows):
            batches = (
                slice(i, i + _DISTANCE_BATCH_SIZE)
                for i in range(0, len(rows), _DISTANCE_BATCH_SIZE)
            )
            distances = np.concatenate(
                [self.gaps(points[rows[batch]], nodes[batch]) for batch in batches]
            )
            in_radius = (distances <= radii[rows]) & (distances < np.inf)
            is_leaf = self.child[nodes] == nodes
            matches.append(
                np.stack([rows[in_radius & is_leaf], nodes[in_radius & is_leaf]])
            )
            rows, nodes = (
                np.tile(rows[in_radius & ~is_leaf], 2),
                self.child[nodes[in_radius & ~is_leaf]],
            )
            nodes = np.concatenate([nodes, nodes + 1])
        rows, leaves = np.concatenate(matches, axis=1)
        order = np.argsort(rows, kind="stable")
        return rows[order], leaves[order].astype(np.int32)


def build_kd_tree(
    points: np.ndarray, leaf_size: int, cover_space: bool
) -> tuple[KDTree, dict[int, np.ndarray]]:
    """Build a k-d tree and return it with each leaf's row indices.

    Nodes are split until they hold at most `leaf_size` points or only identical points.

    With `cover_space` the boxes cover the entire space, which is required when `points` is only a sample.
    Otherwise each node uses the tight bounding box of its points.
    """
    tree, rows, leaf_spans = build_kd_tree_in_place(
        points.T.copy(), leaf_size, cover_space
    )
    return tree, {leaf: rows[span] for leaf, span in leaf_spans.items()}


def build_kd_tree_in_place(
    coords: np.ndarray, leaf_size: int, cover_space: bool
) -> tuple[KDTree, np.ndarray, dict[int, slice]]:
    """Like `build_kd_tree`, but reorder `coords` (one row per axis) in place so each leaf's points are contiguous.

    Returns the tree, the original row index of each reordered point, and each leaf's slice of the reordered points.
    """
    unbounded = np.full(len(coords), np.inf)
    original_rows = np.arange(coords.shape[1])
    queue = deque([(slice(0, len(original_rows)), -unbounded, unbounded)])
    nodes, leaf_spans = [], {}
    while queue:
        span, low, high = queue.popleft()
        rows = original_rows[span]
        node_coords = coords[:, span]
        if not cover_space:
            low = node_coords.min(axis=1).astype(float)
            high = node_coords.max(axis=1).astype(float)
        split = _find_median_split(node_coords) if len(rows) > leaf_size else None
        if split is None:
            leaf_spans[len(nodes)] = span
            nodes.append((0, np.inf, len(nodes), low, high))
            continue
        axis, cut = split
        nodes.append((axis, cut, len(nodes) + len(queue) + 1, low, high))
        is_right = node_coords[axis] >= cut
        axis_mask = np.arange(len(low)) == axis
        order = np.argsort(is_right, kind="stable")
        mid = np.count_nonzero(~is_right)
        for values in (rows, *node_coords):
            values[:] = values[order]
        queue.append(
            (
                slice(span.start, span.start + mid),
                low,
                np.where(axis_mask, np.nextafter(cut, -np.inf), high),
            )
        )
        queue.append(
            (slice(span.start + mid, span.stop), np.where(axis_mask, cut, low), high)
        )
    return KDTree(*map(np.array, zip(*nodes, strict=True))), original_rows, leaf_spans


def _find_median_split(coords: np.ndarray) -> tuple[int, float] | None:
    """Return the split axis and threshold, or None if all points are identical.

    Splits on scope first, then on the axis with the widest range between the 10th and 90th percentiles.
    """
    ranges = coords.max(axis=1).astype(float) - coords.min(axis=1)
    if not ranges.any():
        return None
    sample = np.sort(
        coords[:, :: coords.shape[1] // _SPLIT_SAMPLE_SIZE + 1], axis=1
    ).astype(float)
    trimmed_ranges = (
        sample[:, -1 - sample.shape[1] // 10] - sample[:, sample.shape[1] // 10]
    )
    axis = (
        0
        if ranges[0]
        else int(np.argmax(trimmed_ranges if trimmed_ranges.any() else ranges))
    )
    sorted_values = np.sort(coords[axis])
    boundaries = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return axis, float(
        sorted_values[
            boundaries[np.argmin(np.abs(boundaries - len(sorted_values) / 2))]
        ]
    )
