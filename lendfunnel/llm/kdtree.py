"""A k-d tree for batched range searches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdTree:
    """Splits points at the median of the highest-variance axis until leaves fit ``leaf_size``.

    Node 1 is the root, and node n has children 2n and 2n + 1. The leaves partition the entire
    space, so a tree built from a sample can also assign unseen points to leaves.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.splits: dict[int, tuple[int, float]] = {}
        self.leaves: dict[int, np.ndarray] = {}
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) <= leaf_size:
                self.leaves[node] = indices
                continue
            axis = int(points[indices].var(axis=0).argmax())
            lower, upper = np.array_split(indices[np.argsort(points[indices, axis])], 2)
            self.splits[node] = (
                axis,
                (points[lower[-1], axis] + points[upper[0], axis]) / 2,
            )
            stack += [(2 * node, lower), (2 * node + 1, upper)]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf containing each point. Boundary points are assigned deterministically."""
        leaves = np.zeros(len(points), np.int64)
        for leaf, indices in self.leaves_within(points, np.zeros(len(points))):
            leaves[indices] = leaf
        return leaves

    def squared_distances(self, leaf: int, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the leaf's bounding box."""
        axis_dists, node = np.zeros_like(points), leaf
        while node > 1:
            node, is_upper = divmod(node, 2)
            axis, split_value = self.splits[node]
            plane_dist = (
                split_value - points[:, axis]
                if is_upper
                else points[:, axis] - split_value
            )
            axis_dists[:, axis] = np.maximum(axis_dists[:, axis], plane_dist)
        return np.einsum("ij,ij->i", axis_dists, axis_dists)

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf within any point's search radius, with the indices of those points."""
        stack = [(1, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, axis_dists = stack.pop()
            if node not in self.splits:
                yield node, indices
                continue
            axis, split_value = self.splits[node]
            signed_dist = points[indices, axis] - split_value
            for child, plane_dist in (2 * node, signed_dist), (
                2 * node + 1,
                -signed_dist,
            ):
                child_dists = axis_dists.copy()
                child_dists[:, axis] = np.maximum(axis_dists[:, axis], plane_dist)
                in_range = (
                    np.einsum("ij,ij->i", child_dists, child_dists)
                    <= squared_radii[indices]
                )
                if in_range.any():
                    stack.append((child, indices[in_range], child_dists[in_range]))
