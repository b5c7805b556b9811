"""Task-local k-NN search using 2-stable random projections and a chi-square stopping test.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Under a Gaussian projection, the squared distance between
two points is their true squared distance times a chi-square variable. Once the projected search
radius is large relative to the k-th best true distance, a closer point is unlikely to lie beyond it.
"""

from __future__ import annotations

import math
from functools import cached_property, lru_cache

import numpy as np

from lendfunnel.llm.kdtree import KdTree

PROJECTED_DIMENSIONS = 12
LEAF_SIZE = 128

_SEED = 20_140_901
_RADIUS_GROWTH_FACTOR = 2.0
# Widens squared radii and lowers cosine thresholds so that rounding cannot drop duplicates or ties.
_TOLERANCE = 1e-9


def chi_square_quantile(probability: float) -> float:
    """Return the chi-square quantile for ``PROJECTED_DIMENSIONS`` degrees of freedom.

    ``PROJECTED_DIMENSIONS`` must be even.
    """
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        terms = (
            (middle / 2) ** n / math.factorial(n)
            for n in range(PROJECTED_DIMENSIONS // 2)
        )
        if 1 - math.exp(-middle / 2) * sum(terms) < probability:
            low = middle
        else:
            high = middle
    return high


def stopping_radius(cosines: np.ndarray, quantile: float) -> np.ndarray:
    """Return the squared projected radius at which to stop, given the current k-th best cosine."""
    return quantile * np.maximum(2 - 2 * cosines, 0) + _TOLERANCE


class ProjectedVectors:
    """Finite, non-zero vectors of equal dimension, with projections of their unit vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        # Scale by a power of two, which preserves cosines exactly and avoids overflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.ids = ids
        self.values = np.ldexp(values.astype(np.float64), -exponents)
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.values, self.values))
        self.directions = self.values / self.norms[:, None]
        self.projected = np.einsum(
            "ij,kj->ik", self.directions, _build_projection_matrix(values.shape[1])
        )

    @cached_property
    def tree(self) -> KdTree:
        """The kd-tree index over the projections."""
        return KdTree(self.projected, LEAF_SIZE)

    def take(self, indices: np.ndarray) -> ProjectedVectors:
        """Return the vectors at ``indices``."""
        return ProjectedVectors(self.ids[indices], self.values[indices])

    def without_surplus_copies(self, max_copies: int) -> ProjectedVectors:
        """Keep at most ``max_copies`` of each duplicate vector, preferring the smallest ids."""
        id_order = np.argsort(self.ids)
        as_bytes = self.values[id_order].view(f"V{self.values[0].nbytes}").ravel()
        order = np.argsort(as_bytes, kind="stable")
        keep_mask = np.ones(len(order), bool)
        keep_mask[max_copies:] = (
            as_bytes[order[max_copies:]] != as_bytes[order[:-max_copies]]
        )
        return self if keep_mask.all() else self.take(id_order[order[keep_mask]])


@lru_cache(maxsize=8)
def _build_projection_matrix(dimensions: int) -> np.ndarray:
    return np.random.default_rng(_SEED).standard_normal(
        (PROJECTED_DIMENSIONS, dimensions)
    )


class ProjectedKnnSearch:
    """Top-k search that verifies candidates in shells of increasing radius in projected space."""

    def __init__(
        self,
        points: ProjectedVectors,
        queries: ProjectedVectors,
        k: int,
        quantile: float,
    ) -> None:
        self._points = points
        self._queries = queries
        self._quantile = quantile
        self._tree = points.tree
        self.cosines = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.verified = 0

    def run(self, min_scores: np.ndarray) -> ProjectedKnnSearch:
        """Expand the search until every query passes the stopping test.

        ``min_scores`` holds each query's k-th best cosine from other searches. Points that score
        below it are discarded.
        """
        active = np.arange(len(min_scores))
        inner = np.full(len(active), -np.inf)
        outer = self._first_radii()
        while len(active):
            max_radii = stopping_radius(
                np.maximum(self.cosines[:, -1], min_scores), self._quantile
            )
            active = active[inner[active] < max_radii[active]]
            outer = np.minimum(outer, max_radii)
            seen_counts = self._verify_shell(active, inner, outer, min_scores)
            active = active[seen_counts[active] < len(self._points.ids)]
            inner = outer
            outer = np.maximum(outer * _RADIUS_GROWTH_FACTOR, 1e-3)
        return self

    def _first_radii(self) -> np.ndarray:
        """Return per-query initial radii that cover k other points in its leaf, or all if fewer."""
        radii = np.zeros(len(self.ids))
        for leaf, query_idx in self._tree.leaves_within(
            self._queries.projected, radii.copy()
        ):
            distances = np.sort(
                self._projected_distances(query_idx, self._tree.leaves[leaf])
            )
            radii[query_idx] = distances[:, : self.ids.shape[1] + 1].max(axis=1)
        return radii + _TOLERANCE

    def _verify_shell(
        self,
        active: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
        min_scores: np.ndarray,
    ) -> np.ndarray:
        """Score the points between the two radii and return per-query counts within ``outer``."""
        seen_counts = np.zeros(len(inner), np.int64)
        for leaf, nearby in self._tree.leaves_within(
            self._queries.projected[active], outer[active]
        ):
            query_idx = active[nearby]
            point_idx = self._tree.leaves[leaf]
            distances = self._projected_distances(query_idx, point_idx)
            in_radius = distances <= outer[query_idx, None]
            seen_counts[query_idx] += in_radius.sum(axis=1)
            in_shell = in_radius & (distances > inner[query_idx, None] - _TOLERANCE / 2)
            self.verified += np.count_nonzero(in_shell)
            if (has_hits := in_shell.any(axis=1)).any():
                self._score(
                    *self._contenders(
                        query_idx[has_hits], point_idx, in_shell[has_hits], min_scores
                    )
                )
        return seen_counts

    def _contenders(
        self,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        in_shell: np.ndarray,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return in-shell pairs that match or beat the k-th best score, using one matrix product."""
        cosines = (
            self._queries.directions[query_idx] @ self._points.directions[point_idx].T
        )
        thresholds = (
            np.maximum(self.cosines[query_idx, -1], min_scores[query_idx]) - _TOLERANCE
        )
        rows, columns = np.nonzero(in_shell & (cosines >= thresholds[:, None]))
        return query_idx[rows], point_idx[columns]

    def _projected_distances(
        self, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        queries = self._queries.projected[query_idx]
        points = self._points.projected[point_idx]
        return (
            (queries**2).sum(axis=1)[:, None]
            + (points**2).sum(axis=1)
            - 2 * queries @ points.T
        )

    def _score(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        """Score candidate pairs and update each query's top k.

        Pairs are scored individually so that duplicate vectors tie exactly.
        """
        queries, points = self._queries, self._points
        cosines = np.empty(len(query_idx))
        chunk_size = 1 + (1 << 16) // points.values.shape[1]
        for start in range(0, len(query_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            query_vecs = queries.values[query_idx[chunk]]
            point_vecs = points.values[point_idx[chunk]]
            cosines[chunk] = np.einsum("ij,ij->i", query_vecs, point_vecs)
        cosines /= queries.norms[query_idx] * points.norms[point_idx]
        eligible = (cosines >= self.cosines[query_idx, -1]) & (
            points.ids[point_idx] != queries.ids[query_idx]
        )
        if eligible.any():
            self._keep_best(
                query_idx[eligible], points.ids[point_idx[eligible]], cosines[eligible]
            )

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, cosines: np.ndarray
    ) -> None:
        k = self.ids.shape[1]
        is_new = (
            (self.ids[query_idx] != ids[:, None]) | np.isinf(self.cosines[query_idx])
        ).all(axis=1)
        updated_idx = np.unique(query_idx)
        query_idx = np.append(query_idx[is_new], np.repeat(updated_idx, k))
        ids = np.append(ids[is_new], self.ids[updated_idx])
        cosines = np.append(cosines[is_new], self.cosines[updated_idx])
        order = np.lexsort((ids, -cosines, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.ids[updated_idx], self.cosines[updated_idx] = ids[top_k], cosines[top_k]
