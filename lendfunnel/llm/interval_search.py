"""Branch-and-bound top-k search within a shard, using range maximum queries on posting lists.

The sum of each query term's maximum weighted impact in an interval of documents is an upper bound
on any score in that interval. The interval with the highest bound is split at its pivot, the
document with the largest of those impacts. The pivot is scored and new bounds are computed for both
subintervals. The search stops when no bound can beat the k-th best score, so the result is exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendfunnel.llm.tasks import lengths_to_offsets

# Split the top intervals in batches to benefit from NumPy vectorization. Batches start small so
# that a good k-th score is available for pruning before many intervals are evaluated.
_FIRST_WAVE, _WAVE_GROWTH = 8, 2
_MAX_CELLS_PER_BATCH = 1 << 17


class RangeMaxima:
    """Sparse tables for range maximum queries on concatenated lists, which must be longest first.

    Level n stores the argmax of the 2**n values starting at each position. It covers only the
    lists that are long enough, so a list of m values needs about m log m entries.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self._values = values
        levels = range(int(lengths.max(initial=1)).bit_length())
        self._starts = lengths_to_offsets(
            [lengths[lengths >= 1 << n].sum() - (1 << n) + 1 for n in levels]
        )
        self._table = np.arange(self._starts[-1], dtype=np.int32)
        for n in levels[1:]:
            prev_level = self._table[self._starts[n - 1] :]
            level = self._level(n)
            level[:] = self._greater(
                prev_level[: len(level)], prev_level[1 << n - 1 :][: len(level)]
            )

    def argmax(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the index of the first maximum in each non-empty range within a single list."""
        levels = np.frexp(ends - starts)[1] - 1
        level_offsets = self._starts.take(levels)
        left = level_offsets + starts
        right = level_offsets + ends - (1 << levels)
        return self._greater(self._table.take(left), self._table.take(right))

    def _level(self, n: int) -> np.ndarray:
        return self._table[self._starts[n] : self._starts[n + 1]]

    def _greater(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(self._values.take(right) > self._values.take(left), right, left)


class TopKRanking:
    """Tracks the k highest positive scores, breaking ties by the smaller document ID."""

    def __init__(self, k: int) -> None:
        self._k = k
        self.doc_ids = self.scores = np.empty(0, np.int64)

    def admits(self, scores: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the documents that qualify for the current top k."""
        if len(self.scores) < self._k:
            return scores > 0
        return scores + (doc_ids < self.doc_ids[-1]) > self.scores[-1]

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge scored documents into the ranking, keeping only the top k."""
        if (qualifies := self.admits(scores, doc_ids)).any():
            scores = np.append(self.scores, scores[qualifies])
            doc_ids = np.append(self.doc_ids, doc_ids[qualifies])
            top_k = np.lexsort((doc_ids, -scores))[: self._k]
            self.scores, self.doc_ids = scores[top_k], doc_ids[top_k]


class _Intervals(NamedTuple):
    """A batch of document intervals, one per row. The 2-D arrays have one column per query term."""

    starts: np.ndarray  # First document in the interval
    firsts: np.ndarray  # Start of each term's postings in the interval
    ends: np.ndarray  # End of each term's postings (exclusive)
    bounds: np.ndarray
    pivots: np.ndarray  # Document with the highest weighted impact

    def take(self, rows: np.ndarray) -> _Intervals:
        return _Intervals(*(column.take(rows, axis=0) for column in self))

    def plus(self, other: _Intervals) -> _Intervals:
        return (
            _Intervals(*map(np.concatenate, zip(self, other)))
            if len(self.starts)
            else other
        )


class Shard:
    """An index shard with posting lists sorted longest first and documents numbered in ID order."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._doc_ids = doc_ids
        self._documents = documents
        self._impacts = impacts
        self._offsets = lengths_to_offsets(lengths).astype(np.int32)
        self._maxima = RangeMaxima(impacts, lengths)
        self.scored = 0

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, ranking: TopKRanking
    ) -> None:
        """Add the top documents to ``ranking``, scored as the sum of weight * impact over lists."""
        posting_starts = self._offsets[None, list_ids]
        posting_ends = self._offsets[None, list_ids + 1]
        pending = self._bounded(
            np.zeros(1, np.int32), posting_starts, posting_ends, weights
        )
        batch_size = _FIRST_WAVE
        max_batch_size = 1 + _MAX_CELLS_PER_BATCH // len(list_ids)
        while True:
            min_doc_ids = self._doc_ids.take(pending.starts, mode="clip")
            candidates = np.flatnonzero(ranking.admits(pending.bounds, min_doc_ids))
            if not len(candidates):
                return
            if len(candidates) > batch_size:
                candidates = candidates[
                    np.argpartition(-pending.bounds[candidates], batch_size)
                ]
            subintervals = self._split(
                pending.take(candidates[:batch_size]), weights, ranking
            )
            pending = pending.take(candidates[batch_size:]).plus(subintervals)
            batch_size = min(batch_size * _WAVE_GROWTH, max_batch_size)

    def _split(
        self, intervals: _Intervals, weights: np.ndarray, ranking: TopKRanking
    ) -> _Intervals:
        """Score each interval's pivot and return the subintervals before and after it."""
        doc_starts, posting_starts, posting_ends, _, pivots = intervals
        splits = self._seek(posting_starts, posting_ends, pivots[:, None])
        has_term = (splits < posting_ends) & (
            self._documents.take(splits, mode="clip") == pivots[:, None]
        )
        scores = (self._impacts.take(splits, mode="clip") * has_term) @ weights
        ranking.add(scores, self._doc_ids[pivots])
        self.scored += len(pivots)
        return self._bounded(
            np.concatenate([doc_starts, pivots + 1]),
            np.concatenate([posting_starts, splits + has_term]),
            np.concatenate([splits, posting_ends]),
            weights,
        )

    def _seek(
        self, starts: np.ndarray, ends: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first posting at or after the given document."""
        positions = starts.copy()
        for level in reversed(range(int((ends - starts).max()).bit_length())):
            probes = np.minimum(positions + (1 << level), ends)
            positions = np.where(
                self._documents.take(probes - 1) < documents, probes, positions
            )
        return positions

    def _bounded(
        self,
        doc_starts: np.ndarray,
        posting_starts: np.ndarray,
        posting_ends: np.ndarray,
        weights: np.ndarray,
    ) -> _Intervals:
        nonempty = np.flatnonzero(posting_starts < posting_ends)
        max_positions = np.zeros(posting_starts.shape, np.int32)
        max_scores = np.zeros(posting_starts.shape, np.int64)
        max_positions.ravel()[nonempty] = positions = self._maxima.argmax(
            posting_starts.take(nonempty), posting_ends.take(nonempty)
        )
        max_scores.ravel()[nonempty] = self._impacts.take(positions)
        max_scores *= weights
        pivots = self._documents.take(
            max_positions[np.arange(len(max_positions)), max_scores.argmax(axis=1)]
        )
        return _Intervals(
            doc_starts, posting_starts, posting_ends, max_scores.sum(axis=1), pivots
        )
