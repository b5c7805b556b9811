"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendfunnel.llm.tasks import iter_weighted_slices

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs the score in its high bits and the alignment's start column in its low 32 bits,
# so a single maximum tracks both.
_SCORE_UNIT = 1 << 32
_MAX_CELLS_PER_BATCH = 1 << 17


class Spans(NamedTuple):
    """Variable-length sequences stored as slices of a flat array of word ids."""

    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def padded(self, indices: np.ndarray, pad_value: int) -> np.ndarray:
        """Return the selected sequences as the rows of a right-padded matrix."""
        columns = np.arange(self.lengths[indices].max())
        rows = self.ids.take(self.starts[indices, None] + columns, mode="clip")
        return np.where(columns < self.lengths[indices, None], rows, pad_value)


def align(items: Spans, passages: Spans) -> np.ndarray:
    """Align each item with its passage and return a (3, n) array of best score, start and end.

    Start and end are offsets into the passage. Item word ids are non-negative; passages may also
    contain -1, which never matches.
    """
    results = np.zeros((3, len(items.starts)), np.int64)
    length_buckets = np.ceil(np.log2(passages.lengths + 1))
    for bucket in np.unique(length_buckets):
        pair_indices = np.flatnonzero(length_buckets == bucket)
        for batch_slice in iter_weighted_slices(
            passages.lengths[pair_indices], _MAX_CELLS_PER_BATCH
        ):
            indices = pair_indices[batch_slice]
            results[:, indices] = _align_rows(
                items.padded(indices, -2), passages.padded(indices, -1)
            )
    return results


def _align_rows(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the score matrices for all pairs at once, one row (item word) at a time."""
    zero_score_row = np.arange(passages.shape[1] + 1)
    gap_penalties = zero_score_row * GAP * _SCORE_UNIT
    row = np.tile(zero_score_row, (len(passages), 1))
    best_cells = row.copy()
    for word_ids in items.T:
        substitution_scores = np.where(
            passages == word_ids[:, None], MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row[:, 1:] = np.maximum(
            row[:, :-1] + substitution_scores, row[:, 1:] + GAP * _SCORE_UNIT
        )
        # The gap penalty is linear, so one cumulative maximum handles all horizontal gaps.
        row = (
            np.maximum.accumulate(
                np.maximum(row, zero_score_row) - gap_penalties, axis=1
            )
            + gap_penalties
        )
        np.maximum(best_cells, row, out=best_cells)
    end_offsets = (best_cells // _SCORE_UNIT).argmax(axis=1)
    return (
        *np.divmod(best_cells[np.arange(len(best_cells)), end_offsets], _SCORE_UNIT),
        end_offsets,
    )
