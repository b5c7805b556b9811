"""Memoization of vectorized functions, to avoid recomputing results for repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendfunnel.llm.tasks import get_bytes_and_offsets, concat_ranges

_SLOT_BITS = 22
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=256, dtype=np.uint64
)


class MemoCache:
    """Memoizes a vectorized function of distinct binary values, calling it only on cache misses.

    Values are cached in arrival order up to ``size`` bytes, which tends to capture the frequent
    ones. Each value can occupy one of two hash slots and is compared in full on lookup, so hash
    collisions affect only performance.
    """

    def __init__(
        self,
        function: Callable[[pa.Array], pa.Array],
        result_type: pa.DataType,
        size: int,
    ) -> None:
        self._function, self._size = function, size
        # Empty slots point to row 0, a null sentinel that never matches.
        self._rows = np.zeros(1 << _SLOT_BITS, np.int32)
        self._values = pa.array([None], pa.large_binary())
        self._results = pa.array([None], result_type)

    def __call__(self, values: pa.Array) -> pa.Array:
        """Return the result for each value, computing any that are not cached."""
        encoded = values.dictionary_encode()
        slots = _compute_cache_slots(encoded.dictionary)
        misses = np.arange(len(encoded.dictionary))
        hits, results = [], []
        for probe_slots in slots:
            rows = self._rows[probe_slots[misses]]
            is_equal = pc.equal(
                self._values.take(rows), encoded.dictionary.take(misses)
            )
            is_hit = is_equal.fill_null(False).to_numpy(zero_copy_only=False)
            hits.append(misses[is_hit])
            results.append(self._results.take(rows[is_hit]))
            misses = misses[~is_hit]
        if len(misses):
            results.append(
                self._learn(encoded.dictionary.take(misses), slots[:, misses])
            )
        result_indices = np.empty(len(encoded.dictionary), np.int32)
        result_indices[np.concatenate([*hits, misses])] = np.arange(len(result_indices))
        return pa.concat_arrays(results).take(
            result_indices.take(encoded.indices.to_numpy())
        )

    def _learn(self, values: pa.Array, slots: np.ndarray) -> pa.Array:
        results = self._function(values)
        if self._values.nbytes + self._results.nbytes < self._size:
            rows = len(self._values) + np.arange(len(values))
            needs_slot = np.ones(len(values), bool)
            for probe_slots in slots:
                can_insert = needs_slot & (self._rows[probe_slots] == 0)
                self._rows[probe_slots[can_insert]] = rows[can_insert]
                needs_slot &= self._rows[probe_slots] != rows
            self._values = pa.concat_arrays([self._values, values])
            self._results = pa.concat_arrays([self._results, results])
        return results


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each value as the sum of its bytes, each weighted by a random per-position multiplier."""
    data, offsets = get_bytes_and_offsets(values)
    positions = concat_ranges(np.zeros(len(values), np.int64), np.diff(offsets))
    positions &= len(_HASH_MULTIPLIERS) - 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_HASH_MULTIPLIERS.take(positions), data, out=sums[1:])
    return np.diff(np.cumsum(sums, out=sums)[offsets]).view(np.int64)


def _compute_cache_slots(values: pa.Array) -> np.ndarray:
    """Return the two candidate hash slots for each value, with shape ``(2, len(values))``."""
    hashes = hash_values(values)
    return (
        np.stack([hashes >> 64 - n * _SLOT_BITS for n in (1, 2)])
        & (1 << _SLOT_BITS) - 1
    )
