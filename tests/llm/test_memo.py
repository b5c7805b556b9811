"""Tests that the memoization cache matches the wrapped function, even with hash slot collisions."""

import pyarrow as pa
import pytest

from lendfunnel.llm import memo
from tests.llm.corpus import prose


def words(seed):
    return pa.array(
        [*prose(seed, 500).split(), "", "\0", "x" * 1000], pa.large_binary()
    )


@pytest.mark.parametrize(
    "slot_bits, size", [(1, 10**6), (8, 10**6), (22, 0), (22, 10**6)]
)
def test_results_are_exact(monkeypatch, slot_bits, size):
    monkeypatch.setattr(memo, "_SLOT_BITS", slot_bits)
    cache = memo.MemoCache(lambda values: values, pa.large_binary(), size)
    for batch in words(1), words(2), words(1)[:0], words(1)[7:]:
        assert cache(batch) == batch


def test_cached_words_are_not_recomputed():
    calls = []
    cache = memo.MemoCache(
        lambda values: calls.append(values) or values, pa.large_binary(), 10**6
    )
    cache(words(1)[:500])
    cache(words(1)[100:400])
    assert len(calls) == 1
