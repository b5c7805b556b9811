"""Word and n-gram hashing, with a bitmap filter that prunes most non-matches before a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendfunnel.llm.tasks import get_bytes_and_offsets, concat_ranges
from lendfunnel.llm.words import TokenizedTexts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIEVE_SPARE_BITS, _MOST_SIEVE_BITS = 10, 27


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Hash each word. Hashes only generate candidates; alignment compares the actual strings."""
    if not len(words.texts):
        return np.zeros(0, np.uint64)
    data, offsets = get_bytes_and_offsets(words.spellings)
    lengths = words.ends - words.starts
    weights = np.full(lengths.max(), _HASH_MULTIPLIER).cumprod()
    terms = weights[concat_ranges(np.zeros_like(lengths), lengths)] * data.view("<u4")
    hashes = np.add.reduceat(terms, offsets[:-1] // 4)
    return (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return (ngram_hashes + word_hashes) * _HASH_MULTIPLIER


def iter_ngram_hashes(
    word_hashes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, hashes)`` for n from 1 to ``max_n``, with one hash per n-gram start position."""
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for n in range(1, max_n + 1):
        hashes = extend_ngram_hashes(hashes[:-1], word_hashes[n - 1 :])
        yield n, hashes


class BitmapFilter:
    """Size-capped bitmap over a ``hash`` column, with no false negatives and few false positives."""

    def __init__(self, df: DataFrame, rows: int) -> None:
        bits = min(rows.bit_length() + _SIEVE_SPARE_BITS, _MOST_SIEVE_BITS)
        self._shift = 64 - bits
        cell_masks = (
            df.selectExpr(f"shiftrightunsigned(hash, {self._shift}) AS slot")
            .groupBy(expr("slot DIV 64 AS cell"))
            .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS mask"))
            .toArrow()
        )
        self._masks = np.zeros(1 << (bits - 6), np.int64)
        self._masks[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be present in the source DataFrame."""
        slots = (hashes >> self._shift).view(np.int64)
        return np.flatnonzero((self._masks[slots >> 6] >> (slots & 63)) & 1 != 0)
