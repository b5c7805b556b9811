"""Sliding text windows and their encoding for zstandard dictionary compression.

On plain text, zstandard saves almost nothing by matching a short word, and saves nearly as much on
harmless substrings of an insult as on the whole insult. Windows and dictionaries are therefore both
encoded as shingles: each position becomes an eight-byte hash of the 6 bytes starting there, and
another of the 12 bytes. A match then requires a whole shingle and saves more bytes than it costs.
No word tokenization is involved.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from lendfunnel.llm.tasks import get_bytes_and_offsets, concat_ranges

SHORT_SHINGLE_BYTES = 6
SHINGLE_BYTES = (SHORT_SHINGLE_BYTES, 2 * SHORT_SHINGLE_BYTES)
# Windows overlap by one long shingle, so every shingle is fully contained in some window.
WINDOW_BYTES, STRIDE = 48, 36
CODE_BYTES = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Zstandard stores a block raw unless compression saves several bytes. These zeros ensure it does.
LEADING_ZEROS = 4

_SPACE_BYTE = ord(" ")
_PUNCTUATION_TO_SPACE = np.array(
    [n if n > 127 or chr(n).isalnum() else _SPACE_BYTE for n in range(256)], np.uint8
)
_WINDOW_BATCH_SIZE = 1024


class NormalizedTexts(NamedTuple):
    """Lower-cased texts in a single UTF-8 buffer, with ASCII punctuation replaced by spaces."""

    data: (
        np.ndarray
    )  # padded with one window of spaces before, between and after the texts
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedTexts:
        """Normalize an array of texts, which must not contain nulls."""
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        padded = np.insert(
            _PUNCTUATION_TO_SPACE[data], np.repeat(offsets, WINDOW_BYTES), _SPACE_BYTE
        )
        starts = offsets[:-1] + WINDOW_BYTES * np.arange(1, len(offsets))
        return cls(padded, starts, np.diff(offsets))

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of non-blank windows as (text indices, one row of bytes per window).

        A text's windows cover the whole text plus a space on either side.
        """
        window_counts = (
            np.maximum(-((WINDOW_BYTES - 2 - self.lengths) // STRIDE), 0) + 1
        )
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = (
            self.starts[text_indices]
            - 1
            + STRIDE * concat_ranges(np.zeros_like(window_counts), window_counts)
        )
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            rows = sliding_window_view(self.data, WINDOW_BYTES)[starts[batch_slice]]
            non_blank = (rows != _SPACE_BYTE).any(axis=1)
            yield text_indices[batch_slice][non_blank], rows[non_blank]


def shingle_codes(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles along the last axis, for each size in ``SHINGLE_BYTES``."""
    pad_bytes = CODE_BYTES - SHORT_SHINGLE_BYTES
    padded = np.concatenate([data, data[..., :pad_bytes]], axis=-1)
    packed = sliding_window_view(padded, CODE_BYTES, axis=-1).view("<u8")[..., 0]
    short_codes = _mix_hashes(packed & np.uint64((1 << 8 * SHORT_SHINGLE_BYTES) - 1))
    yield short_codes
    yield _mix_hashes(
        short_codes[..., :-SHORT_SHINGLE_BYTES] * HASH_MULTIPLIER
        + short_codes[..., SHORT_SHINGLE_BYTES:]
    )


def windows_to_bytes(windows: np.ndarray) -> list[bytes]:
    """Encode each window as compressor input: leading zeros followed by its shingle hashes."""
    zeros = np.zeros((len(windows), LEADING_ZEROS), np.uint64)
    codes = np.hstack([zeros, *shingle_codes(windows)])
    return codes.view(f"V{CODE_BYTES * codes.shape[1]}").ravel().tolist()


def create_compressors(
    dictionaries: Sequence[bytes],
) -> Iterator[zstandard.ZstdCompressor]:
    """Yield one compressor per dictionary, all with the same parameters.

    They only perform match finding. Entropy coding the literals would add noise to the lengths.
    """
    size_log = max(max(map(len, dictionaries)).bit_length(), 15)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        window_log=size_log + 1,
        hash_log=size_log + 2,
        min_match=4,
        target_length=2,
    )
    for dictionary in dictionaries:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=parameters)
        yield zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=parameters
        )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values *= HASH_MULTIPLIER
    values ^= values >> 32
    return values
