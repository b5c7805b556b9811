"""Tokenization with a fragment cache, to avoid re-encoding words that repeat across a corpus.

Byte-level tokenizers of the GPT-2 family never merge a non-whitespace character with the whitespace
after it, or a letter with a comma or period. Texts can therefore be split at those boundaries into
fragments, typically a space and a word, whose token IDs do not depend on context.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lendfunnel.llm.memo import MemoCache
from lendfunnel.llm.tasks import to_binary_array, get_bytes_and_offsets, to_list_array

MAX_TEXT_BYTES_PER_BATCH = 4 << 20
MAX_CACHE_BYTES = 48 << 20

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end UTF-8 text with trailing whitespace."""
    table = np.zeros((256, 256), bool)
    for *prefix, last_byte in (
        chr(code_point).encode() for code_point in _WHITESPACE_CODE_POINTS
    ):
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def is_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions at which the UTF-8 bytes can be split.

    A split point is a space or newline after a non-whitespace character, or a comma or period
    after a lowercase ASCII letter.
    """
    current, prev, prev2 = (data.take(positions - lag, mode="clip") for lag in range(3))
    after_space = _WHITESPACE_SUFFIX_TABLE.take(prev2.astype(np.uint16) << 8 | prev)
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_space = (current == 32) | (current == 10)
    is_punct = (current == ord(",")) | (current == ord("."))
    return (is_space & ~after_space) | (is_punct & after_letter)


def split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of fragments and return it with per-text offsets.

    The offsets hold the index of each text's first fragment, followed by the total fragment count.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    candidates = np.flatnonzero(data <= ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = is_split_point(data, candidates)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


class FragmentEncoder:
    """Encodes texts using a cached function that maps distinct fragments to token ID lists."""

    def __init__(self, encode_fragments: Callable[[pa.Array], pa.ListArray]) -> None:
        self._ids_of = MemoCache(
            encode_fragments, pa.list_(pa.int32()), MAX_CACHE_BYTES
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text."""
        fragments, offsets = split_into_fragments(texts)
        return concat_lists(self._ids_of(fragments), offsets)
