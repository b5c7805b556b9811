"""Tokenization of Arrow text arrays into lower-case words with their offsets."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendfunnel.llm.tasks import to_binary_array, lengths_to_offsets

WORD_ENCODING = "utf-32-le"


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens (runs of letters and digits) of a batch of texts, flattened in text order."""

    spellings: pa.Array  # lower-cased tokens, as bytes in WORD_ENCODING
    texts: np.ndarray  # index of the text containing each token
    starts: np.ndarray  # offset within that text, in code points
    ends: np.ndarray
    bounds: (
        np.ndarray
    )  # index of each text's first token, followed by the total token count

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize an array of texts, which must not contain nulls."""
        strings = texts.to_pylist()
        text_offsets = lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
        code_points = np.frombuffer(" ".join(strings).encode(WORD_ENCODING), "<u4")
        case_folded = _build_case_fold_table().take(code_points)
        in_token = case_folded != 0
        edges = np.flatnonzero(np.diff(in_token, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        bounds = np.searchsorted(starts, text_offsets)
        text_indices = np.repeat(np.arange(len(strings)), np.diff(bounds))
        tokens = to_binary_array(
            case_folded[in_token], lengths_to_offsets(ends - starts)
        )
        return cls(
            tokens,
            text_indices,
            starts - text_offsets[text_indices],
            ends - text_offsets[text_indices],
            bounds,
        )

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each token's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lower case and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else 0 for c in characters), "<u4"
    )
