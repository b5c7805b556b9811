"""Build an inverted index of documents without a shuffle.

Each task splits its documents into segments of a few megabytes and emits one posting list per term
and segment. Frequent terms are therefore spread over many short lists, which avoids hot keys.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import literal
from lendfunnel.llm.tables import select_texts
from lendfunnel.llm.tasks import (
    Batches,
    Columns,
    to_binary_array,
    split_batches,
    get_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
)

SEGMENT_BYTES = 4 << 20
# Tokenizes ``text`` into terms: runs of ASCII alphanumerics and non-ASCII characters. Only A-Z are
# lowercased.
TERMS_SQL = "regexp_extract_all(translate(text, '{}', '{}'), {}, 0)".format(
    string.ascii_uppercase,
    string.ascii_lowercase,
    literal(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"),
)
# Sentinel term whose row lists every document in a segment along with its length in terms.
ALL_DOCUMENTS_TERM = ""
# Element dtypes of the binary ``places`` and ``counts`` columns.
PLACE, COUNT = np.dtype("<u2"), np.dtype("<i4")

_POSTINGS_SCHEMA = (
    "segment long, term string, documents int, occurrences long,"
    " places binary, counts binary, doc_ids array<long>"
)
_MAX_SEGMENT_DOCUMENTS = np.iinfo(PLACE).max
# Maps each UTF-8 byte to its normalized value, or to 0 if it is a term delimiter.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)


def build_posting_lists(
    documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return one row per ``segment`` and ``term``, with ``documents`` and ``occurrences`` counts.

    ``places`` holds the segment-local indices of the documents containing the term, and ``counts``
    the term frequency in each. The ``ALL_DOCUMENTS_TERM`` row also holds the ``doc_ids``. The
    result can be persisted and queried later. Rows with a null id or no terms are dropped, and
    duplicate rows are indexed separately.
    """
    texts = select_texts(documents).filter("doc_id IS NOT NULL")
    return map_batches(texts, partial(_index_segments, segment_bytes), _POSTINGS_SCHEMA)


def _index_segments(segment_bytes: int, batches: Batches) -> Iterator[Columns]:
    segments = (
        batch[start : start + _MAX_SEGMENT_DOCUMENTS]
        for batch in split_batches(batches, size=segment_bytes)
        for start in range(0, len(batch), _MAX_SEGMENT_DOCUMENTS)
    )
    for segment_id, segment in enumerate(
        segments, start=TaskContext.get().partitionId() << 32
    ):
        terms, doc_lengths = _tokenize_texts(segment["text"])
        if len(terms):
            doc_ids = segment["doc_id"].filter(doc_lengths > 0)
            doc_lengths = doc_lengths[doc_lengths > 0]
            for columns in _build_all_documents_posting(
                doc_ids, doc_lengths
            ), _build_inverted_index(terms, doc_lengths):
                yield columns | {"segment": np.full(len(columns["term"]), segment_id)}


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened terms of all texts and the number of terms in each text."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized = np.insert(_BYTE_NORMALIZATION_TABLE[data], offsets, 0)
    in_term = normalized != 0
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return to_binary_array(
        normalized[in_term], lengths_to_offsets(ends - starts)
    ), np.diff(bounds)


def _build_all_documents_posting(doc_ids: pa.Array, doc_lengths: np.ndarray) -> Columns:
    return {
        "term": [ALL_DOCUMENTS_TERM],
        "documents": [len(doc_lengths)],
        "occurrences": [doc_lengths.sum()],
        "places": [np.arange(len(doc_lengths), dtype=PLACE).tobytes()],
        "counts": [doc_lengths.astype(COUNT).tobytes()],
        "doc_ids": [doc_ids.to_numpy()],
    }


def _build_inverted_index(terms: pa.Array, doc_lengths: np.ndarray) -> Columns:
    encoded = terms.dictionary_encode()
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) << 16
    term_doc_keys |= np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    term_doc_keys.sort()
    posting_offsets = np.flatnonzero(np.diff(term_doc_keys, prepend=-1, append=-1))
    postings = term_doc_keys[posting_offsets[:-1]]
    term_offsets = np.flatnonzero(np.diff(postings >> 16, prepend=-1, append=-1))
    return {
        "term": encoded.dictionary.cast(pa.string()),
        "documents": np.diff(term_offsets),
        "occurrences": np.diff(posting_offsets[term_offsets]),
        "places": to_binary_array(postings.astype(PLACE), term_offsets),
        "counts": to_binary_array(np.diff(posting_offsets).astype(COUNT), term_offsets),
        "doc_ids": pa.nulls(len(encoded.dictionary), pa.list_(pa.int64())),
    }
