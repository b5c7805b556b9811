"""Exact BM25 top-k search (k1 = 1.2, b = 0.25), using integers so sums are order-independent.

For N documents with L terms in total, a term with document frequency df has the weight
``floor(1000 * ln((2N + 2) / (2df + 1)))``. Its impact in a document of length n with term frequency
tf is ``10**9 * tf // (1000 * tf + 12 * m)``, where ``m = 75 + 25 * n * N // L``. A document's
score is the sum of weight times impact over the query terms, including repeated terms.

The index scan is filtered to the posting lists of the query terms. These are grouped into shards of
a few segments, and queries run against each shard in blocks. See ``interval_search`` for the
per-shard algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import literal
from lendfunnel.llm.blocks import BLOCK_BYTES, search_in_blocks
from lendfunnel.llm.interval_search import TopKRanking, Shard
from lendfunnel.llm.postings import (
    ALL_DOCUMENTS_TERM,
    COUNT,
    PLACE,
    TERMS_SQL,
    build_posting_lists,
)
from lendfunnel.llm.tables import apply_join_hint
from lendfunnel.llm.tasks import (
    Batches,
    Columns,
    get_bytes_and_offsets,
    lengths_to_offsets,
    iter_key_groups,
)
from lendfunnel.operators.grouping import summarize
from lendfunnel.runtime import checkpointed

SEGMENTS_PER_SHARD = 8
MAX_BROADCAST_BYTES = 32 << 20

_IS_DIRECTORY = f"term = {literal(ALL_DOCUMENTS_TERM)}"
_RESULT_SCHEMA = "query_id long, doc_id long, score long"
_ROW_BYTES = 64


class _CorpusStats(NamedTuple):
    documents: int
    terms: int

    def impacts(
        self, term_freqs: np.ndarray, doc_lengths: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Compute each posting's BM25 impact. ``doc_indices`` indexes into ``doc_lengths``."""
        # Use Python integers because the product can overflow int64 with billions of documents.
        norms = (
            75 + 25 * doc_lengths.astype(object) * self.documents // self.terms
        ).astype(np.int64)
        term_freqs = term_freqs.astype(np.int64)
        return (
            10**9 * term_freqs // (1000 * term_freqs + 12 * norms[doc_indices])
        ).astype(np.int32)


def search_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Return each item's top k documents: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Only positive scores are returned, and ties are broken by the smaller ID. Documents with no ID
    or no terms (including null texts) are excluded from both results and corpus statistics.
    Duplicate documents are counted and ranked separately.

    Items with no terms produce no rows. Items are deduplicated, a null ``item_id`` is kept, and an
    ID with several texts gets a ranking for each. The result is empty if either input is empty.
    Only the ID and ``text`` columns are read.
    """
    return search_index(build_posting_lists(documents), items, k)


def search_index(
    index: DataFrame,
    items: DataFrame,
    k: int = 20,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``search_documents``, but on a new or persisted index from ``build_posting_lists``.

    The query vocabulary is broadcast if it fits in ``max_broadcast_bytes``; otherwise a shuffle
    join is used. Queries run against the shards in blocks of ``block_bytes``. Neither setting
    affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct_items = items.select("item_id", "text").distinct()
    items_with_ids = distinct_items.selectExpr(
        "*", "monotonically_increasing_id() AS query_id"
    )
    queries = checkpointed(
        items_with_ids.selectExpr("item_id", "query_id", f"{TERMS_SQL} AS terms")
    )
    postings = _select_posting_lists(index, queries, max_broadcast_bytes)
    totals = postings.filter(_IS_DIRECTORY).selectExpr(
        "sum(documents)", "sum(occurrences)"
    )
    hits = search_in_blocks(
        postings.drop("occurrences"),
        _weight_query_terms(queries, postings),
        partial(_search_shards, _CorpusStats(*totals.first()), k),
        _RESULT_SCHEMA,
        f"aggregate(terms, {16 * k}L, (sum, t) -> sum + octet_length(t.term) + {_ROW_BYTES})",
        block_bytes,
    )
    rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)"
    return (
        hits.selectExpr("*", f"{rank_sql} AS rank")
        .filter(f"rank <= {k}")
        .join(queries, "query_id")
        .select("item_id", "rank", "doc_id", "score")
    )


def _select_posting_lists(
    index: DataFrame, queries: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Filter the index to the query terms and ``ALL_DOCUMENTS_TERM``, partitioned by ``shard``."""
    term_sql = f"explode(array_append(terms, {literal(ALL_DOCUMENTS_TERM)})) AS term"
    vocabulary = queries.selectExpr(term_sql).distinct()
    (size_bytes,) = vocabulary.selectExpr(
        f"coalesce(sum(octet_length(term) + {_ROW_BYTES}), 0)"
    ).first()
    # Also checkpoint before the shuffle, since a retried task may produce different segments.
    postings = checkpointed(
        index.join(
            apply_join_hint(vocabulary, size_bytes, max_broadcast_bytes),
            "term",
            "left_semi",
        )
    )
    return checkpointed(
        postings.selectExpr("*", f"segment DIV {SEGMENTS_PER_SHARD} AS shard")
        .repartition("shard")
        .sortWithinPartitions("shard", "segment")
    )


def _weight_query_terms(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each query's ``terms`` found in the corpus, with ``weight`` = IDF * count in query."""
    doc_freqs = checkpointed(summarize(postings, ["term"], df="sum(documents)"))
    (num_docs,) = doc_freqs.selectExpr("coalesce(max(df), 0)").first()
    idf_sql = f"floor(1000 * ln({2 * num_docs + 2}D / (2 * df + 1)))"
    query_terms = queries.selectExpr("query_id", "explode(terms) AS term")
    return summarize(
        summarize(query_terms, ["query_id", "term"], repeats="count(*)").join(
            doc_freqs, "term"
        ),
        ["query_id"],
        terms=f"collect_list(struct(term, repeats * {idf_sql} AS weight))",
    )


def _search_shards(
    corpus: _CorpusStats, k: int, queries: pa.Table, batches: Batches
) -> Iterator[Columns]:
    """Yield each query's top k across a task's shards, reusing its ranking from shard to shard."""
    query_terms = queries["terms"].combine_chunks()
    terms, weights = query_terms.flatten().flatten()
    terms = terms.dictionary_encode()
    weights = weights.to_numpy()
    offsets = lengths_to_offsets(query_terms.value_lengths().to_numpy())
    rankings = [TopKRanking(k) for _ in range(len(queries))]
    for rows in iter_key_groups(batches, "shard"):
        shard, term_to_list_id = _open_shard(corpus, rows, terms.dictionary)
        list_ids = term_to_list_id[terms.indices.to_numpy()]
        for ranking, start, end in zip(rankings, offsets, offsets[1:]):
            if len(matched := start + np.flatnonzero(list_ids[start:end] >= 0)):
                shard.search(list_ids[matched], weights[matched], ranking)
    yield {
        "query_id": np.repeat(
            queries["query_id"].to_numpy(), [len(r.scores) for r in rankings]
        ),
        "doc_id": np.concatenate([ranking.doc_ids for ranking in rankings]),
        "score": np.concatenate([ranking.scores for ranking in rankings]),
    }


def _open_shard(
    corpus: _CorpusStats, rows: pa.Table, vocabulary: pa.Array
) -> tuple[Shard, np.ndarray]:
    """Merge segments into a shard. Also return each term's posting list ID, or -1 if absent."""

    def unpack_column(table: pa.Table, column: str, dtype: np.dtype) -> np.ndarray:
        return get_bytes_and_offsets(table[column].combine_chunks())[0].view(dtype)

    directory = rows.filter(pc.equal(rows["term"], ALL_DOCUMENTS_TERM))
    doc_ids = directory["doc_ids"].combine_chunks().flatten().to_numpy()
    segment_offsets = lengths_to_offsets(directory["documents"].to_numpy())

    rows = rows.filter(pc.is_in(rows["term"], vocabulary))
    term_ids = pc.index_in(rows["term"], vocabulary).to_numpy()
    list_sizes = rows["documents"].to_numpy()
    segments = np.searchsorted(
        directory["segment"].to_numpy(), rows["segment"].to_numpy()
    )
    doc_indices = unpack_column(rows, "places", PLACE) + np.repeat(
        segment_offsets[segments], list_sizes
    )
    term_freqs, doc_lengths = (
        unpack_column(table, "counts", COUNT) for table in (rows, directory)
    )

    doc_freqs = np.bincount(term_ids, list_sizes, len(vocabulary)).astype(np.int64)
    term_to_list_id = np.argsort(np.argsort(-doc_freqs))
    doc_ordinals = np.argsort(np.argsort(doc_ids)).astype(np.int32)[doc_indices]
    order = np.argsort(
        np.repeat(term_to_list_id[term_ids] << 32, list_sizes) | doc_ordinals,
        kind="stable",
    )
    impacts = corpus.impacts(term_freqs, doc_lengths, doc_indices)[order]
    shard = Shard(
        np.sort(doc_ids), np.sort(doc_freqs)[::-1], doc_ordinals[order], impacts
    )
    return shard, np.where(doc_freqs > 0, term_to_list_id, -1)
