"""Tests for ranked lexical search, checked against brute-force scoring of all document-item pairs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lendfunnel.llm import queries
from lendfunnel.llm.definitions import LEXICAL_RANKING
from lendfunnel.llm.interval_search import RangeMaxima, TopKRanking, Shard
from lendfunnel.llm.lexical_search import search_documents, search_index
from lendfunnel.llm.postings import build_posting_lists
from lendfunnel.llm.tables import read_table
from tests.comparing import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, run_duckdb_sql, table

DOCUMENTS_SCHEMA = "doc_id long, text string"
ITEMS_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_reference_ranking(corpus, items, k=20):
    docs = [
        (n, Counter(terms(text))) for n, text in corpus if n is not None and terms(text)
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)

    def bm25_score(term_freqs, query_terms):
        length_norm = 75 + 25 * term_freqs.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 12 * length_norm))
            for term in query_terms
        )

    results = []
    for item_id, text in set(items):
        top_k = sorted(
            (-bm25_score(term_freqs, terms(text)), n) for n, term_freqs in docs
        )[:k]
        results += [
            (item_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
            if neg_score
        ]
    return sort_rows(results)


def build_shard(impacts, doc_ids):
    """Build a shard with one posting list per matrix row. Rows must be ordered densest first."""
    lengths = np.count_nonzero(impacts, axis=1)
    return Shard(doc_ids, lengths, impacts.nonzero()[1], impacts[impacts > 0])


def test_argmax_returns_first_maximum_for_every_range():
    lengths = np.array([33, 16, 16, 7, 2, 1, 0])
    values = np.random.default_rng(1).integers(6, size=lengths.sum())
    bounds = zip(np.cumsum(lengths) - lengths, np.cumsum(lengths))
    spans = [
        (a, b + 1)
        for start, end in bounds
        for a in range(start, end)
        for b in range(a, end)
    ]
    actual = RangeMaxima(values, lengths).argmax(*np.array(spans).T)
    assert actual.tolist() == [a + values[a:b].argmax() for a, b in spans]


@pytest.mark.parametrize("seed", range(20))
def test_top_k_across_shards_is_exact_with_many_ties(seed):
    rng = np.random.default_rng(seed)
    ranking = TopKRanking(seed + 1)
    scored_docs = []
    weights = rng.integers(3, size=5)
    for shard_id in rng.permutation(3):
        impacts = rng.integers(1, 3, (5, 90)) * (
            rng.random((5, 90)) < rng.random((5, 1))
        )
        impacts = impacts[np.argsort(-np.count_nonzero(impacts, axis=1))]
        doc_ids = np.arange(90) * 3 + shard_id
        build_shard(impacts, doc_ids).search(np.arange(5), weights, ranking)
        scored_docs += [
            (-score, n) for score, n in zip(weights @ impacts, doc_ids) if score
        ]
    assert (
        list(zip(-ranking.scores, ranking.doc_ids)) == sorted(scored_docs)[: seed + 1]
    )


@pytest.mark.parametrize("highest_impact", [1, 10**6])
def test_score_bounds_prune_most_documents_even_with_ties(highest_impact):
    impacts = np.random.default_rng(1).integers(highest_impact, size=(3, 50_000)) + 1
    impacts[2, np.arange(50_000) % 100 > 0] = 0
    shard = build_shard(impacts, np.arange(50_000))
    shard.search(np.arange(3), np.array([1, 1, 9]), TopKRanking(10))
    assert shard.scored < 0.03 * 50_000


@pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_bytes": 0, "block_bytes": 9000}]
)
def test_stored_multi_shard_index_with_duplicate_texts_matches_reference(
    spark, output, limits
):
    rng = random.Random(1)
    texts = [
        prose(n, rng.randint(1, 120)) if n % 3 else prose(0, 40) for n in range(600)
    ]
    corpus = list(zip(rng.sample(range(-300, 9000), 600), texts))
    items = [(n, prose(n, 1 + n)) for n in range(25)]
    index_df = build_posting_lists(
        table(spark, DOCUMENTS_SCHEMA, corpus), segment_bytes=2000
    )
    index_df.repartition(5).write.parquet(output.path)
    results_df = search_index(
        spark.read.parquet(output.path), table(spark, ITEMS_SCHEMA, items), 7, **limits
    )
    assert rows(results_df) == compute_reference_ranking(corpus, items, k=7)


def test_edge_case_rows(spark):
    long_text = prose(1, 900_000)
    corpus = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "x_y"),
        (21, "x_y"),
        (None, "x"),
        (22, "É"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "X x é"),
        (30, "y"),
        (30, "absent two"),
    ]
    items.append((31, prose(2, 3000)))
    results_df = search_documents(
        table(spark, DOCUMENTS_SCHEMA, corpus), table(spark, ITEMS_SCHEMA, items)
    )
    assert rows(results_df) == compute_reference_ranking(corpus, items)


@pytest.mark.parametrize(
    "texts, items",
    [([], ["a"]), (["a"], []), ([None, "?"], ["a"]), (["a"] * 600, ["a"])],
)
def test_empty_tables_and_zero_idf_terms_return_no_rows(spark, texts, items):
    results_df = search_documents(
        documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert rows(results_df) == []


def test_sample_corpus_matches_duckdb(spark, sample_dir):
    tables = {
        name: read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    }
    results_df = queries.lexical_search(spark, sample_dir)
    assert [dtype for _, dtype in results_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert rows(results_df) == run_duckdb_sql(LEXICAL_RANKING, **tables)
