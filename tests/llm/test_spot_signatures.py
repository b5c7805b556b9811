"""Tests for spot signature extraction and clustering against brute-force references."""

import random
from itertools import combinations

import pytest
import regex
import xxhash

from lendfunnel.llm import queries, spot_matching
from lendfunnel.llm.spot_matching import match_documents, filter_match_candidates
from lendfunnel.llm.spot_signatures import (
    DEFAULT_SPOT_CONFIG,
    SpotSignatureConfig,
    jaccard_similarity_sql,
    fingerprint_hex_sql,
    compute_spot_fingerprints,
)
from lendfunnel.llm.tables import read_table
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, uses_python_udf, table

CJK_CHAR_RANGES = "\u3040-\u30ff\u3400-\u9fff"


def compute_reference_signatures(text, config=DEFAULT_SPOT_CONFIG):
    word_pattern = (
        rf"(?V1)[{CJK_CHAR_RANGES}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{CJK_CHAR_RANGES}]]+"
    )
    words = regex.findall(word_pattern, (text or "").lower())
    signatures = set()
    next_words = []
    step = config.spot_distance
    anchors = set(config.anchors)
    for i in reversed(range(len(words))):
        if words[i] not in anchors:
            next_words = [words[i], *next_words[: step * config.chain_length - 1]]
        elif next_words and words[i + 1] not in anchors:
            signatures.add((words[i], *next_words[step - 1 :: step]))
    shingles = (
        tuple(words[start : start + config.chain_length + 1])
        for start in range(len(words))
    )
    return signatures or set(shingles) or {(text or "",)}


def hashed(signature):
    value = 42
    for word in signature:
        value = xxhash.xxh64_intdigest(word.encode(), value)
    return value - (value >> 63 << 64)


def compute_reference_clusters(corpus, threshold):
    fingerprints = {
        doc_id: compute_reference_signatures(text) for doc_id, text in corpus
    }
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        overlap = len(fingerprints[a] & fingerprints[b])
        if (
            overlap / (len(fingerprints[a]) + len(fingerprints[b]) - overlap)
            >= threshold
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(labels.items())


def make_text_with_signatures(*signature_ids):
    """Return a text with exactly one signature for each given ID."""
    return " ".join(f"the w{n} x{n} y{n}" for n in signature_ids)


def test_signatures_match_hand_computed_chains(spark):
    text = "At a rally to kick off a weeklong campaign for the South Carolina primary."
    config = SpotSignatureConfig(
        anchors=("a", "at", "for", "the", "to"), chain_length=2
    )
    chains = [
        "a rally kick",
        "to kick off",
        "a weeklong campaign",
        "the south carolina",
    ]
    text_with_boilerplate = f"HOME | NEWS | SPORT {text.upper()} Subscribe now"
    expected = sorted(hashed(chain.split()) for chain in chains)
    result_df = compute_spot_fingerprints(
        documents(spark, [text, text_with_boilerplate]), config
    )
    assert rows(result_df) == [(0, expected), (1, expected)]
    assert not uses_python_udf(result_df)


@pytest.mark.parametrize(
    "spots",
    [
        DEFAULT_SPOT_CONFIG,
        SpotSignatureConfig(("ba", "ce", "di", "lo"), 2, 3),
        SpotSignatureConfig((), 1),
    ],
)
def test_fingerprints_match_reference_for_edge_case_rows(spark, spots):
    texts = [
        *EDGE_CASE_TEXTS,
        "?!",
        "the of",
        "x the",
        "我的书是红色的",
        "the a b " * 9,
        prose(1, 100_000),
    ]
    ids = [*range(len(texts)), 99, 99, None]
    texts += [prose(2, 99)] * 3
    expected = [
        (doc_id, sorted(map(hashed, compute_reference_signatures(text, spots))))
        for doc_id, text in zip(ids, texts)
    ]
    assert (
        rows(compute_spot_fingerprints(documents(spark, texts, ids), spots)) == expected
    )


def test_similarity_is_jaccard_and_zero_below_threshold(spark):
    pairs = [
        ([1], [1]),
        ([1, 2, 3, 4], [1, 2, 3, 4, 5]),
        ([1, 2], [2, 3]),
        ([-1], [-1, 2, 3, 4]),
    ]
    pairs_df = table(spark, "a array<long>, b array<long>", pairs)
    result_df = pairs_df.selectExpr(
        jaccard_similarity_sql("a", "b"), jaccard_similarity_sql("a", "b", 0.8)
    )
    assert rows(result_df) == [(0.25, 0), (1 / 3, 0), (0.8, 0.8), (1, 1)]
    assert (
        pairs_df.selectExpr(fingerprint_hex_sql("array(-1L, 1L)")).first()[0]
        == "f" * 16 + "0" * 15 + "1"
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_clusters_match_all_pairs_reference(spark, threshold):
    rng, texts = random.Random(1), []
    for group in range(60):
        signature_pool = range(group * 20, group * 20 + rng.randint(2, 45))
        sizes = (
            rng.randint(len(signature_pool) * 2 // 5 + 1, len(signature_pool))
            for _ in range(7)
        )
        texts += [
            make_text_with_signatures(
                *rng.sample(signature_pool, size), *[-1] * (group % 2)
            )
            for size in sizes
        ]
    rng.shuffle(texts)
    expected = compute_reference_clusters(enumerate(texts), threshold)
    assert rows(match_documents(documents(spark, texts), threshold)) == expected
    assert 30 < len({label for _, label in expected}) < len(texts)


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    def links_spy(pairs_df, *args):
        pair_counts.append(
            pairs_df.select("entry.node", "other.node").distinct().count()
        )
        return original_links(pairs_df, *args)

    original_links = spot_matching._links
    pair_counts = []
    monkeypatch.setattr(spot_matching, "_links", links_spy)
    near_duplicates = [
        make_text_with_signatures(*range(30), 1000 + n) for n in range(600)
    ]
    shared_passage_texts = [
        make_text_with_signatures(*range(20), *range(10 * n, 10 * n + 10))
        for n in range(200, 800)
    ]
    result_df = match_documents(
        documents(spark, near_duplicates + shared_passage_texts)
    )
    assert rows(result_df) == [
        (doc_id, doc_id if doc_id >= 600 else 0) for doc_id in range(1200)
    ]
    assert sum(pair_counts) <= 1200


def test_prunes_fingerprints_with_too_many_unique_signatures(spark):
    fingerprints = [
        [1, 2, 3, 4],
        [1, 2, 3, 4, 5],
        [1, 2, 3, 4, 6, 7],
        [8],
        [*range(1, 5), 9],
        [9, 10],
    ]
    fingerprints_df = table(
        spark, "print_id long, fingerprint array<long>", enumerate(fingerprints)
    )
    assert rows(filter_match_candidates(fingerprints_df, 0.8)) == [
        (0, 0),
        (1, 0),
        (4, 1),
    ]


def test_clustering_handles_edge_case_rows(spark):
    long_text = prose(1, 100_000)
    texts = [
        None,
        "",
        "?",
        "!",
        long_text,
        f"{long_text} more",
        "x",
        "x",
        "x",
        make_text_with_signatures(1),
        make_text_with_signatures(2),
        make_text_with_signatures(2),
    ]
    result_df = match_documents(
        documents(spark, texts, [1, 2, 3, 4, 6, 5, 7, 7, None, 8, 8, 9])
    )
    clusters = {1: [1, 2], 3: [3], 4: [4], 5: [5, 6], 7: [7, 7], 8: [8, 8, 9]}
    assert rows(result_df) == [
        (doc_id, cluster_id)
        for cluster_id in clusters
        for doc_id in clusters[cluster_id]
    ]


def test_id_matching_two_documents_merges_their_clusters(spark):
    texts = [
        make_text_with_signatures(1),
        make_text_with_signatures(2),
        make_text_with_signatures(1),
        make_text_with_signatures(2),
        make_text_with_signatures(3),
    ]
    result_df = match_documents(documents(spark, texts, [7, 8, 9, 9, 10]))
    assert rows(result_df) == [(7, 7), (8, 7), (9, 7), (9, 7), (10, 10)]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    empty_df = documents(spark, [])
    assert (
        rows(compute_spot_fingerprints(empty_df))
        == rows(match_documents(empty_df))
        == []
    )
    with pytest.raises(ValueError, match="above 0"):
        match_documents(empty_df, threshold=0)
    with pytest.raises(ValueError, match="at least 1"):
        SpotSignatureConfig(chain_length=0)


def test_sample_corpus_matches_reference_without_python_udfs(spark, sample_dir):
    corpus = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    result_df = queries.spot_signature_classes(spark, sample_dir)
    assert rows(result_df) == compute_reference_clusters(corpus, 0.8)
    assert not uses_python_udf(result_df)
