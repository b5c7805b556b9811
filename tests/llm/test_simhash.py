"""Tests for SimHash fingerprints, anchors and connected components against brute force."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from lendfunnel.llm import queries
from lendfunnel.llm.components import find_connected_components
from lendfunnel.llm.simhash import (
    explode_anchors,
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    group_by_simhash,
    widen_anchors,
    build_widening_masks,
)
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_reference_components(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def flip_random_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b c d", "a b " * 50, prose(1, 70_000)]
    expected = [signed(fingerprint(text)) for text in texts]
    assert rows(compute_fingerprints(documents(spark, texts))) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "distance, tile_size, load",
    [
        (3, 4096, 1),
        (3, 7, 1),
        (2, 50, 1),
        (1, 50, 1),
        (0, 50, 1),
        (3, 50, 1e-8),
        (2, 50, 1e-6),
    ],
)
def test_groups_match_all_pairs_reference(spark, distance, tile_size, load):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints = centres + [
        flip_random_bits(centre, rng.randint(0, 4), rng) for centre in centres
    ]
    fingerprints += [
        flip_random_bits(centres[2], rng.randint(0, 6), rng) for _ in range(300)
    ]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance, rng))
    rng.shuffle(fingerprints)
    fingerprints_df = table(
        spark,
        "doc_id long, fingerprint long",
        enumerate(map(signed, fingerprints)),
        False,
    )
    groups_df = group_fingerprints(fingerprints_df, distance, tile_size, load)
    assert rows(groups_df, "doc_id", "component_id") == list(
        enumerate(find_reference_components(fingerprints, distance))
    )


def test_fingerprint_half_maps_to_exactly_the_codewords_within_two_bits(spark):
    def is_codeword(word):
        return (
            np.bitwise_xor.reduce(
                [0, *(bit + 1 for bit in range(31) if word >> bit & 1)]
            )
            == 0
        )

    words = [0, 7, 1, 123456789]
    anchors_df = explode_anchors(
        table(spark, "fingerprint long", zip(words), False), threshold=1
    )
    flip_masks = {0} | {1 << a | 1 << b for a in range(31) for b in range(31)}
    assert rows(anchors_df.filter(f"anchor < {2**31}")) == sorted(
        (word, word ^ mask, mask.bit_count() < 2)
        for word in words
        for mask in flip_masks
        if is_codeword(word ^ mask)
    )


def test_widened_anchors_bound_comparisons_for_large_corpus(spark):
    for count in 2**26, 2**30, 2**34, 2**38:
        masks = build_widening_masks(count, 3)
        assert sum(32 * count / 2 ** (26 + mask.bit_count()) for mask in masks) <= 2048
    # These share their lower 32 bits, as hundreds would by chance among 2**34 fingerprints.
    colliding_df = spark.range(1000).selectExpr(
        "shiftleft(xxhash64(id), 32) AS fingerprint"
    )
    anchors_df = widen_anchors(
        explode_anchors(colliding_df, threshold=1), build_widening_masks(2**34, 3)
    )
    assert max(rows(anchors_df.groupBy("anchor").count(), "count")) < (20,)


def test_connected_components_resolve_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(500), 500)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, node) for node in range(1000, 2000)]
    components_df = find_connected_components(
        table(spark, "node long, parent long", edges, False)
    )
    assert rows(components_df) == [(node, 0) for node in range(1, 500)] + [
        (node, 1000) for node in range(1001, 2001)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text, other_text = prose(1, 2000), prose(2, 2000)
    texts = [
        text + " more",
        text.replace("b", "B"),
        text,
        other_text,
        other_text,
        None,
        "",
        other_text,
    ]
    corpus_df = documents(spark, texts, ids=[5, 3, 4, 6, 6, 7, 8, None])
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == [
        (3, texts[1]),
        (6, other_text),
        (7, None),
        (None, other_text),
    ]


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert rows(group_by_simhash(documents(spark, []))) == []
    with pytest.raises(ValueError, match="0 to 3 bits"):
        group_by_simhash(documents(spark, []), max_distance=4)


def test_sample_corpus_matches_reference(spark, sample_dir):
    corpus = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = corpus["doc_id"]
    fingerprints = list(map(fingerprint, corpus["text"]))
    assert rows(queries.simhash_dedup(spark, sample_dir)) == [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(
            ids, fingerprints, find_reference_components(fingerprints)
        )
    ]
