"""Tests for the filter audit, checked against applying the filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from lendfunnel.llm import queries
from lendfunnel.llm.counting_bloom import CountingBloom
from lendfunnel.llm.definitions import FILTER_AUDIT
from lendfunnel.llm.filter_audit import (
    audit_filters,
    audit_filter_orders,
    compute_failure_masks,
    count_by_mask,
)
from lendfunnel.llm.tables import read_table
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, run_duckdb_sql, table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, corpus):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    duplicate_ids = [
        n for n, other, _ in corpus if (other or "") == text and None not in (n, doc_id)
    ]
    filter_failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(n < doc_id for n in duplicate_ids),
    }
    return {letter for letter, fails in filter_failures.items() if fails}


def compute_reference_audit(corpus, labels):
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    doc_failures = [
        (source or "", n, get_failed_filters(n, text, corpus))
        for n, text, source in corpus
    ]
    steps, shapley = [], Counter()
    for source_name in {row[0] for row in doc_failures}:
        source_docs = [row[1:] for row in doc_failures if row[0] == source_name]
        for order in map("".join, permutations("ABCDE")):
            remaining, prior_failures = source_docs, []
            for step, letter in enumerate(order, start=1):
                removed_ids = [n for n, failed in remaining if letter in failed]
                n_redundant = sum(letter in failed for failed in prior_failures)
                prior_failures += [
                    failed for _, failed in remaining if letter in failed
                ]
                remaining = [row for row in remaining if letter not in row[1]]
                n_exclusive = sum(failed == {letter} for _, failed in source_docs)
                removed_by_label = (
                    sum(n in ids for n in removed_ids)
                    for ids in (quality_ids, toxic_ids)
                )
                steps.append(
                    (
                        source_name,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_exclusive,
                        *removed_by_label,
                    )
                )
                shapley[source_name, letter] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


@pytest.fixture(scope="module")
def corpus():
    """Return rows covering every filter failure combination, with duplicates within and across sources."""
    rng, texts = random.Random(1), []
    for n in range(96):
        text = prose(n, 49 if n & 1 else 50)
        text = " ".join(text.split()[:5] * (9 if n & 1 else 10)) if n & 2 else text
        texts.append((text.upper() if n & 4 else text) + "#$%&*|"[n % 6] * bool(n & 8))
    texts += rng.choices(texts, k=150) + [texts[0]] * 120
    rng.shuffle(texts)
    return [(n, text, rng.choice("xxy")) for n, text in enumerate(texts)]


def test_all_filter_orders_match_reference_with_edge_case_rows(spark, corpus):
    long_text = prose(1, 200_000)
    boundary_texts = [
        " ".join(map(str, [*range(13), *[0] * zeros])) for zeros in (7, 8)
    ]
    boundary_texts += [
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        "a A " * 9,
        long_text,
        long_text + " ",
        long_text,
    ]
    corpus = corpus + [
        (1000 + n, text, None)
        for n, text in enumerate(EDGE_CASE_TEXTS + boundary_texts)
    ]
    corpus += [
        (None, "tie", "z"),
        *[(-5, "tie", "z")] * 2,
        *[(7, "tie", "")] * 2,
        (7, "own", "z"),
    ]
    labels = [(n, n % 2, int(n % 5 == 0)) for n in range(0, 1010, 3)]
    labels += [(None, 1, 1), (3, 1, None), (3, 0, 1), (4, None, None), (99_999, 1, 1)]
    audit_df = audit_filters(
        table(spark, DOCUMENTS_SCHEMA, corpus), table(spark, LABELS_SCHEMA, labels)
    )
    assert rows(audit_df) == compute_reference_audit(corpus, labels)


def test_failure_masks_are_exact_with_saturated_bloom_filter(spark, corpus):
    def compute_expected_mask(doc_id, text):
        return sum(
            1 << "ABCDE".index(letter)
            for letter in get_failed_filters(doc_id, text, corpus)
        )

    masks = rows(
        compute_failure_masks(
            table(spark, DOCUMENTS_SCHEMA, corpus), max_broadcast_blocks=1
        )
    )
    assert masks == [
        (n, source, compute_expected_mask(n, text)) for n, text, source in corpus
    ]
    assert len({row[2] for row in masks}) == 32


def test_merged_bloom_filters_flag_all_duplicates_with_few_false_positives(spark):
    def make_digests_df(start, end):
        return spark.range(start, end).selectExpr("id", "xxhash64(id) AS digest")

    def build_bloom_filter(df, capacity=16_000):
        return CountingBloom.of(df, "digest", capacity)

    left_df = make_digests_df(0, 8000)
    right_df = make_digests_df(7000, 15_000)
    merged = build_bloom_filter(left_df).merge(build_bloom_filter(right_df))
    assert rows(merged.counters) == rows(
        build_bloom_filter(left_df.union(right_df)).counters
    )
    candidates = rows(
        merged.at_least(2)
        .mark(make_digests_df(0, 15_000), "digest", "hit")
        .filter("hit"),
        "id",
    )
    assert (
        set(candidates) >= set(zip(range(7000, 8000)))
        and len(candidates) < 1000 + 0.02 * 14_000
    )
    with pytest.raises(ValueError, match="one size"):
        merged.merge(build_bloom_filter(right_df, capacity=10))


def test_batch_counts_are_additive_with_custom_filters(spark):
    filters = {"S": "length(text) < 2", "X": "array_contains(words, 'x')"}
    batch_df = table(
        spark, DOCUMENTS_SCHEMA, [(1, "x", "p"), (2, "x y", "p"), (3, "y y", "p")]
    )
    counts_df = count_by_mask(
        compute_failure_masks(batch_df, filters),
        table(spark, LABELS_SCHEMA, [(1, 1, 0)]),
    )
    assert rows(audit_filter_orders(counts_df.union(counts_df), "SX")) == [
        ("p", "SX", 1, 4, 2, 0, 0, 2, 0, 2),
        ("p", "SX", 2, 2, 2, 2, 2, 0, 0, 6),
        ("p", "XS", 1, 2, 4, 0, 2, 2, 0, 6),
        ("p", "XS", 2, 2, 0, 2, 0, 0, 0, 2),
    ]
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filter_orders(counts_df, "SS")


def test_empty_tables(spark):
    labels_df = table(spark, LABELS_SCHEMA, [])
    single_doc = [(1, "a", "s")]
    assert rows(audit_filters(table(spark, DOCUMENTS_SCHEMA, []), labels_df)) == []
    assert rows(
        audit_filters(table(spark, DOCUMENTS_SCHEMA, single_doc), labels_df)
    ) == compute_reference_audit(single_doc, [])


def test_sample_corpus_matches_duckdb(spark, sample_dir):
    tables = {
        name: read_table(spark, sample_dir, name) for name in ("documents", "labels")
    }
    audit_df = queries.filter_audit(spark, sample_dir)
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert rows(audit_df) == run_duckdb_sql(FILTER_AUDIT, **tables)
