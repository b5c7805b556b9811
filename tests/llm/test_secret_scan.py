"""Tests for secret scanning against a plain regex reference. All credentials here are fake."""

import hashlib
import random
import re

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from lendfunnel.llm import queries
from lendfunnel.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from lendfunnel.llm.trigrams import (
    MATCH_ALL,
    build_trigram_postings,
    build_trigram_query,
)
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, uses_python_udf

TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "SECRET",
        "token",
        "api_key",
        "ApiKey",
        "toKen",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "İ",
        "abcde",
        "0123456789abcdef",
        "ABCDEFGH",
    ),
    *(
        " ghp_" + "x" * 36,
        " Bearer ",
        "ftp://me:hunter@",
        "-----BEGIN PRIVATE KEY-----",
    ),
]


def scanned(text, rules=RULES):
    return sorted(
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def admits(pattern, text):
    trigrams = re.findall("(?s)(?=([ -~]{3}))", text.lower())
    condition = build_trigram_query(pattern).holds("present")
    result = duckdb.execute(
        f"SELECT {condition} FROM (SELECT ?::TEXT[] AS present)", [trigrams]
    )
    return result.fetchone()[0]


def test_spans_match_full_regex_scan(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(1, 200_000) + " token=abcdef",
        "secret:123456 " * 5000,
    ]
    assert rows(find_secrets(documents(spark, texts))) == list(
        enumerate(map(scanned, texts))
    )


def test_match_below_min_length_still_consumes_input(spark):
    result_df = find_secrets(
        documents(spark, ["secret=token: abcdef", "😀 token='abcdef'"])
    )
    assert rows(result_df) == [(0, []), (1, [(2, 0, "assign", 15)])]


def test_detects_url_passwords_of_any_length(spark):
    texts = [
        f"db://{'u' * 999}:{'p' * 9999}@host",
        "://x:" * 50_000,
        "cache://:pw@host",
    ]
    actual = rows(find_secrets(documents(spark, texts)), "doc_id", "secrets.kind")
    assert actual == [(0, ["url_password"]), (1, []), (2, ["url_password"])]


def test_rules_without_required_trigram_fall_back_to_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    for pattern in ("ab|cdef", "(abc)?", "[^a]bc", r"\p{L}abc", "[a-c&&[^b]]xyz"):
        assert build_trigram_query(pattern) == MATCH_ALL
    assert not admits(RULES[0].pattern, "a pass word, an api and a key")


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        "ab[cd]e?f(gh|ijk)+l",
        r"x{2,}y\dabc|(?i:qrs){2}",
        "a(|b)c.de[f-h]",
    ],
)
@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(data=strategies.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    printable_ascii = strategies.characters(min_codepoint=32, max_codepoint=126)
    assert admits(
        pattern, data.draw(strategies.from_regex(pattern, alphabet=printable_ascii))
    )


def test_verifies_only_index_candidates(spark):
    corpus_df = documents(spark, ["key-abc ff", "key-def ff"])
    postings_df = build_trigram_postings(corpus_df.filter("doc_id = 1"))
    result_df = find_secrets(
        corpus_df,
        [SecretRule("key", "key-[a-z]+"), SecretRule("pair", "ff")],
        postings_df,
    )
    assert rows(result_df, "doc_id", "secrets.kind") == [
        (0, ["pair"]),
        (1, ["key", "pair"]),
    ]


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    texts = ["token=abcdef", "token=abcdef", "clean", " token=abcdef"]
    result_df = find_secrets(documents(spark, texts, ids=[1, 1, 1, None]))
    assert rows(result_df, "doc_id", "secrets.end") == [
        (1, []),
        (1, [12]),
        (1, [12]),
        (None, [13]),
    ]


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    texts = [f'é token = "{"0" * 24}" and AKIA{"A" * 16}', "f" * 24, "clean", None]
    corpus_df = documents(spark, texts)
    redacted_df = redact_secrets(corpus_df, mask="#")
    assert redacted_df.dtypes == corpus_df.dtypes
    assert rows(redacted_df, "doc_id", "text") == list(
        enumerate(['é #" and #', "#", "clean", None])
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert rows(find_secrets(empty_df)) == rows(redact_secrets(empty_df)) == []


def test_sample_corpus_matches_reference_without_python_udfs(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = [
            (kind, f"{kind}:{start}:{end}") for start, _, kind, end in scanned(text)
        ]
        generic_kinds = ("assign", "access", "hex")
        generic_spans = ",".join(span for kind, span in spans if kind in generic_kinds)
        counts = (
            sum(span_kind == kind for span_kind, _ in spans) for kind in generic_kinds
        )
        digest = hashlib.sha256(generic_spans.encode()).hexdigest()
        return doc_id, *counts, digest, ",".join(span for _, span in spans)

    corpus = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    result_df = queries.secret_scan(spark, sample_dir)
    assert rows(result_df) == sorted(
        map(build_expected_row, corpus["doc_id"], corpus["text"])
    )
    assert not uses_python_udf(result_df)
