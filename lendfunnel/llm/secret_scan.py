"""Detect and redact credentials using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. The trigram postings identify candidate
documents, and the regex runs only on those. A rule with no required trigrams, such as a run of
hexadecimal digits, runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from lendfunnel.functions.expressions import any_of, literal, is_in, record
from lendfunnel.llm.tables import (
    select_keyed_rows,
    let_sql,
    select_texts,
    left_join_decisions,
)
from lendfunnel.llm.trigrams import (
    MATCH_ALL,
    build_trigram_postings,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. A match whose ``group`` is shorter than
    ``min_length`` still consumes its text, but is not reported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer\x20+[A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]*+:[^\s/@]++@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (start, rule, kind, end) sorted by start, rule.

    Offsets are zero-based code point positions, and ends are exclusive. ``rule`` is the rule's
    index in ``rules``. Null and empty texts have no secrets. Each row is scanned independently,
    including duplicates and rows with a null id. Empty input yields no rows, and other columns are
    never read. ``postings`` is an optional precomputed trigram index of the same documents.
    """
    candidates_df = _add_candidate_rules(select_texts(documents), rules, postings)
    return candidates_df.selectExpr(
        "original.doc_id", f"{_verified_secrets_sql(rules, 'length')} AS secrets"
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent secrets are merged into one mask. Texts without secrets, including
    nulls, are unchanged, as are all other columns regardless of name. Empty input yields no rows.
    """
    # Use byte offsets, since a character-based substring rescans from the start on every call.
    secrets_df = _add_candidate_rules(documents, rules, None).selectExpr(
        "*", f"{_verified_secrets_sql(rules, 'octet_length')} AS secrets"
    )
    gap = "string(substring(bytes, reach[i] + 1, secret.start - reach[i]))"
    gaps = f"transform(secrets, (secret, i) -> IF(i = 0 OR secret.start > reach[i], {gap}, NULL))"
    suffix = "string(substring(bytes, element_at(reach, -1) + 1))"
    joined = f"array_join(array_append({gaps}, {suffix}), {literal(mask)})"
    running_max_end = f"array_prepend({_running('secrets.end', 'greatest')}, 0)"
    redacted = let_sql(
        "bytes", "binary(text)", let_sql("reach", running_max_end, joined)
    )
    text = expr(f"IF(size(secrets) = 0, original.text, {redacted})")
    return secrets_df.select(
        col("original").withField("text", text).alias("row")
    ).select("row.*")


def _add_candidate_rules(
    documents: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return each ``original`` row, its ``text``, and per-rule prefilter flags in ``admitted``."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    required_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    index_df = build_trigram_postings(documents) if postings is None else postings
    flags = ", ".join(query.holds("present") for query in queries)
    candidates_df = (
        index_df.filter(is_in("trigram", required_trigrams))
        .groupBy("document")
        .agg(collect_set("trigram").alias("present"))
        .filter(
            any_of(*(query.holds("present") for query in queries if query != MATCH_ALL))
        )
        .selectExpr("document", f"array({flags}) AS admitted")
    )
    return left_join_decisions(
        select_keyed_rows(documents), candidates_df, "document"
    ).selectExpr("original", "coalesce(original.text, '') AS text", "admitted")


def _verified_secrets_sql(rules: Sequence[SecretRule], length_func: str) -> str:
    """Build SQL for the sorted regex matches in ``text``, with offsets in ``length_func`` units."""
    match_exprs = (
        (
            _rule_matches_sql(rule, rule_index, length_func)
            if build_trigram_query(rule.pattern) == MATCH_ALL
            else f"IF(admitted[{rule_index}], {_rule_matches_sql(rule, rule_index, length_func)}, array())"
        )
        for rule_index, rule in enumerate(rules)
    )
    return f"sort_array(concat({', '.join(match_exprs)}))"


def _rule_matches_sql(rule: SecretRule, rule_index: int, length_func: str) -> str:
    """Build SQL for a rule's match spans. End offsets are prefix sums of gap and match lengths."""
    pattern = literal(rule.pattern)
    parts = record(
        found=f"regexp_extract_all(text, {pattern}, 0)",
        value=f"regexp_extract_all(text, {pattern}, {rule.group})",
        gap=f"split(text, {pattern})",
    )
    lengths = f"transform(parts.found, (found, i) -> {length_func}(parts.gap[i]) + {length_func}(found))"
    span = record(
        start=f"stop - {length_func}(parts.found[i])",
        rule=str(rule_index),
        kind=literal(rule.kind),
        end="stop",
    )
    spans = f"transform({_running(lengths, 'try_add')}, (stop, i) -> {span})"
    valid_spans = (
        f"filter({spans}, (span, i) -> length(parts.value[i]) >= {rule.min_length})"
    )
    return f"IF(text RLIKE {pattern}, {let_sql('parts', parts, valid_spans)}, array())"


def _running(array_sql: str, combine_func: str) -> str:
    """Build SQL for an inclusive prefix scan of a non-empty array, in log2(n) passes."""
    strides = "transform(sequence(0, int(log2(size(numbers)))), n -> shiftleft(1, n))"
    combined = f"IF(i < back, number, {combine_func}(number, so_far[i - back]))"
    scan_step = f"(so_far, back) -> transform(so_far, (number, i) -> {combined})"
    return let_sql("numbers", array_sql, f"aggregate({strides}, numbers, {scan_step})")
