"""Trigram indexing of texts and translation of regular expressions into trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is
case-insensitive and queries use only ASCII trigrams, so a query may return false positives but
never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import literal
from lendfunnel.llm.tables import derive_column_once

# Larger character classes or sets of exact strings are not selective enough to be worth expanding.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 16
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR over trigrams and nested queries."""

    operator: str
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams whose postings are needed to evaluate the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds(self, trigrams_column: str) -> str:
        """Render the query as a SQL predicate on an array of a text's trigrams."""
        conditions = [
            (
                f"array_contains({trigrams_column}, {literal(t)})"
                if isinstance(t, str)
                else t.holds(trigrams_column)
            )
            for t in self.terms
        ]
        return f"({f' {self.operator} '.join(conditions) or 'true'})"


MATCH_ALL = TrigramQuery("AND", ())


def build_trigram_postings(documents: DataFrame) -> DataFrame:
    """Build an inverted index of distinct (``trigram``, ``document``) pairs from lower-cased bytes.

    Store the result to search a corpus repeatedly. When it is queried directly, a filter on
    ``trigram`` is applied as the texts are read, so only the postings a search needs are shuffled.
    """
    return (
        derive_column_once(documents, "binary(lower(text))", "bytes")
        .filter("length(bytes) >= 3")
        .selectExpr("*", "explode(sequence(1, length(bytes) - 2)) AS position")
        .selectExpr(
            "CAST(substring(bytes, position, 3) AS STRING) AS trigram", "document"
        )
        .distinct()
    )


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if none can be derived."""
    if re.search(
        r"\[[^\]]*(\[|&&)|\\v", pattern
    ):  # Java and Python parse these differently.
        return MATCH_ALL
    try:
        exact_strings, query = _analyze_sequence(syntax.parse(pattern))
    except re.error:  # Java-only syntax, such as \p{L}.
        return MATCH_ALL
    return _build_required_query(exact_strings, query)


# Analysis result for a subpattern: the exact strings it can match if few, otherwise a query.
_RegexInfo = tuple[set[str] | None, TrigramQuery]
_UNKNOWN_INFO: _RegexInfo = (None, MATCH_ALL)


def _analyze_sequence(parts: Iterable[tuple]) -> _RegexInfo:
    """Expand runs of consecutive parts into exact strings and require each run's trigrams."""
    run_strings, required = {""}, []
    for exact_strings, query in map(_analyze_node, parts):
        if (
            exact_strings is not None
            and len(run_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            run_strings = {
                left + right for left in run_strings for right in exact_strings
            }
        else:
            required += [_build_required_query(run_strings, MATCH_ALL), query]
            run_strings = exact_strings or {""}
    if not required:
        return run_strings, MATCH_ALL
    return None, _combine_queries(
        "AND", [*required, _build_required_query(run_strings, MATCH_ALL)]
    )


def _analyze_node(part: tuple) -> _RegexInfo:
    opcode, value = part
    if opcode is syntax.LITERAL:
        return ({chr(value).lower()}, MATCH_ALL) if value < 128 else _UNKNOWN_INFO
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
        return _analyze_alternation(
            [
                _analyze_node((syntax.LITERAL, code))
                for code in range(value[0], value[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        exact_strings, _ = _analyze_alternation(
            [_analyze_node(member) for member in value]
        )
        return (
            (exact_strings, MATCH_ALL)
            if exact_strings and len(exact_strings) <= _MAX_CHAR_CLASS_SIZE
            else _UNKNOWN_INFO
        )
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode in _REPEAT_OPCODES:
        min_count, max_count, body = value
        if min_count == 0:
            return (
                _analyze_alternation([_analyze_sequence([]), _analyze_sequence(body)])
                if max_count == 1
                else _UNKNOWN_INFO
            )
        info = _analyze_sequence(list(body) * min(min_count, 3))
        return (
            info
            if min_count == max_count <= 3
            else (None, _build_required_query(*info))
        )
    return _UNKNOWN_INFO


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(exact_strings is not None for exact_strings, _ in branches):
        return set().union(*(exact_strings for exact_strings, _ in branches)), MATCH_ALL
    return None, _combine_queries(
        "OR", [_build_required_query(*branch) for branch in branches]
    )


def _build_required_query(
    exact_strings: set[str] | None, query: TrigramQuery
) -> TrigramQuery:
    if exact_strings is None:
        return query
    sorted_strings = sorted(exact_strings)
    return _combine_queries(
        "OR",
        [
            _combine_queries("AND", re.findall("(?s)(?=(...))", s))
            for s in sorted_strings
        ],
    )


def _combine_queries(operator: str, terms: list[TrigramQuery | str]) -> TrigramQuery:
    if operator == "OR" and MATCH_ALL in terms:
        return MATCH_ALL
    return TrigramQuery(
        operator, tuple(dict.fromkeys(t for t in terms if t != MATCH_ALL))
    )
