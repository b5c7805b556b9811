"""Builders for SQL literals, predicates and lookups from configuration values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

LiteralValue = str | int | float | date | None


def literal(value: LiteralValue) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape ${name} to prevent Spark's variable substitution.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return repr(value)


def array_literal(values: Iterable[LiteralValue]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, allowed: Iterable[LiteralValue]) -> str:
    """Build an IN predicate. For a non-empty list, null matches neither it nor its negation."""
    in_list = ", ".join(map(literal, allowed))
    return f"({value} IN ({in_list}))" if in_list else "false"


def all_of(*conditions: str) -> str:
    """Combine conditions with AND. Put cheap ones first, since evaluation short-circuits."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def any_of(*conditions: str) -> str:
    """Combine conditions with OR."""
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'false'})"


def case_when(
    value: str, branches: Mapping[LiteralValue, str], default: str = "NULL"
) -> str:
    """Build a CASE expression that looks up a value in ``branches``, or returns ``default``."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return f"CASE {value} {cases} ELSE {default} END" if cases else default


def recode(
    value: str,
    mapping: Mapping[LiteralValue, LiteralValue],
    default: LiteralValue = None,
) -> str:
    """Map a value using a lookup table of constants."""
    return case_when(
        value, {old: literal(new) for old, new in mapping.items()}, literal(default)
    )


def record(**columns: str) -> str:
    """Build a struct from named expressions."""
    fields = ", ".join(f"{literal(name)}, {value}" for name, value in columns.items())
    return f"named_struct({fields})"


def explode_records(records: Iterable[str]) -> str:
    """Build a generator expression that expands each input row into one row per struct."""
    return f"inline(array({', '.join(records)}))"
