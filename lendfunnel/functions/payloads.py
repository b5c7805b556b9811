"""Strict parsing of the JSON payloads in the tracking log.

Spark's JSON functions accept single quotes, ignore trailing content and return partial results for
malformed input. Each payload is therefore wrapped in an array between two sentinel objects holding
a random token, and is valid only if exactly those three elements parse intact. A payload cannot
know the token, so it cannot close or reopen the array undetected. No payload raises an error.
"""

from __future__ import annotations

import json
import re
import secrets

from lendfunnel.functions.expressions import all_of, any_of, literal, record

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'damage')"
)
_SENTINEL = secrets.token_hex(16)
_ESCAPE = literal("\\")

_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_MEMBER_PATTERN = (
    rf"{_SIMPLE_STRING_PATTERN}:(?:{_SIMPLE_STRING_PATTERN}|0|[1-9][0-9]*+)"
)


def payload_matches(payload: str, key: str, value: str) -> str:
    """Check whether a payload is a JSON object with the string ``value`` at a dotted key path.

    Parsing dominates the cost of reading the log, so two cheaper checks run first. A payload that
    contains neither the literal value nor an escape sequence is rejected. A compact, flat object
    with the matching key-value pair is accepted by a regex.
    """
    schema = "STRING"
    expected = literal(value)
    sentinel = literal(_SENTINEL)
    for name in reversed(key.split(".")):
        schema = f"STRUCT<{name}: {schema}>"
        expected = record(**{name: expected})
        sentinel = record(**{name: sentinel})
    expected_result = record(
        items=f"array({sentinel}, {expected}, {sentinel})",
        damage="CAST(NULL AS STRING)",
    )
    match_conditions = [f"{parsed(payload, schema, key)} = {expected_result}"]
    if "." not in key:
        match_conditions.insert(
            0, f"{payload} RLIKE {literal(_flat_object_pattern(key, value))}"
        )
    return all_of(
        any_of(
            f"contains({payload}, {literal(value)})", f"contains({payload}, {_ESCAPE})"
        ),
        any_of(*match_conditions),
    )


def parsed(payload: str, schema: str, key: str) -> str:
    """Parse a payload with the struct type ``schema``; sentinels use its string field ``key``."""
    sentinel = json.dumps(_SENTINEL)
    for name in reversed(key.split(".")):
        sentinel = f'{{"{name}":{sentinel}}}'
    wrapped = f"""concat('{{"items":[{sentinel},', {payload}, ',{sentinel}]}}')"""
    return f"from_json({wrapped}, 'items ARRAY<{schema}>, damage STRING', {_STRICT_JSON_OPTIONS})"


def extract_json_object(result: str, key: str) -> str:
    """Extract the payload struct from a ``parsed`` result, or null if not a valid JSON object."""
    is_valid = all_of(
        f"{result}.damage IS NULL AND size({result}.items) = 3",
        *(
            f"get({result}.items, {index}).{key} = {literal(_SENTINEL)}"
            for index in (0, 2)
        ),
    )
    return f"IF({is_valid}, get({result}.items, 1), NULL)"


def _flat_object_pattern(key: str, value: str) -> str:
    key_pattern = re.escape(json.dumps(key))
    value_pattern = re.escape(json.dumps(value))
    other_member = f"(?!{key_pattern}){_SIMPLE_MEMBER_PATTERN}"
    return rf"\A\{{(?:{other_member},)*+{key_pattern}:{value_pattern}(?:,{other_member})*+\}}\z"
