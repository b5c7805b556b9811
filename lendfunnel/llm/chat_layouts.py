"""Normalize chat records with different layouts into canonical turns.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. Each
fingerprint is matched to a layout once. Layouts are declarative mappings from field paths to turns.
This module applies layouts to raw JSON; ``chat_tables`` applies them to typed tables.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import xxhash
from pyspark.sql import DataFrame

from lendfunnel.llm.tasks import Batches, Columns, split_batches, map_batches
from lendfunnel.runtime import checkpointed


@dataclass(frozen=True)
class TurnSpec:
    """Describes how to extract one turn from a record, or one turn per value at the ``each`` path.

    If ``each`` is set, the other paths are relative to it. The role is either fixed or read from
    ``role_path``. The text is the non-empty values at ``text_paths``, joined by blank lines; only
    the first path is required. An ``optional`` turn is skipped when its text is empty.
    """

    text_paths: tuple[str, ...]
    role: str = ""
    role_path: str = ""
    each: str = ""
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have to match this spec."""
        relative_paths = (
            [] if self.optional else filter(None, [self.text_paths[0], self.role_path])
        )
        return {f"{self.each}.{path}".lstrip(".") for path in relative_paths}


@dataclass(frozen=True)
class Layout:
    """A record format's turn specs and the mapping from its role names to canonical roles."""

    name: str
    turns: tuple[TurnSpec, ...]
    roles: tuple[tuple[str, str], ...] = ()

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have to match this layout."""
        return set().union(*(spec.required_paths() for spec in self.turns))


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), role="system", optional=True)


def _single_exchange_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnSpec(prompt_paths, role="user"),
            TurnSpec((response_path,), role="assistant"),
        ),
    )


# The first layout whose required paths are all present is used. Those with explicit roles go first.
LAYOUTS = (
    Layout(
        "messages",
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("content", "content[].text"), role_path="role", each="messages[]"
            ),
        ),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnSpec(("value",), role_path="from", each="conversations[]")),
        roles=(("human", "user"), ("gpt", "assistant"), ("bot", "assistant")),
    ),
    Layout("turn_text", (TurnSpec(("text",), role_path="role"),)),
    Layout(
        "turn_content", (TurnSpec(("content", "content[].text"), role_path="role"),)
    ),
    _single_exchange_layout("instruction_output", ("instruction", "input"), "output"),
    _single_exchange_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _single_exchange_layout("prompt_completion", ("prompt",), "completion"),
    _single_exchange_layout("prompt_response", ("prompt",), "response"),
    _single_exchange_layout("question_answer", ("question",), "answer"),
    _single_exchange_layout("question_response", ("question",), "response"),
)

_TURN_SCHEMA = (
    "conv_id long, position long, step int, role string, text string,"
    " fingerprint string, layout string"
)
_TURN_COLUMNS = [column.split()[0] for column in _TURN_SCHEMA.split(",")]


def to_struct_records(df: DataFrame, position: str | None = None) -> DataFrame:
    """Select ``conv_id`` and ``position``, and pack all other columns into a ``record`` struct.

    ``position`` names the column that orders the rows of a multi-row conversation.
    """
    fields = ", ".join(
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name not in ("conv_id", position)
    )
    return df.selectExpr(
        "bigint(conv_id)",
        f"bigint({position or 0}) AS position",
        f"struct({fields}) AS record",
    )


def to_json_records(df: DataFrame, position: str | None = None) -> DataFrame:
    """Like ``to_struct_records``, but serialize each record as JSON."""
    json_expr = "to_json(record, map('ignoreNullFields', 'false')) AS record"
    return to_struct_records(df, position).selectExpr("conv_id", "position", json_expr)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse JSON records into one row per turn.

    Each row has ``conv_id``, ``position``, ``step`` (the index within the record), ``role``,
    ``text``, and the record's ``fingerprint`` and ``layout``. Null roles and texts become empty
    strings, and duplicate records produce duplicate turns. A record that is null, is invalid JSON
    or matches no layout produces one row with a null layout, role and text, so that such records
    can be counted. Empty input returns no rows. Extra fields are ignored unless they make an
    earlier layout match; pass a single layout to prevent that. The result is checkpointed so that
    each record is parsed only once.
    """
    input_df = records.selectExpr("bigint(conv_id)", "bigint(position)", "record")
    return checkpointed(
        map_batches(input_df, partial(_convert_records, layouts), _TURN_SCHEMA)
    )


def compute_fingerprint(paths: set[str]) -> str:
    """Return an order-independent hash of the field paths."""
    return xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())


def find_layout(paths: set[str], layouts: Sequence[Layout]) -> Layout | None:
    """Return the first layout whose required paths are all in ``paths``, or None."""
    return next(
        (layout for layout in layouts if layout.required_paths() <= paths), None
    )


def iter_field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Yield the path of every field in a JSON value, omitting list indices."""
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{path}[]")


def _convert_records(layouts: Sequence[Layout], batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "record"):
        layout_cache: dict[str, Layout | None] = {}
        rows = []
        for conv_id, position, text in zip(*batch.to_pydict().values()):
            record, paths = _parse_record(text)
            fingerprint = compute_fingerprint(paths)
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = find_layout(paths, layouts)
            layout = layout_cache[fingerprint]
            turns = _extract_turns(record, layout) if layout else [(None, None)]
            rows += [
                (conv_id, position, step, *turn, fingerprint, layout and layout.name)
                for step, turn in enumerate(turns)
            ]
        if rows:
            yield dict(zip(_TURN_COLUMNS, zip(*rows)))


def _parse_record(text: str | None) -> tuple[Any, set[str]]:
    try:
        record = json.loads(text or "null")
        return record, set(iter_field_paths(record))
    except (ValueError, RecursionError):
        return None, set()


def _extract_turns(record: Any, layout: Layout) -> Iterator[tuple[str, str]]:
    for spec in layout.turns:
        for raw_turn in _get_values_at_path(record, spec.each):
            role = (
                _extract_text(raw_turn, spec.role_path) if spec.role_path else spec.role
            )
            text = _extract_text(raw_turn, *spec.text_paths)
            if text or not spec.optional:
                yield dict(layout.roles).get(role, role), text


def _extract_text(value: Any, *paths: str) -> str:
    values = (v for path in paths for v in _get_values_at_path(value, path))
    texts = (
        v if isinstance(v, str) else json.dumps(v) for v in values if _is_scalar(v)
    )
    # Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode.
    return "\n\n".join(filter(None, texts)).encode(errors="replace").decode()


def _is_scalar(value: Any) -> bool:
    return isinstance(value, (str, int, float))


def _get_values_at_path(value: Any, path: str) -> list[Any]:
    values = [value]
    for segment in filter(None, path.split(".")):
        values = [
            v.get(segment.removesuffix("[]")) for v in values if isinstance(v, dict)
        ]
        if segment.endswith("[]"):
            values = [element for v in values if isinstance(v, list) for element in v]
    return values
