r"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A conversation is rendered as::

    [SYSTEM] be brief [/SYSTEM][INST] a question [/INST][ANSWER] an answer</s>

Any other role is rendered as ``[ROLE] tool [SAYS] its text [/ROLE]``. Within roles and texts,
backslashes are doubled and control strings are escaped with a backslash after their first
character, as in ``[\INST]``. This keeps a tokenizer from mistaking content for a control string,
and unescaping restores the original exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from lendfunnel.llm.tasks import Batches, Columns, split_batches, map_batches

TRAINED_ROLE = "assistant"
# Opening and closing delimiters around a turn's text, by role.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM] ", " [/SYSTEM]"),
    "user": ("[INST] ", " [/INST]"),
    TRAINED_ROLE: ("[ANSWER] ", "</s>"),
}
_ROLE, _SAYS, _ROLE_END = "[ROLE] ", " [SAYS] ", " [/ROLE]"
CONTROL_STRINGS = (
    "<s>",
    *(
        marker.strip()
        for delimiters in ROLE_DELIMITERS.values()
        for marker in delimiters
    ),
    *map(str.strip, (_ROLE, _SAYS, _ROLE_END)),
)

_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_PART_SCHEMA = (
    "conv_id long, part long, whole boolean,"
    " text string, loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = (
    "digest struct<n_turns: long, turns_sha256: string,"
    " loss_chars: long, loss_sha256: string, formatted_chars: long>"
)

Turn = tuple[str, str]
Span = tuple[int, int]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render canonical turns as rows of ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Loss spans are code point offsets that cover exactly the assistant's text. A conversation is the
    concatenation of its parts in ascending order, and a turn is never split across parts. Most
    conversations are a single part flagged as ``whole``, but turns are range-partitioned, so an
    arbitrarily long conversation can be spread across tasks.

    Turns are ordered by position (nulls last), then by step, role and text. Duplicate turns are
    kept, null ids are grouped as one conversation, and rows from unrecognised records are dropped.
    Empty input returns no rows, and other columns are never read.
    """
    sort_keys = [asc_nulls_last(name) for name in ("conv_id", "position", "step")]
    sorted_turns = (
        turns.filter("role IS NOT NULL")
        .selectExpr("conv_id", "position", "step", "role", "coalesce(text, '') AS text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "role", "text")
    )
    return map_batches(
        sorted_turns.select("conv_id", "role", "text"), _render_parts, _PART_SCHEMA
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests of their content.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. The loss columns
    cover the unescaped text within the loss spans. Conversations flagged as ``whole`` are hashed
    before the shuffle; only the text of the others is shuffled, then streamed one part at a time.
    """
    parts = formatted.select("conv_id", "part", "whole", "text", "loss_spans")
    partial_digests = map_batches(
        parts, _digest_complete_conversations, f"{_PART_SCHEMA}, {_DIGEST_SCHEMA}"
    )
    sorted_parts = partial_digests.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    digests = map_batches(
        sorted_parts, _digest_split_conversations, f"conv_id long, {_DIGEST_SCHEMA}"
    )
    return digests.select("conv_id", "digest.*")


def escape(text: str) -> str:
    """Escape backslashes and control strings in ``text``."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Restore text that was escaped with ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render(turns: Iterable[Turn]) -> tuple[str, list[Span]]:
    """Return the rendered text of the turns and its loss spans."""
    rendered_turns, spans, offset = [], [], 0
    for role, text in turns:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            f"{_ROLE}{escape(role)}{_SAYS}",
            _ROLE_END,
        )
        rendered_turns.append(f"{opening}{escape(text)}{closing}")
        if role == TRAINED_ROLE:
            spans.append(
                (offset + len(opening), offset + len(rendered_turns[-1]) - len(closing))
            )
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), spans


def parse(text: str) -> Iterator[Turn]:
    """Parse the output of ``render`` back into turns. Raises ``ValueError`` on malformed text."""
    position = 0

    def read_delimited(opening: str, closing: str) -> str:
        nonlocal position
        if not text.startswith(opening, position):
            raise ValueError(f"no turn begins at {position}")
        start = position + len(opening)
        end = text.index(closing, start)
        position = end + len(closing)
        return unescape(text[start:end])

    while position < len(text):
        role = next(
            (
                r
                for r, delimiters in ROLE_DELIMITERS.items()
                if text.startswith(delimiters[0], position)
            ),
            None,
        )
        if role:
            yield role, read_delimited(*ROLE_DELIMITERS[role])
        else:
            yield read_delimited(_ROLE, _SAYS), read_delimited("", _ROLE_END)


def _render_parts(batches: Batches) -> Iterator[Columns]:
    for part_id, batch in enumerate(
        split_batches(batches), start=TaskContext.get().partitionId() << 32
    ):
        conversations = groupby(zip(*batch.to_pydict().values()), key=itemgetter(0))
        rows = [
            (conv_id, *render(turn[1:] for turn in turns))
            for conv_id, turns in conversations
        ]
        yield dict(zip(("conv_id", "text", "loss_spans"), zip(*rows))) | {
            "part": [part_id] * len(rows),
            "whole": [0 < i < len(rows) - 1 for i in range(len(rows))],
        }


def _digest_complete_conversations(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        yield _rows_to_columns(
            (
                part | {"digest": _compute_digest([part]), "text": "", "loss_spans": []}
                if part["whole"]
                else part | {"digest": None}
            )
            for part in batch.to_pylist()
        )


def _digest_split_conversations(batches: Batches) -> Iterator[Columns]:
    def iter_digests() -> Iterator[dict]:
        parts = (part for batch in split_batches(batches) for part in batch.to_pylist())
        for conv_id, group in groupby(parts, key=itemgetter("conv_id")):
            first = next(group)
            yield {
                "conv_id": conv_id,
                "digest": first["digest"] or _compute_digest(chain([first], group)),
            }

    digests = iter_digests()
    while rows := list(islice(digests, 10_000)):
        yield _rows_to_columns(rows)


def _rows_to_columns(rows: Iterable[dict]) -> Columns:
    rows = list(rows)
    return {name: [row[name] for row in rows] for name in rows[0]}


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
