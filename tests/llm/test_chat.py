"""Tests for chat layout normalization and the chat template round trip. All turns are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings, strategies

from lendfunnel.llm import queries
from lendfunnel.llm.chat_layouts import (
    Layout,
    TurnSpec,
    to_json_records,
    normalize_turns,
)
from lendfunnel.llm.chat_tables import normalize_table_turns
from lendfunnel.llm.chat_template import (
    CONTROL_STRINGS,
    conversation_digests,
    escape,
    format_conversations,
    parse,
    render,
    unescape,
)
from lendfunnel.llm.definitions import CONVERSATION_DIGESTS
from lendfunnel.llm.tables import read_table
from tests.comparing import rows
from tests.llm.corpus import plan, prose, run_duckdb_sql, table

ROWS = "conv_id long, turn long, role string, text string"
SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]
ADVERSARIAL_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from([*CONTROL_STRINGS, *"\\[]</ \né😀s", "INST]", "/s>"]),
    max_size=8,
).map("".join)
ROLE_STRATEGY = (
    strategies.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT_STRATEGY
)


def make_records_df(spark, values):
    texts = (
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    )
    records = [(n, 0, text) for n, text in enumerate(texts)]
    return table(spark, "conv_id long, position long, record string", records)


def formatted(spark, turns):
    return format_conversations(
        normalize_table_turns(table(spark, ROWS, turns), "turn")
    )


def compute_expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        conv_id,
        len(turns),
        transcript_hash,
        len(loss_text),
        loss_hash,
        len(render(turns)[0]),
    )


def test_all_layouts_normalize_to_same_turns(spark):
    multipart_messages = [
        {"role": r, "content": [{"type": "text", "text": t}]} for r, t in SAMPLE_TURNS
    ]
    records = [
        {"messages": [{"role": role, "content": text} for role, text in SAMPLE_TURNS]},
        {"messages": multipart_messages, "id": 7},
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        {"instruction": "Q", "input": "", "output": "A"},
        {"instruction": "Q", "context": None, "response": "A"},
        {"prompt": "Q", "completion": "A", "system": ""},
        {"question": "Q", "answer": "A"},
    ]
    assert rows(
        normalize_turns(make_records_df(spark, records)),
        "conv_id",
        "step",
        "role",
        "text",
    ) == [
        (n, step, *turn)
        for n in range(len(records))
        for step, turn in enumerate(SAMPLE_TURNS)
    ]


@pytest.mark.parametrize(
    "layout, columns, values",
    [
        (
            "turn_text",
            "role string, text string, prompt int, response int",
            ("user", "Q", 1, 2),
        ),
        (
            "prompt_response",
            "system string, prompt string, response long",
            ("S", "Q", 42),
        ),
        (
            "instruction_output",
            "instruction string, input string, output string",
            ("Q", "", "A"),
        ),
        (
            "speakers",
            "conversations array<struct<from: string, value: string>>",
            ([("human", "Q"), None, ("gpt", None), ("tool", "T")],),
        ),
        (
            "messages",
            "messages array<struct<role: string, content: array<struct<text: string>>>>",
            ([("user", [("a",), (None,), ("b",)]), ("assistant", None)],),
        ),
    ],
)
def test_typed_table_uses_column_expressions_and_matches_json_path(
    spark, layout, columns, values
):
    data = [(1, *values), (None, *[None] * len(values))]
    typed_df = table(spark, f"conv_id long, {columns}", data, clashing=False)
    turns_df = normalize_table_turns(typed_df)
    json_turns_df = normalize_turns(to_json_records(typed_df))
    assert (
        rows(turns_df.filter("conv_id = 1"))
        == rows(json_turns_df.filter("conv_id = 1"))
        != []
    )
    assert rows(turns_df.drop("fingerprint")) == rows(
        json_turns_df.drop("fingerprint").dropna(subset="role")
    )
    assert set(rows(turns_df, "layout")) == {(layout,)}
    assert "MapInArrow" not in plan(turns_df) and "json" not in plan(turns_df).lower()


def test_map_columns_are_fingerprinted_per_row(spark):
    chats = [(1, [{"role": "user", "content": "Q"}]), (2, [{"other": "x"}])]
    schema = "conv_id long, messages array<map<string, string>>"
    turns_df = normalize_table_turns(table(spark, schema, chats, clashing=False))
    assert rows(turns_df, "conv_id", "role", "text") == [
        (1, "user", "Q"),
        (2, None, None),
    ]


def test_fingerprint_depends_on_paths_not_key_order_or_values(spark):
    records = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {"b": 3}]},
        {"a": {"b": 1}, "c": 2},
    ]
    turns_df = normalize_turns(make_records_df(spark, records))
    baseline, same_paths, different_paths = dict(
        rows(turns_df, "conv_id", "fingerprint")
    ).values()
    assert baseline == same_paths != different_paths


def test_supports_custom_declarative_layout(spark):
    turn_specs = (
        TurnSpec(("ask.title", "ask.body"), role="user"),
        TurnSpec(("text",), role="assistant", each="replies[]"),
    )
    record = {
        "ask": {"title": "T", "body": 2},
        "replies": [{"text": "x"}, {"text": None}],
    }
    turns_df = normalize_turns(
        make_records_df(spark, [record]), [Layout("forum", turn_specs)]
    )
    assert rows(turns_df, "step", "role", "text") == [
        (0, "user", "T\n\n2"),
        (1, "assistant", "x"),
        (2, "assistant", ""),
    ]


def test_unrecognised_records_are_reported_and_not_formatted(spark):
    # The truncated JSON record is intentionally malformed.
    turns_df = normalize_turns(
        make_records_df(spark, [None, '{"prompt": "cut', "[" * 10**5, {"prompt": "Q"}])
    )
    assert rows(turns_df, "conv_id", "layout") == [(n, None) for n in range(4)]
    assert rows(format_conversations(turns_df)) == []


def test_template_renders_known_example_and_rejects_unclosed_turn():
    assert render([("user", "a[INST]\\"), ("assistant", "</s>"), ("tool", "")]) == (
        r"[INST] a[\INST]\\ [/INST][ANSWER] <\/s></s>[ROLE] tool [SAYS]  [/ROLE]",
        [(34, 39)],
    )
    with pytest.raises(ValueError):
        list(parse("[INST] never closed"))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.tuples(ROLE_STRATEGY, ADVERSARIAL_TEXT_STRATEGY)))
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    text, spans = render(turns)
    assert list(parse(text)) == turns
    answers = [content for role, content in turns if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in spans] == answers
    assert not any(
        control in escape(content)
        for _, content in turns
        for control in CONTROL_STRINGS
    )


def test_edge_case_rows(spark):
    long_text = prose(1, 300_000)
    turns = [(1, None, "assistant", "last"), (1, 2, "user", "b"), (1, 2, "user", "a")]
    turns += [(1, 0, None, None), *[(None, 5, "assistant", long_text)] * 2]
    assert rows(conversation_digests(formatted(spark, turns))) == [
        compute_expected_digests(
            1, [("", ""), ("user", "a"), ("user", "b"), ("assistant", "last")]
        ),
        compute_expected_digests(None, [("assistant", long_text)] * 2),
    ]
    assert rows(conversation_digests(formatted(spark, []))) == []


def test_long_conversation_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = [(SAMPLE_TURNS[n % 2][0], str(n)) for n in range(5000)]
    parts_df = formatted(session, [(7, n, *turn) for n, turn in enumerate(turns)])
    assert parts_df.count() > 4
    assert rows(conversation_digests(parts_df)) == [compute_expected_digests(7, turns)]


def test_sample_conversations_match_duckdb(spark, sample_dir):
    conversations_df = read_table(spark, sample_dir, "conversations")
    digests_df = queries.chat_digests(spark, sample_dir).drop("formatted_chars")
    assert rows(digests_df) == run_duckdb_sql(
        CONVERSATION_DIGESTS, conversations=conversations_df
    )
