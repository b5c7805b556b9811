"""Test scalar SQL expressions against pure Python reference implementations."""

import json
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from lendfunnel import CAMPAIGN
from lendfunnel.functions import dates, daysets, depth, labels, money, payloads, ratios
from lendfunnel.functions.expressions import literal
from lendfunnel.jobs.tracking import decode_payloads
from tests.building import LINE_PAYLOAD
from tests.messy import EDGE_CASE_PAYLOADS


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(schema, inputs, *expressions):
        results = (
            spark.createDataFrame(inputs, schema).selectExpr(*expressions).collect()
        )
        return [row[0] if len(row) == 1 else tuple(row) for row in results]

    return evaluate_expressions


def round_half_away_from_zero(value, digits):
    scaled = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return Fraction(scaled if value >= 0 else -scaled, 10**digits)


def generate_corrupted_payloads():
    """Return synthetic seed payloads plus copies with a character randomly deleted, inserted or replaced."""
    rng = random.Random(3)
    seed_payloads = [
        *EDGE_CASE_PAYLOADS,
        LINE_PAYLOAD,
        '{"component_id":"credit_card"},null]}',
        '{"component_id":"credit_card"},null],"x":[1',
        '{}],"items":[{},{"component_id":"credit_card"}',
        '{"credit_line":{"product":"long_term"}},null]}',
        '{"a":"x","n":10,"component_id":"credit_card","z":0}',
        '{"component_id":"credit_card","component_id":"news"}',
        '{"component_id":"credit_card"' + ',"k":"v"' * 20_000 + "}",
    ]
    fuzzed_payloads = list(seed_payloads)
    for _ in range(6000):
        text = rng.choice(seed_payloads[:-1])
        position = rng.randint(0, len(text))
        inserted_char = rng.choice(["", *"{}[],:\"'\\ \n\t0x"])
        fuzzed_payloads.append(
            text[:position] + inserted_char + text[position + rng.randrange(2) :]
        )
    return fuzzed_payloads


def parse_json_or_none(payload):
    try:
        return json.loads(payload)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "key, text", [("component_id", "credit_card"), ("credit_line.product", "long_term")]
)
def test_payload_matches_agrees_with_strict_json_parser(evaluate, key, text):
    def is_expected_match(payload):
        value = parse_json_or_none(payload)
        for field in key.split("."):
            value = value.get(field) if isinstance(value, dict) else None
        return value == text

    texts = generate_corrupted_payloads()
    results = evaluate(
        "p string", [(p,) for p in texts], payloads.payload_matches("p", key, text)
    )
    assert [
        p
        for p, is_match in zip(texts, results)
        if bool(is_match) != is_expected_match(p)
    ] == []
    assert any(results)


def test_extract_json_object_accepts_only_well_formed_objects(evaluate):
    texts = generate_corrupted_payloads()
    parsed_expr = payloads.parsed("p", "STRUCT<component_id: STRING>", "component_id")
    object_expr = payloads.extract_json_object(parsed_expr, "component_id")
    results = evaluate("p string", [(p,) for p in texts], f"{object_expr} IS NOT NULL")
    assert [
        p
        for p, is_object in zip(texts, results)
        if is_object != isinstance(parse_json_or_none(p), dict)
    ] == []


def test_decode_payloads_agrees_with_strict_json_parser(spark):
    texts = [
        *generate_corrupted_payloads(),
        '{"component_id":""}',
        '{"a":1}',
        '{"a":1,"component_id":"b"}',
    ]
    decoded_df = decode_payloads(
        spark.createDataFrame([(p,) for p in texts], "event_data string")
    )
    for row in decoded_df.collect():
        parsed_json = parse_json_or_none(row.event_data)
        assert row.is_object == isinstance(parsed_json, dict), row.event_data
        expected_component_id = (
            parsed_json.get("component_id") if row.is_object else None
        )
        assert row.component_id == expected_component_id, row.event_data


def test_ratios_round_half_away_from_zero(evaluate):
    pairs = [
        (n, d)
        for n in (*range(-30, 31), 10**17 + 1)
        for d in (-4, 0, 2, 3, 16, 80, 2000)
    ]
    results = evaluate(
        "n long, d long",
        pairs,
        ratios.percent("n", "d", 1, None),
        ratios.average_ticket("n", "d"),
    )
    assert results == [
        (
            (
                float(round_half_away_from_zero(Fraction(100 * n, d), 1)),
                round_half_away_from_zero(Fraction(n, d), 0),
            )
            if d > 0
            else (None, 0)
        )
        for n, d in pairs
    ]


def test_multiply_usd_preserves_decimal_precision(evaluate):
    cases = [
        (Decimal(a), Decimal(3), n) for a in ("100.00", "-0.01") for n in (1, 7, 10**6)
    ]
    results = evaluate(
        "amount decimal(18,2), rate decimal(18,6), n long",
        cases,
        money.multiply_usd(money.to_usd("amount", "rate"), "n"),
    )
    for (amount, rate, n), usd in zip(cases, results):
        assert abs(Fraction(usd) - Fraction(amount) * n / Fraction(rate)) < n * 1e-14


def test_depth_rank_preserves_order_and_round_trips(evaluate):
    paths = sorted(
        {path for pages in CAMPAIGN.application_paths.values() for path in pages}
    )
    steps = [None, -(2**31), -1, 0, 5, 2**31 - 1]
    visits_ascending = [
        (step, path) for step in steps for path in (None, *reversed(paths))
    ]
    rank_expr = f"({depth.depth_rank('s', 'p', CAMPAIGN)})"
    results = evaluate(
        "s int, p string",
        visits_ascending,
        rank_expr,
        *depth.decode_depth_rank(rank_expr, CAMPAIGN),
    )
    assert [row[1:] for row in results] == visits_ascending
    assert [row[0] for row in results] == sorted({row[0] for row in results})


def test_day_set_filters_accept_cutoff_in_any_month(evaluate):
    march = date(2026, 3, 1)
    active_days = [march + timedelta(offset) for offset in (0, 9, 30)]
    cutoffs = [march + timedelta(offset) for offset in range(-70, 71)]
    results = evaluate(
        "days long, month date, cut date",
        [(1 | 1 << 9 | 1 << 30, march, cutoff) for cutoff in cutoffs],
        daysets.earliest_day(daysets.days_on_or_after("days", "month", "cut"), "month"),
        f"bit_count({daysets.days_before('days', 'month', 'cut')})",
    )
    assert results == [
        (
            min((d for d in active_days if d >= cutoff), default=None),
            sum(d < cutoff for d in active_days),
        )
        for cutoff in cutoffs
    ]


def test_month_id_converts_to_date_and_name(evaluate):
    month_expr = dates.month_from_id("n")
    results = evaluate(
        "n int", [(202512,), (202613,), (0,)], month_expr, labels.month_name(month_expr)
    )
    assert results == [(date(2025, 12, 1), "Diciembre"), (None, "?"), (None, "?")]


def test_literal_escapes_special_characters(spark):
    texts = [
        "it's",
        "back\\slash",
        "\\'",
        '"',
        "a\nb",
        "%_",
        "ñ✓",
        "",
        "${spark.app.name}",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
