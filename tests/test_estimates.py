"""Test sketch estimates against exact results, and the Markov model against an iterative reference."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise, product

import pytest

from lendfunnel import CAMPAIGN
from lendfunnel.analysis import queries, sketches
from tests.building import click, credit, offer
from tests.comparing import query_definition_rows, rows


@pytest.fixture(params=["messy_dir", "large_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_within_tolerance(spark, folder):
    exact_audiences = defaultdict(lambda: (set(), set()))
    for event_index, definition_name in enumerate(("view_events", "click_events")):
        for cust_id, site, month in query_definition_rows(
            definition_name, folder, "cust_id, site, month"
        ):
            for key in product((site, "ALL"), (f"{month:%Y-%m}", "ALL")):
                exact_audiences[key][event_index].add(cust_id)
    estimates = {row[:2]: row[2:] for row in rows(queries.approx_reach(spark, folder))}
    assert estimates.keys() == exact_audiences.keys()
    for key, estimated_counts in estimates.items():
        for estimate, audience in zip(estimated_counts, exact_audiences[key]):
            assert estimate == pytest.approx(len(audience), rel=0.03)


def test_approx_overlap_is_within_tolerance(spark, folder):
    clickers = defaultdict(set)
    for cust_id, *key in query_definition_rows(
        "click_days", folder, "cust_id, site, product"
    ):
        clickers[tuple(key)].add(cust_id)
    results = rows(queries.approx_audience_overlap(spark, folder))
    assert len({row[:3] for row in results}) == 24
    for site, product_a, product_b, approx_union, approx_intersection in results:
        exact_union = len(clickers[site, product_a] | clickers[site, product_b])
        assert (
            product_a < product_b
            and abs(approx_union - exact_union) <= 0.03 * exact_union
        )
        assert (
            abs(
                approx_intersection
                - len(clickers[site, product_a] & clickers[site, product_b])
            )
            <= 0.03 * exact_union
        )


def test_approx_overlap_is_within_tolerance_beyond_sketch_capacity(spark):
    def make_clicks(start, end, product_name):
        return spark.range(start, end).selectExpr(
            "id AS cust_id",
            "'SA' AS site",
            "'click' AS kind",
            f"'{product_name}' AS product",
        )

    events_df = make_clicks(0, 300_000, "express").union(
        make_clicks(200_000, 400_000, "fixed_term")
    )
    _, _, _, approx_union, approx_intersection = rows(
        sketches.estimate_clicker_overlap(events_df, CAMPAIGN)
    )[0]
    assert (approx_union, approx_intersection) == pytest.approx(
        (400_000, 100_000), abs=12_000
    )


def test_approx_quantiles_are_within_rank_error(spark, folder):
    amounts = defaultdict(list)
    for kind, definition_name in (
        ("offer", "offer_base"),
        ("credit", "promoted_credits"),
    ):
        for site, product_name, amount in query_definition_rows(
            definition_name, folder, "site, product, amount_usd"
        ):
            if amount is not None:
                amounts[kind, site, product_name].append(amount)
    results = rows(queries.approx_ticket_quantiles(spark, folder))
    assert len(results) == 6 * len(amounts)
    for *key, percentile, n, amount in results:
        sorted_amounts = sorted(amounts[tuple(key)])
        min_rank = max(math.floor((percentile - 0.1) * n / 100), 1)
        assert n == len(sorted_amounts)
        assert (
            amount
            in sorted_amounts[min_rank - 1 : math.ceil((percentile + 0.1) * n / 100)]
        )


def compute_conversion_probability(transitions, removed_state=None):
    state_probs, conversion_prob = {"start": 1.0}, 0.0
    while sum(state_probs.values()) > 1e-14:
        next_probs = Counter()
        for state, prob in state_probs.items():
            for next_state, count in transitions[state].items():
                next_probs[next_state] += prob * count / transitions[state].total()
        conversion_prob += next_probs["won"]
        state_probs = {
            state: next_probs[state]
            for state in next_probs.keys() - {"won", "lost", removed_state}
        }
    return conversion_prob


def test_removal_effect_matches_reference_implementation(spark, folder):
    conversion_dates, journeys = {}, defaultdict(list)
    for *seller_key, created_date in query_definition_rows(
        "promoted_credits", folder, "cust_id, site, created_date"
    ):
        conversion_dates.setdefault(tuple(seller_key), created_date)
    for *key, click_date, product_name in query_definition_rows(
        "click_days", folder, "cust_id, site, click_date, product"
    ):
        if click_date <= conversion_dates.get(tuple(key), click_date):
            journeys[tuple(key)].append(product_name)
    transitions_by_site = defaultdict(lambda: defaultdict(Counter))
    for seller_key, products in journeys.items():
        for state, next_state in pairwise(
            ["start", *products, "won" if seller_key in conversion_dates else "lost"]
        ):
            transitions_by_site[seller_key[1]][state][next_state] += 1

    results = rows(queries.card_removal_effect(spark, folder))
    assert len(results) == sum(
        len(transitions) - 1 for transitions in transitions_by_site.values()
    )
    for site, product_name, *metrics in results:
        baseline_prob = compute_conversion_probability(transitions_by_site[site])
        removal_prob = compute_conversion_probability(
            transitions_by_site[site], product_name
        )
        assert metrics == pytest.approx(
            [baseline_prob, removal_prob, 1 - removal_prob / baseline_prob], abs=1e-10
        )


def test_removal_effect_matches_hand_computed_values(spark, sources):
    clicks = [
        click("02-01"),
        click("02-02", "express"),
        click("02-09", "sales_pct"),
        click("02-01", cust_id=2),
        click("02-01", site="SB"),
    ]
    data_dir = sources(card_clicks=clicks, credits=[credit(1, "02-02")])
    assert rows(queries.card_removal_effect(spark, data_dir)) == [
        ("SA", "express", 0.5, 0.0, 1.0),
        ("SA", "fixed_term", 0.5, 0.0, 1.0),
        ("SB", "fixed_term", 0.0, 0.0, None),
    ]


def test_quantiles_preserve_eighteen_digit_precision(spark, sources):
    amount = Decimal("1234567890123456.78")
    quantiles_df = queries.approx_ticket_quantiles(
        spark, sources(offers=[offer(1, "02-10", amount)])
    )
    assert rows(quantiles_df, "amount_usd") == [(amount,)] * 6
