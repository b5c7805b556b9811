"""Tests for the lending universe business rules, using small, hand-verifiable datasets."""

from lendfunnel.plans import queries
from lendfunnel.plans.datasets import Datasets
from tests.building import (
    make_cardholder,
    credit,
    day,
    make_debt_snapshot,
    offer,
    make_purchase,
    rate,
    sellers,
    make_offer_version,
)
from tests.comparing import rows

UNIVERSE_TOTAL_COLUMNS = ("all_offered", "all_originated", "all_credit_usd")


def test_long_term_offer_requires_recent_debt_snapshot(spark, sources):
    snapshot_dates = {1: "01-27", 2: "01-28", 3: "03-31", 4: "04-01"}
    source_dir = sources(
        offers=[offer(cust_id, "03-31", cust_id=cust_id) for cust_id in snapshot_dates],
        debt_history=[
            make_debt_snapshot(date, 0, cust_id)
            for cust_id, date in snapshot_dates.items()
        ],
    )
    assert rows(queries.offer_debt_asof(spark, source_dir), "cust_id") == [(2,), (3,)]


def test_renewal_amount_is_net_of_outstanding_debt(spark, sources):
    balances = {1: 400, 2: None, 3: 1500}
    source_dir = sources(
        **sellers(*balances),
        offers=[
            offer(c, "03-15", cust_id=c, category="early Renewal") for c in balances
        ],
        debt_history=[
            make_debt_snapshot("03-01", balance, c) for c, balance in balances.items()
        ],
        fx_rates=[rate("03-15", 4), rate("03-15", 5, site="sa ")],
    )
    usd_amounts = rows(
        queries.long_term_offers(spark, source_dir), "cust_id", "amount_usd"
    )
    assert usd_amounts == [(1, 120), (2, 200), (3, -100)]


def test_cross_site_eligibility_applies_to_universe_but_not_funnel(spark, sources):
    source_dir = sources(
        **sellers(1, site="SB"),
        offers=[offer(1, "03-15")],
        debt_history=[make_debt_snapshot("03-01", 0)],
    )
    assert rows(queries.offer_outcomes(spark, source_dir)) == []
    assert rows(queries.long_term_offers(spark, source_dir), "site") == [("SA",)]


def test_express_offer_counts_in_every_month_with_an_active_day(spark, sources):
    versions = [
        make_offer_version(1, "01-31", "03-01"),
        make_offer_version(2, "01-01", "01-20", cust_id=2),
        make_offer_version(3, "02-20", "02-10", cust_id=2),
        make_offer_version(4, "02-20", None, cust_id=2),
    ]
    source_dir = sources(
        **sellers(1, 2), offer_versions=versions, fx_rates=[rate("01-30", 8)]
    )
    assert rows(
        queries.express_offers(spark, source_dir), "offer_id", "month", "amount_usd"
    ) == [
        (1, day("01-01"), 125),
        (1, day("02-01"), 125),
        (1, day("03-01"), 125),
    ]


def test_purchase_counts_once_per_eligible_account(spark, sources):
    source_dir = sources(
        **sellers(1),
        entities=[make_cardholder("01-05", "02-05", "2024-01-01")],
        card_purchases=[make_purchase("03-10", 100)],
        fx_rates=[rate("03-10", 5)],
    )
    assert rows(
        queries.card_originations(spark, source_dir), "purchasers", "purchase_usd"
    ) == [(1, 40)]


def test_sum_of_repeating_decimals_rounds_half_up(spark, sources):
    source_dir = sources(
        **sellers(1),
        entities=[make_cardholder("01-05")],
        card_purchases=[
            make_purchase("03-10", 1),
            make_purchase("03-10", 1),
            make_purchase("03-11", -1),
        ],
        fx_rates=[rate("03-10", 3), rate("03-11", 6)],
    )
    assert rows(queries.card_originations(spark, source_dir), "purchase_usd") == [(1,)]


def test_loan_and_purchase_count_as_two_originations_without_valid_fx_rate(
    spark, sources
):
    source_dir = sources(
        **sellers(1),
        entities=[make_cardholder("01-05")],
        card_purchases=[make_purchase("03-10", 100)],
        credits=[credit(1, "03-12", 70)],
        fx_rates=[rate("03-09", 5), rate("03-10", 0)],
    )
    assert rows(queries.universe_cube(spark, source_dir), *UNIVERSE_TOTAL_COLUMNS) == [
        (0, 2, 70)
    ]


def test_consumer_offer_is_active_until_closed_or_expired(spark, sources):
    def make_consumer_offer(offer_id, offer_date, expiry_date, **overrides):
        return offer(
            offer_id,
            offer_date,
            product="consumer",
            expiry_date=day(expiry_date),
            **overrides,
        )

    offers = [
        make_consumer_offer(1, "2025-12-05", "03-01"),
        make_consumer_offer(
            2, "2025-12-06", "06-30", status="CLOSED", finished_date=day("01-21")
        ),
        make_consumer_offer(3, "2025-12-07", "06-30", status="CLOSED"),
        make_consumer_offer(4, "2025-12-07", "06-30", site="SD"),
        make_consumer_offer(5, "02-01", "06-30"),
    ]
    source_dir = sources(**sellers(1, site="SX", months=[202512]), offers=offers)
    assert rows(
        queries.consumer_intervals(spark, source_dir), "offer_id", "end_date"
    ) == [
        (1, day("03-01")),
        (2, day("01-21")),
        (3, None),
    ]
    assert rows(queries.consumer_offers(spark, source_dir), "month", "offer_id") == [
        (day("01-01"), 2),
        (day("02-01"), 1),
        (day("03-01"), 1),
    ]


def test_loans_and_purchases_are_rounded_separately_and_count_seller_twice(
    spark, sources
):
    source_dir = sources(
        **sellers(1),
        entities=[make_cardholder("01-10")],
        credits=[credit(1, "02-10", 10.5)],
        card_purchases=[make_purchase("02-10", 1)],
        fx_rates=[rate("02-10", 2)],
    )
    assert rows(queries.universe_originations(spark, source_dir)) == [
        ("SA", day("02-01"), 2, 12)
    ]


def test_shared_snapshot_aggregation_preserves_eligibility_rules(spark, sources):
    tables = sellers(1, 2, 2, None, months=[202512, 202603, 202613])
    for cust_id, seller_site, online_site in (
        (3, "SA", "SB"),
        (4, None, None),
        (5, "SX", "SX"),
    ):
        march_kwargs = {"months": [202603], "segment": None}
        tables["seller_segments"] += sellers(cust_id, site=seller_site, **march_kwargs)[
            "seller_segments"
        ]
        tables["seller_units"] += sellers(cust_id, site=online_site, **march_kwargs)[
            "seller_units"
        ]
    baseline = Datasets.open(spark, sources(**tables))

    for datasets in baseline, baseline.with_one_seller_count():
        march_rows = rows(
            datasets.sellers_ever.filter("month = '2026-03-01'"), "cust_id", "pairs"
        )
        assert march_rows == [(1, 1), (2, 4), (5, 1)]
        assert rows(datasets.campaign_sellers, "cust_id", "pairs") == [(1, 1), (2, 4)]
        assert rows(datasets.sellers_across_sites) == [
            (n, day("03-01")) for n in range(1, 6)
        ]
