"""Boundary tests for the analysis queries, using inputs small enough to verify by hand."""

import math
from datetime import timedelta

import pytest

from lendfunnel.analysis import queries
from tests.building import (
    click,
    credit,
    day,
    parse_date_at_noon,
    offer,
    make_purchase,
    rate,
    sellers,
    touches,
    view,
    visit,
)
from tests.comparing import rows

SIMULATION = "/fixed_term/simulation"
ACCEPT = "/fixed_term/accept"


def test_stalled_applications_include_only_open_offers(spark, sources):
    overrides = [
        {},
        {"finished_date": day("06-16")},
        {"finished_date": day("06-15")},
        {"expiry_date": day("06-14")},
        {"status": "CANCELLED"},
        {"status": "CLOSED"},
        {},
    ]
    cust_ids = range(len(overrides))
    data_dir = sources(
        **sellers(*cust_ids),
        offers=[
            offer(n, "05-30", cust_id=n, expiry_date=day("06-15")) | overrides[n]
            for n in cust_ids
        ],
        card_clicks=[click("06-02", cust_id=n) for n in cust_ids],
        nav_steps=[visit("06-02", 3, SIMULATION, cust_id=str(n)) for n in cust_ids],
        credits=[credit(1, "06-15", offer_id=6, cust_id=6)],
    )
    assert rows(
        queries.stalled_applications(spark, data_dir), "offer_id", "month", "step"
    ) == [
        (0, day("05-01"), 3),
        (1, day("05-01"), 3),
    ]


def test_stalled_applications_ignore_activity_before_offer(spark, sources):
    data_dir = sources(
        **sellers(1, 2, 3),
        offers=[
            offer(n, "05-20", cust_id=n, expiry_date=day("07-01")) for n in (1, 2, 3)
        ],
        card_clicks=[
            click("05-20"),
            click("05-19", cust_id=2),
            click("05-20", cust_id=3),
        ],
        nav_steps=[
            visit("05-19", 4, ACCEPT),
            visit("05-20", 3, SIMULATION),
            visit("05-20", 3, SIMULATION, cust_id="2"),
            visit("05-19", 3, SIMULATION, cust_id="3"),
        ],
    )
    stalled_df = queries.stalled_applications(spark, data_dir)
    assert rows(stalled_df, "offer_id", "step", "path") == [(1, 3, SIMULATION)]


@pytest.fixture
def around_the_window(sources):
    """Create touches on 10 and 12 February, and credits before, within and just after their attribution windows."""
    credit_dates = ["02-09", "02-12", "02-17", "02-18"]
    return sources(
        **touches("02-10", "02-12"),
        credits=[credit(*args) for args in enumerate(credit_dates)],
    )


def test_last_touch_window_bounds_are_inclusive(spark, around_the_window):
    result_df = queries.last_touch_attribution(spark, around_the_window)
    columns = [
        "credit_id",
        "last_touch_date",
        "lag_days",
        "window_touches",
        "attributed",
    ]
    assert rows(result_df, *columns) == [
        (0, None, None, 0, False),
        (1, day("02-12"), 0, 2, True),
        (2, day("02-12"), 5, 1, True),
        (3, day("02-12"), 6, 0, False),
    ]


def test_window_sweep_counts_credit_once_per_window_covering_its_lag(
    spark, around_the_window
):
    result_df = queries.attribution_window_sweep(spark, around_the_window)
    attributed_counts = [1] * 5 + [2] + [3] * 25
    assert rows(
        result_df, "window_days", "all_credits", "attributed", "borrowers", "credit_usd"
    ) == [
        (days, 4, count, 1, 100 * count) for days, count in enumerate(attributed_counts)
    ]


def test_leakage_assigns_first_matching_reason_to_each_credit(spark, sources):
    data_dir = sources(
        **sellers(1),
        tracks=[view("02-10")],
        card_clicks=[click("02-10"), click("02-20")],
        offers=[offer(1, "02-02"), offer(2, "02-01"), offer(3, "02-01", cust_id=2)],
        credits=[
            credit(1, "02-16", 1),
            credit(2, "02-20", 2),
            credit(3, "02-15", 3, offer_id=9),
            credit(4, "02-15", 4, offer_id=2),
            credit(5, "02-15", 5, offer_id=3),
            credit(6, "02-15", 6),
        ],
    )
    assert rows(
        queries.attribution_leakage(spark, data_dir), "credit_usd", "outcome"
    ) == [
        (1, "no_click"),
        (2, "no_view"),
        (3, "unknown_offer"),
        (4, "offer_not_kept"),
        (5, "seller_ineligible"),
        (6, "counted"),
    ]


def test_cross_product_conversion_counts_credit_once_per_clicked_product(
    spark, sources
):
    logs = touches("02-10", "02-11")
    logs["card_clicks"].append(click("02-10", "express"))
    credits = [
        credit(1, "02-15", product="vehicle"),
        credit(2, "02-16", product="vehicle"),
    ]
    data_dir = sources(**logs, credits=[*credits, credit(3, "02-15", product=None)])
    assert rows(queries.cross_product_conversion(spark, data_dir)) == [
        ("SA", "express", "vehicle", 1, 1, 100),
        ("SA", "fixed_term", "vehicle", 2, 1, 200),
    ]


def test_ordered_funnel_stops_at_out_of_order_stage(spark, sources):
    cust_ids = (1, 2, 3)
    data_dir = sources(
        **sellers(*cust_ids),
        offers=[offer(n, "02-27", cust_id=n) for n in cust_ids],
        tracks=[view("02-28", n) for n in cust_ids],
        card_clicks=[
            click("02-28"),
            click("02-27", cust_id=2),
            click("03-01", cust_id=3),
        ],
        nav_steps=[visit("03-02", 4, ACCEPT, cust_id=str(n)) for n in cust_ids],
        credits=[
            credit(n, "03-01" if n == 3 else "03-02", offer_id=n) for n in cust_ids
        ],
    )
    assert rows(queries.ordered_funnel(spark, data_dir)) == [
        ("SA", day("02-01"), "fixed_term", 3, 3, 2, 2, 2, 1)
    ]


def test_subtotals_count_distinct_sellers(spark, sources):
    offers = [
        offer(1, "02-02"),
        offer(2, "03-02"),
        offer(3, "03-02", product="express"),
    ]
    data_dir = sources(
        **sellers(1), **touches("02-10"), offers=offers, credits=[credit(1, "02-11")]
    )
    subtotals_df = queries.unique_seller_funnel(spark, data_dir)
    result_df = subtotals_df.filter("site = 'ALL' AND product != 'fixed_term'")
    assert rows(result_df, "month", "product", "offered", "clicks", "originated") == [
        ("2026-02", "ALL", 1, 1, 1),
        ("2026-03", "ALL", 1, 1, 0),
        ("2026-03", "express", 1, 0, 0),
        ("ALL", "ALL", 1, 1, 1),
        ("ALL", "express", 1, 0, 0),
    ]


def test_cohort_maturity_counts_offers_only_at_observed_ages(spark, sources):
    data_dir = sources(
        **sellers(1, 2),
        **touches("06-12"),
        offers=[offer(1, "06-13"), offer(2, "06-14", cust_id=2)],
        credits=[credit(1, "06-12"), credit(2, "06-14")],
    )
    result_df = queries.cohort_maturity(spark, data_dir)
    assert rows(result_df, "age_days", "observed", "converted", "cvr") == [
        (0, 2, 0, 0),
        (1, 2, 1, 50),
        (2, 1, 1, 100),
    ]


def test_newer_offer_restates_cohort_downwards(spark, sources):
    offers = [offer(1, "05-02"), offer(2, "05-16")]
    data_dir = sources(
        **sellers(1), **touches("05-10"), offers=offers, credits=[credit(1, "05-15")]
    )
    result_df = queries.cohort_restatement(spark, data_dir)
    assert rows(result_df, "measure", "value_before", "value_after", "delta") == [
        ("clicks", 1, 1, 0),
        ("credit_usd", 100, 0, -100),
        ("offered", 1, 1, 0),
        ("originated", 1, 0, -1),
        ("views", 1, 1, 0),
    ]


def test_cube_reconciliation_reports_mismatch_for_mixed_first_credit_flags(
    spark, sources
):
    data_dir = sources(
        **sellers(1),
        **touches("03-10"),
        nav_steps=[visit("03-10", 3, SIMULATION)],
        offers=[offer(1, "02-02")],
        credits=[credit(1, "03-11"), credit(2, "03-11", first_credit=0)],
    )
    assert rows(queries.cube_reconciliation(spark, data_dir)) == [
        ("SA", day("02-01"), "fixed_term", 1, 2, 0, 2, 1, 2, 100, 200, False)
    ]


def test_offer_amount_inflation_is_split_between_snapshot_and_credit_fan_out(
    spark, sources
):
    credits = [credit(n, "02-11", n) for n in (1, 2, 3)]
    tables = sellers(1)
    tables["seller_units"] *= 2
    data_dir = sources(
        **tables, **touches("02-10"), offers=[offer(1, "02-02")], credits=credits
    )
    assert rows(queries.offer_amount_inflation(spark, data_dir)) == [
        ("SA", day("02-01"), "fixed_term", 1000, 1000, 4000, 6000)
    ]


def test_view_frequency_counts_distinct_days_in_period_and_includes_non_viewers(
    spark, sources
):
    views = [view("01-20"), view("01-21"), view("01-21"), view("01-22", 2)]
    seller_tables = sellers(1, 2, 3, months=[202601])
    data_dir = sources(**seller_tables, tracks=views, card_clicks=[click("01-31")])
    result_df = queries.view_frequency_response(spark, data_dir)
    assert rows(result_df, "days_viewed", "sellers", "clickers", "click_rate") == [
        (0, 1, 0, 0),
        (1, 2, 1, 50),
    ]


def test_rolling_reach_drops_viewer_once_last_view_leaves_window(spark, sources):
    data_dir = sources(tracks=[view("02-01"), view("02-03"), view("02-02", 2)])
    result_df = queries.rolling_reach(spark, data_dir).filter(
        "window_days = 7 AND viewers > 0"
    )
    assert rows(result_df, "end_date", "viewers") == [
        (day(f"02-0{n}"), viewers)
        for n, viewers in enumerate([1, 2, 2, 2, 2, 2, 2, 2, 1], start=1)
    ]


def test_touch_arrival_is_later_of_first_view_load_and_first_click_load(spark, sources):
    logs = touches("02-10")
    logs["tracks"] += [
        view("02-11", loaded_ts=parse_date_at_noon(load_date))
        for load_date in ("02-14", "03-01")
    ]
    logs["card_clicks"].append(click("02-11"))
    result_df = queries.touch_arrival_delay(spark, sources(**logs))
    assert rows(result_df, "days_late", "touches", "complete_pct") == [
        (0, 1, 50),
        (3, 1, 100),
    ]


def test_heavy_user_threshold_is_one_thousandth_of_non_null_user_rows(spark, sources):
    tracks = [
        view("2025-12-01", user_id) for user_id in [*range(1999), 0, None, None, None]
    ]
    assert rows(queries.heavy_tracking_users(spark, sources(tracks=tracks))) == [
        (0, 2, 2000)
    ]


def test_fx_gap_audit_distinguishes_missing_zero_and_null_rates(spark, sources):
    rates = [
        rate("02-01", 2, "sa"),
        rate("02-02", 2, "SA "),
        rate("02-03", 0),
        rate("02-04", None),
    ]
    purchases = [
        make_purchase("02-03", 5),
        make_purchase("02-03", 5),
        make_purchase("02-03", 7, status="rejected"),
    ]
    data_dir = sources(fx_rates=rates, card_purchases=purchases)
    result_df = queries.fx_gap_audit(spark, data_dir).filter(
        "site = 'SA' AND rate_date BETWEEN '2026-02-01' AND '2026-02-04'"
    )
    assert rows(result_df, "rate_date", "problem", "purchases", "amount_lc") == [
        (day("02-02"), "missing", 0, 0),
        (day("02-03"), "zero", 2, 10),
        (day("02-04"), "null", 0, 0),
    ]


def test_daily_monitor_compares_against_trailing_four_week_median(spark, sources):
    weekly_counts = [10, 20, 22, 90, 10, 43, 32]
    days = [day("01-21") + timedelta(weeks=week) for week in range(len(weekly_counts))]
    clicks = [
        click(str(click_date), cust_id=n)
        for click_date, count in zip(days, weekly_counts)
        for n in range(count)
    ]
    data_dir = sources(card_clicks=clicks * 2)
    result_df = queries.daily_funnel_monitor(spark, data_dir).filter("sellers > 0")
    assert [
        row[1:]
        for row in rows(result_df, "activity_date", "sellers", "expected", "alert")
    ] == [
        *((count, None, None) for count in weekly_counts[:4]),
        (10, 21, "drop"),
        (43, 21, "spike"),
        (32, 32.5, None),
    ]


def test_holdout_lift_counts_credits_between_offer_date_and_run_date(spark, sources):
    dates_by_arm = {
        False: ["03-01", "06-15", "06-16", None],
        True: ["03-02", "02-28", None, None],
    }
    base_row = {"site": "SA", "product": None, "created_date": day("03-01")}
    participants = [
        base_row | {"withheld": arm, "credit_date": day(credit_date)}
        for arm in dates_by_arm
        for credit_date in dates_by_arm[arm]
    ]
    participants.append(base_row | {"site": "SB", "withheld": False})
    result_df = queries.holdout_lift(spark, sources(card_holdout=participants)).filter(
        "site != 'ALL'"
    )
    assert rows(result_df) == [
        ("SA", "ALL", 4, 4, 2, 1, 1, pytest.approx(4 * math.sqrt(7 / 64)), 2),
        ("SB", "ALL", 1, 0, 0, 0, None, None, None),
    ]


def test_retention_counts_only_credits_on_later_days_as_repeats(spark, sources):
    credits = [
        credit(1, "03-30", product="vehicle"),
        credit(2, "04-10"),
        credit(3, "04-10", product="express"),
        credit(4, "04-11", status="CANCELLED"),
        credit(5, "05-31", 7, product=None),
        credit(6, "06-01", cust_id=2),
    ]
    result_df = queries.borrower_retention(
        spark, sources(**touches("04-05"), credits=credits)
    )
    assert rows(result_df) == [
        ("SA", day("04-01"), "card", day("04-01"), 1, 0, 0, 0),
        ("SA", day("04-01"), "card", day("05-01"), 1, 1, 1, 7),
        ("SA", day("04-01"), "card", day("06-01"), 1, 0, 1, 0),
        ("SA", day("06-01"), "other", day("06-01"), 1, 0, 0, 0),
    ]


def test_borrower_is_new_only_on_first_dated_credit_across_sites(spark, sources):
    credits = [
        credit(1, None),
        credit(2, "02-10", 2),
        credit(3, "02-10", 3, offer_id=2, first_credit=None),
        credit(4, "2022-01-01", cust_id=2, site="SX"),
        credit(5, "02-10", 5, cust_id=2, offer_id=9),
        credit(6, "02-10", 6, cust_id=None, first_credit=0),
    ]
    offers = [offer(1, "02-01"), offer(2, "02-01", user_status=None)]
    data_dir = sources(offers=offers, credits=credits)
    result_df = queries.new_borrower_audit(spark, data_dir)
    assert rows(
        result_df, "credit_usd", "credit_class", "offer_class", "history_class"
    ) == [
        (2, "NEW", "NEW", "NEW"),
        (3, "UNKNOWN", "OLD", "OLD"),
        (5, "NEW", "UNKNOWN", "OLD"),
        (6, "OLD", "NEW", "UNKNOWN"),
    ]
