"""Tests for funnel business rules, using small inputs with hand-computed expected results."""

from dataclasses import replace

from lendfunnel import CAMPAIGN, Campaign
from lendfunnel.plans import queries
from lendfunnel.plans.datasets import Datasets
from tests.building import (
    click,
    credit,
    make_credit_line_visit,
    offer,
    sellers,
    touches,
    view,
    visit,
)
from tests.comparing import rows

MEASURES = ("offered", "offer_usd", "originated", "credit_usd")


def test_view_and_click_on_different_days_count_as_exposure_but_not_touch(
    spark, sources
):
    source_dir = sources(
        tracks=[view("02-10")], card_clicks=[click("02-11")], **sellers(1)
    )
    assert rows(queries.audience(spark, source_dir)) == []
    assert rows(queries.exposure_cube(spark, source_dir), "views", "clicks") == [(1, 1)]


def test_exposure_cube_excludes_viewers_without_clicks(spark, sources):
    source_dir = sources(
        tracks=[view("02-10", 2)], card_clicks=[click("02-10")], **sellers(1, 2)
    )
    assert rows(
        queries.exposure_cube(spark, source_dir), "views_all", "views", "clicks"
    ) == [(0, 0, 1)]


def test_attribution_window_spans_six_calendar_days_across_month_boundary(
    spark, sources
):
    credit_dates = ["02-25", "02-26", "03-03", "03-04"]
    source_dir = sources(
        **touches("02-26"),
        credits=[credit(i, dt, i) for i, dt in enumerate(credit_dates)],
    )
    assert rows(queries.attributed_credits(spark, source_dir), "amount_usd") == [
        (1,),
        (2,),
    ]
    same_day_campaign = replace(CAMPAIGN, attribution_days=0)
    assert rows(
        queries.attributed_credits(spark, source_dir, same_day_campaign), "amount_usd"
    ) == [(1,)]


def test_credit_with_multiple_touches_is_attributed_once(spark, sources):
    source_dir = sources(**touches("02-10", "02-11"), credits=[credit(1, "02-12")])
    assert rows(Datasets.open(spark, source_dir).touched_credits, "credit_id") == [(1,)]


def test_offer_amount_is_counted_once_per_distinct_credit_amount(spark, sources):
    credits = [
        credit(1, "02-10", 100),
        credit(2, "02-11", 100),
        credit(3, "02-11", 200),
    ]
    source_dir = sources(
        **touches("02-10"), **sellers(1), offers=[offer(1, "02-02")], credits=credits
    )
    assert rows(queries.monthly_cube(spark, source_dir), *MEASURES) == [
        (1, 2000, 1, 300)
    ]


def test_credit_on_superseded_offer_is_excluded(spark, sources):
    offers = [offer(1, "02-02"), offer(2, "02-20")]
    source_dir = sources(
        **touches("02-10"), **sellers(1), offers=offers, credits=[credit(1, "02-10")]
    )
    assert rows(queries.monthly_cube(spark, source_dir), *MEASURES) == [
        (1, 1000, 0, None)
    ]


def test_same_day_offers_are_deduplicated_by_highest_id(spark, sources):
    source_dir = sources(
        offers=[offer(3, "02-02"), offer(5, "02-02"), offer(9, "02-01")]
    )
    assert rows(queries.offer_base(spark, source_dir), "offer_id") == [(5,)]


def test_duplicate_snapshot_rows_multiply_amounts_without_join_explosion(
    spark, sources
):
    snapshots = sellers(1, months=[202602] * 50_000)
    source_dir = sources(**snapshots, offers=[offer(1, "02-02", 3)])
    assert rows(queries.monthly_cube(spark, source_dir), "offered", "offer_usd") == [
        (1, 7_500_000_000)
    ]


def test_shared_hub_visit_counts_for_both_products(spark, sources):
    source_dir = sources(
        nav_steps=[
            visit("02-10", 1, "/fixed_term/hub"),
            visit("02-10", 1, "/express/hub"),
        ],
        card_clicks=[click("02-12", product) for product in CAMPAIGN.products],
    )
    assert rows(queries.nav_depth_monthly(spark, source_dir), "product", "step") == [
        ("fixed_term", 1),
        ("sales_pct", 1),
    ]


def test_only_cohort_cube_includes_navigation_depth_from_other_months(spark, sources):
    source_dir = sources(
        **sellers(1),
        tracks=[make_credit_line_visit("02-10", "accept")],
        card_clicks=[click("02-10", "seller_line")],
        offers=[offer(1, "04-01", product="seller_line")],
    )
    assert rows(queries.monthly_cube(spark, source_dir), "step", "stage") == [
        (None, "0.SIN INGRESO")
    ]
    assert rows(queries.cohort_cube(spark, source_dir), "step", "stage", "views") == [
        (4, "4.RYC", 0)
    ]


def test_custom_campaign_uses_configured_sites_products_and_paths(spark, sources):
    campaign = Campaign(
        sites=["O'X"],
        card_keys={"micro": "tile-7"},
        application_paths={"micro": ["/m/go"]},
    )
    source_dir = sources(
        **sellers(1, site="O'X"),
        card_clicks=[click("02-10", site="O'X", card_key="tile-7")],
        nav_steps=[visit("02-10", 3, "/m/go", site="O'X")],
        offers=[offer(1, "02-02", site="O'X", product="micro"), offer(2, "02-02")],
    )
    cube_df = queries.cohort_cube(spark, source_dir, campaign)
    assert rows(cube_df, "site", "product", "path", "clicks") == [
        ("O'X", "micro", "/m/go", 1)
    ]


def test_campaign_application_tracking_is_optional(spark, sources):
    campaign = Campaign(application_paths={}, line_steps={})
    source_dir = sources(**sellers(1), **touches("02-10"), offers=[offer(1, "02-02")])
    assert rows(queries.cohort_cube(spark, source_dir, campaign), "step", "views") == [
        (None, 1)
    ]


def test_seller_exposure_includes_all_viewers_and_clickers_in_period(spark, sources):
    source_dir = sources(
        tracks=[view("01-21"), view("01-20", 2), view("06-16", 3)],
        card_clicks=[click("06-15", "express", cust_id=2)],
    )
    assert rows(queries.seller_exposure(spark, source_dir)) == [
        (1, "SA", True, False, False, False, False),
        (2, "SA", False, False, False, True, False),
    ]
