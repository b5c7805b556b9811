"""Offer availability, FX rate gaps and loan renewal chains."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import literal, is_in
from lendfunnel.functions.money import MONEY_TOTAL_TYPE, exact_sum
from lendfunnel.operators.chains import trace_to_roots
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.operators.spans import (
    build_date_spine,
    clip,
    count_spans_per_day,
    merge_spans,
)
from lendfunnel.plans.activity import SELLER
from lendfunnel.plans.rates import select_daily_rates
from lendfunnel.plans.universe_lending import filter_settled_purchases

PRODUCT_FAMILIES = ("express", "consumer")


def get_active_offer_spans(
    express: DataFrame, consumer: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return offer intervals by ``family``, clipped to the campaign period, excluding null customers."""
    intervals = union_by_name(
        *(
            df.selectExpr(
                *SELLER, f"{literal(family)} AS family", "start_date", "end_date"
            )
            for family, df in zip(PRODUCT_FAMILIES, (express, consumer))
        )
    )
    return clip(
        intervals.filter("cust_id IS NOT NULL"), campaign.start_date, campaign.run_date
    )


def live_sellers(spans: DataFrame, campaign: Campaign) -> DataFrame:
    """Count sellers with an active offer for every site, product family and day."""
    return count_spans_per_day(
        merge_spans(spans, [*SELLER, "family"]),
        {"site": campaign.sites, "family": PRODUCT_FAMILIES},
        campaign.start_date,
        campaign.run_date,
    ).selectExpr("site", "family", "day AS live_date", "spans AS live_sellers")


def compute_offer_coverage(spans: DataFrame) -> DataFrame:
    """Merge each seller's offers of either family into contiguous spans and report the gaps."""
    return merge_spans(spans, SELLER).selectExpr(
        *SELLER,
        "first_day AS span_start",
        "last_day AS span_end",
        "datediff(last_day, first_day) + 1 AS span_days",
        "gap_days",
    )


def find_fx_rate_gaps(
    fx_rates: DataFrame, card_purchases: DataFrame, campaign: Campaign
) -> DataFrame:
    """Find site-days with no usable FX rate, with the reason and the card spend not converted to USD."""
    rates = select_daily_rates(fx_rates, campaign, trimmed=False).selectExpr(
        "rate_site AS site", "rate_date AS day", "true AS is_rate", "rate"
    )
    purchases = filter_settled_purchases(card_purchases, campaign).selectExpr(
        "site", "purchase_date AS day", "true AS is_purchase", "amount_lc"
    )
    date_spine = build_date_spine(
        fx_rates.sparkSession,
        {"site": campaign.sites},
        campaign.start_date,
        campaign.run_date,
    )
    return summarize(
        union_by_name(date_spine, rates, purchases).filter(
            is_in("site", campaign.sites)
        ),
        ["site", "day AS rate_date"],
        problem="""CASE WHEN count_if(rate != 0) > 0 THEN NULL
                        WHEN count_if(rate = 0) > 0 THEN 'zero'
                        WHEN count_if(is_rate) > 0 THEN 'null'
                        ELSE 'missing' END""",
        purchases="count_if(is_purchase)",
        amount_lc=exact_sum("amount_lc"),
    ).filter("problem IS NOT NULL")


def renewal_chains(credits: DataFrame) -> DataFrame:
    """Return each credit's original loan, renewal count and cumulative additional amount."""
    edges = credits.selectExpr(
        "credit_id AS id",
        "old_credit_id AS parent",
        f"CAST(coalesce(additional_lc, 0) AS {MONEY_TOTAL_TYPE}) AS weight",
    )
    return trace_to_roots(edges).selectExpr(
        "id AS credit_id",
        "root AS root_credit_id",
        "CAST(hops AS INT) AS generation",
        "total AS added_lc",
        "root IS NULL AS in_loop",
    )
