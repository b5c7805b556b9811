"""Credit-level audits of the attribution rule. Unlike the cubes, these do not merge credits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import month_start
from lendfunnel.functions.expressions import literal, is_in
from lendfunnel.functions.money import exact_sum
from lendfunnel.functions.scope import in_scope
from lendfunnel.operators.grouping import summarize
from lendfunnel.operators.joins import asof_join, range_join, add_validity_intervals
from lendfunnel.plans.activity import SELLER, SELLER_MONTH_KEYS, SELLER_PRODUCT_KEYS
from lendfunnel.plans.attribution import OFFER_KEYS

_SELLER_PRODUCT = f"PARTITION BY {', '.join(SELLER_PRODUCT_KEYS)}"


def attribute_last_touch(
    credits: DataFrame, audience: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return each credit's last touch, regardless of age, and its attribution-window touch count."""
    window_days = campaign.attribution_days
    window_spec = f"{_SELLER_PRODUCT} ORDER BY touch_date ROWS BETWEEN {window_days} PRECEDING AND CURRENT ROW"
    touches = audience.selectExpr(
        "*", f"collect_list(touch_date) OVER ({window_spec}) AS recent"
    )
    touches_in_window = (
        f"filter(recent, day -> datediff(created_date, day) <= {window_days})"
    )
    return _join_last_touch(credits, touches, literal(campaign.run_date)).selectExpr(
        "credit_id",
        *SELLER_PRODUCT_KEYS,
        "created_date",
        "touch_date AS last_touch_date",
        "datediff(created_date, touch_date) AS lag_days",
        f"coalesce(array_size({touches_in_window}), 0) AS window_touches",
        f"coalesce(datediff(created_date, touch_date) <= {window_days}, false) AS attributed",
    )


def sweep_attribution_windows(
    credits: DataFrame, audience: DataFrame, max_window_days: int = 30
) -> DataFrame:
    """Compute attributed credits, borrowers and USD for windows of 0 to ``max_window_days`` days.

    A credit counts in every window that covers its last-touch lag, and a borrower in every window
    that covers their minimum lag. Credits are therefore joined once, and only the per-lag
    aggregates are exploded by window.
    """
    per_borrower = summarize(
        _join_last_touch(credits, audience, f"date_add(touch_date, {max_window_days})"),
        [*SELLER_PRODUCT_KEYS, "datediff(created_date, touch_date) AS lag_days"],
        credits="count(*)",
        usd="sum(amount_usd)",
    ).selectExpr(
        "*", f"lag_days = min(lag_days) OVER ({_SELLER_PRODUCT}) AS is_smallest"
    )
    per_lag = summarize(
        per_borrower,
        ["site", "product", "lag_days"],
        credits="sum(credits)",
        new_borrowers="count_if(is_smallest)",
        usd="sum(usd)",
    )
    in_window = "lag_days <= window_days"
    return summarize(
        per_lag.selectExpr(
            "*", f"explode(sequence(0, {max_window_days})) AS window_days"
        ),
        ["site", "product", "window_days"],
        all_credits="sum(credits)",
        attributed=f"sum(IF({in_window}, credits, 0))",
        borrowers=f"sum(IF({in_window}, new_borrowers, 0))",
        credit_usd=exact_sum(f"IF({in_window}, usd, NULL)"),
    )


def attribute_cross_product(
    credits: DataFrame, audience: DataFrame, campaign: Campaign
) -> DataFrame:
    """Attribute credits of any product to each product touched in the preceding attribution window."""
    touch_windows = add_validity_intervals(
        audience.withColumnRenamed("product", "touched_product"),
        [*SELLER, "touched_product"],
        "touch_date",
        f"date_add(touch_date, {campaign.attribution_days})",
    )
    in_scope_credits = credits.filter(
        f"product IS NOT NULL AND {in_scope('created_date', campaign)}"
    )
    return summarize(
        range_join(in_scope_credits, touch_windows, SELLER, "created_date"),
        ["site", "touched_product", "product AS credit_product"],
        credit_count="count(*)",
        borrowers="count(DISTINCT cust_id)",
        credit_usd=exact_sum("amount_usd"),
    )


def classify_offer_outcomes(
    offers: DataFrame,
    standing_offers: DataFrame,
    sellers: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Label each offer in the campaign's sites with the outcome (``fate``) of its touched credits."""
    standing_outcomes = standing_offers.join(
        sellers, SELLER_MONTH_KEYS, "left"
    ).selectExpr(
        *OFFER_KEYS, "IF(pairs IS NULL, 'seller_ineligible', 'counted') AS fate"
    )
    return (
        offers.filter(is_in("site", campaign.sites))
        .join(standing_outcomes, OFFER_KEYS, "left")
        .selectExpr(*OFFER_KEYS, "coalesce(fate, 'offer_not_kept') AS fate")
    )


def summarize_attribution_leakage(
    credits: DataFrame, clicks: DataFrame, offer_outcomes: DataFrame, campaign: Campaign
) -> DataFrame:
    """Aggregate credits and USD by the first reason the cubes exclude them, or ``counted`` if none."""
    window_days = campaign.attribution_days
    last_touch_date = f"max(IF(viewed, click_date, NULL)) OVER ({_SELLER_PRODUCT} ORDER BY click_date)"
    with_last_click = asof_join(
        credits,
        clicks.selectExpr("*", f"{last_touch_date} AS touch_date"),
        SELLER_PRODUCT_KEYS,
        day="created_date",
        history_day="click_date",
        expiry=f"date_add(click_date, {window_days})",
        how="left",
    )
    miss_reason = f"""CASE WHEN click_date IS NULL THEN 'no_click'
                      WHEN datediff(created_date, touch_date) <= {window_days} THEN NULL
                      ELSE 'no_view' END"""
    # Pre-aggregate by offer so that an offer id shared by many credits does not skew the join.
    per_offer = summarize(
        with_last_click,
        [
            *OFFER_KEYS,
            f"{month_start('created_date')} AS month",
            "product",
            f"{miss_reason} AS missed",
        ],
        credits="count(*)",
        usd="sum(amount_usd)",
    )
    return summarize(
        per_offer.join(offer_outcomes, OFFER_KEYS, "left"),
        [
            "site",
            "month",
            "product",
            "coalesce(missed, fate, 'unknown_offer') AS outcome",
        ],
        credit_count="sum(credits)",
        credit_usd=exact_sum("usd"),
    )


def _join_last_touch(credits: DataFrame, touches: DataFrame, expiry: str) -> DataFrame:
    return asof_join(
        credits,
        touches,
        SELLER_PRODUCT_KEYS,
        day="created_date",
        history_day="touch_date",
        expiry=expiry,
        how="left",
    )
