"""Build the monthly, cohort and exposure cubes for the card funnel.

The monthly cube attributes to an offer only the application depth reached in the offer month.
The cohort cube attributes all of the seller's activity in the period, including activity before the
offer, so results for past months can change between runs. The exposure cube does not use offers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.depth import decode_depth_rank
from lendfunnel.functions.expressions import literal, record, explode_records
from lendfunnel.functions.labels import stage_label
from lendfunnel.functions.money import rounded_sum
from lendfunnel.operators.grouping import summarize
from lendfunnel.operators.joins import skew_safe_left_join
from lendfunnel.plans.activity import (
    SELLER,
    SELLER_MONTH_KEYS,
    has_any_click_sql,
    merge_activity,
    product_value_sql,
)
from lendfunnel.plans.attribution import OFFER_KEYS
from lendfunnel.plans.sellers import explode_segments

_OFFER_COLUMNS = ["offer_id", "cust_id", "site", "month", "product"]
_ELIGIBLE_OFFER_COLUMNS = [*_OFFER_COLUMNS, "offer_lc", "offer_usd", "segment", "pairs"]


def segmented_offers(eligible_offers: DataFrame) -> DataFrame:
    """Explode eligible offers to one row per seller ``segment``, as input to the cubes."""
    return explode_segments(
        eligible_offers,
        *_OFFER_COLUMNS,
        "created_date",
        "user_status",
        "amount_lc AS offer_lc",
        "amount_usd AS offer_usd",
    )


def build_monthly_journeys(
    offers: DataFrame, activity: DataFrame, campaign: Campaign
) -> DataFrame:
    """Join eligible offers to the application ``depth`` reached in the offer month."""
    return offers.join(
        activity.filter(has_any_click_sql(campaign)), SELLER_MONTH_KEYS, "left"
    ).selectExpr(
        *_ELIGIBLE_OFFER_COLUMNS, "user_status", _depth_if_clicked_sql(campaign)
    )


def cohort_journeys(
    offers: DataFrame, activity: DataFrame, campaign: Campaign
) -> DataFrame:
    """Add ``viewed``, ``clicked`` and ``depth`` over the whole period to eligible offers."""
    return offers.join(
        merge_activity(activity, campaign, SELLER), SELLER, "left"
    ).selectExpr(
        *_ELIGIBLE_OFFER_COLUMNS,
        "coalesce(views != 0, false) AS viewed",
        f"coalesce({product_value_sql('clicks', campaign)} != 0, false) AS clicked",
        _depth_if_clicked_sql(campaign),
    )


def add_entity_type(journeys: DataFrame, entities: DataFrame) -> DataFrame:
    """Add the customer's ``entity_type`` (person or company) to each offer, or null if unknown."""
    return journeys.join(
        entities.selectExpr("cust_id", "entity_type"), "cust_id", "left"
    )


def join_attributed_credits(journeys: DataFrame, credits: DataFrame) -> DataFrame:
    """Left join offers to attributed credits, producing one outcome row per offer and credit.

    An offer with no attributed credit appears once, with a null ``credit_cust_id``.
    """
    renamed_credits = credits.drop("product").withColumnsRenamed(
        {
            "cust_id": "credit_cust_id",
            "amount_lc": "credit_lc",
            "amount_usd": "credit_usd",
        }
    )
    return skew_safe_left_join(
        journeys.filter("offer_id IS NOT NULL AND site IS NOT NULL"),
        renamed_credits,
        OFFER_KEYS,
    )


def monthly_cube(outcomes: DataFrame, campaign: Campaign) -> DataFrame:
    """Aggregate monthly outcomes by offer month, depth and the offer's user status."""
    return _aggregate_cube(outcomes, ["user_status"], campaign)


def cohort_cube(outcomes: DataFrame, campaign: Campaign) -> DataFrame:
    """Aggregate cohort outcomes by offer month, depth, first-credit flag and entity type."""
    return _aggregate_cube(
        outcomes,
        ["first_credit", "entity_type"],
        campaign,
        views=_count_distinct_sellers_sql("viewed"),
        clicks=_count_distinct_sellers_sql("clicked"),
    )


def exposure_cube(
    activity: DataFrame, sellers: DataFrame, campaign: Campaign
) -> DataFrame:
    """Count eligible clickers, and those who also viewed the card, per site, month and product.

    ``views_all`` counts viewers who clicked any product and is repeated on every product row.
    """
    totals = {
        name: f"sum({expr})"
        for name, expr in exposure_contribution_exprs(campaign).items()
    }
    clickers = eligible_clickers(activity, sellers, campaign)
    return exposure_by_product(
        summarize(clickers, ["site", "month"], **totals), campaign
    )


def eligible_clickers(
    activity: DataFrame, sellers: DataFrame, campaign: Campaign
) -> DataFrame:
    """Filter activity to the eligible seller-months with a click, for the exposure cube."""
    return activity.filter(has_any_click_sql(campaign)).join(
        sellers.select(*SELLER_MONTH_KEYS), SELLER_MONTH_KEYS
    )


def exposure_contribution_exprs(campaign: Campaign) -> dict[str, str]:
    """Return SQL for an eligible clicker's 0/1 contribution to each site-month exposure count."""
    conditions = {"views_all": "views != 0"}
    for product in campaign.products:
        conditions[f"viewers_{product}"] = f"clicks_{product} != 0 AND views != 0"
        conditions[f"clickers_{product}"] = f"clicks_{product} != 0"
    return {name: f"bigint({condition})" for name, condition in conditions.items()}


def exposure_by_product(totals: DataFrame, campaign: Campaign) -> DataFrame:
    """Unpivot the counts for each site and month to one row per clicked product."""
    unpivot_expr = explode_records(
        record(
            product=literal(product),
            views=f"viewers_{product}",
            clicks=f"clickers_{product}",
        )
        for product in campaign.products
    )
    return (
        totals.selectExpr("site", "month", "views_all", unpivot_expr)
        .filter("clicks > 0")
        .selectExpr("site", "month", "product", "views_all", "views", "clicks")
    )


def _depth_if_clicked_sql(campaign: Campaign) -> str:
    """Return SQL for ``depth``, which is attributed to the card only if the product was clicked."""
    clicks = product_value_sql("clicks", campaign)
    depth = product_value_sql("depth", campaign)
    return f"IF({clicks} != 0, {depth}, NULL) AS depth"


def _count_distinct_sellers_sql(condition: str) -> str:
    """Return a SQL aggregate counting the distinct sellers in a cube cell that match a condition.

    A seller has one offer per cell, so duplicates can only come from the join to credits. Offers
    with no credit use a plain count, which keeps them out of the distinct count's shuffle.
    """
    return (
        f"count_if({condition} AND credit_cust_id IS NULL)"
        f" + count(DISTINCT IF(credit_cust_id IS NULL, NULL, cust_id)) FILTER (WHERE {condition})"
    )


def _aggregate_cube(
    outcomes: DataFrame,
    dimensions: Sequence[str],
    campaign: Campaign,
    **extra_measures: str,
) -> DataFrame:
    """Aggregate outcomes into cells. Amounts count once per eligible pair and attributed credit."""
    group_keys = ["site", "month", "product", "segment"]
    measures = {
        **extra_measures,
        "offered": _count_distinct_sellers_sql("true"),
        "offer_lc": rounded_sum("offer_lc * pairs"),
        "offer_usd": rounded_sum("offer_usd * pairs"),
        "originated": "count(DISTINCT credit_cust_id)",
        "credit_lc": rounded_sum("credit_lc * pairs"),
        "credit_usd": rounded_sum("credit_usd * pairs"),
    }
    return (
        summarize(outcomes, [*group_keys, "depth", *dimensions], **measures)
        .selectExpr("*", *decode_depth_rank("depth", campaign))
        .selectExpr(
            *group_keys,
            f"{literal(campaign.online_unit)} AS unit",
            f"{stage_label('step')} AS stage",
            "step",
            "path",
            *dimensions,
            *measures,
        )
    )
