"""Select the top-of-funnel offers and the credits attributable to the card."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import month_start
from lendfunnel.functions.scope import is_promoted
from lendfunnel.operators.grouping import first_per_key
from lendfunnel.operators.joins import range_join
from lendfunnel.plans.activity import SELLER_PRODUCT_KEYS

# Join keys between a credit and its offer.
OFFER_KEYS = ["offer_id", "site"]
# Deduplication keys: the latest offer per seller, product and month is the standing offer.
OFFER_SLOT_KEYS = [*SELLER_PRODUCT_KEYS, "month"]
NEWEST_FIRST = "created_date DESC, offer_id DESC"


def select_campaign_offers(offers: DataFrame, campaign: Campaign) -> DataFrame:
    """Filter to the campaign's offers, excluding flagged duplicates, and add ``month``."""
    return offers.filter(
        f"is_duplicate = 0 AND {is_promoted('created_date', campaign)}"
    ).selectExpr("*", f"{month_start('created_date')} AS month")


def standing_offers(offers: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the latest offer per seller, product and month. Null customer IDs form one group."""
    return first_per_key(
        select_campaign_offers(offers, campaign), OFFER_SLOT_KEYS, NEWEST_FIRST
    )


def promoted_credits(credits: DataFrame, campaign: Campaign) -> DataFrame:
    """Return credits for promoted products in the campaign period, regardless of status."""
    return credits.filter(is_promoted("created_date", campaign))


def touched_credits(
    credits: DataFrame, audience: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return credits granted within the attribution window of a touch on the same product."""
    attribution_windows = audience.selectExpr(
        *SELLER_PRODUCT_KEYS,
        "touch_date AS first_day",
        f"date_add(touch_date, {campaign.attribution_days}) AS last_day",
    )
    return range_join(
        credits, attribution_windows, SELLER_PRODUCT_KEYS, "created_date", "left_semi"
    )


def attributed_credits(
    credits: DataFrame, *, with_first_credit: bool = True
) -> DataFrame:
    """Deduplicate touched credits for the cubes, ignoring differences in credit ID and date."""
    columns = ["site", "offer_id", "cust_id", "product", "amount_lc", "amount_usd"]
    if with_first_credit:
        columns.append("first_credit")
    return credits.selectExpr(*columns).distinct()
