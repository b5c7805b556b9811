"""Point-in-time features of an offer and its seller, as of the offer's creation date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendfunnel.config import Campaign
from lendfunnel.functions.daysets import days_before, days_on_or_after
from lendfunnel.functions.expressions import literal
from lendfunnel.functions.labels import NEW, OLD, user_class
from lendfunnel.functions.scope import in_scope
from lendfunnel.operators.grouping import union_by_name
from lendfunnel.plans.activity import (
    SELLER,
    product_value_sql,
    product_columns,
    build_seller_activity,
    build_timelines,
)
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import is_event_sql
from lendfunnel.plans.universe_offers import is_renewal_sql

# Behaviour is counted over a fixed lookback window before each offer, so that the features are
# comparable between early and late offers.
HISTORY_DAYS = 45

_CREDIT = "credit"


def build_activity_history(datasets: Datasets) -> DataFrame:
    """Build view, click and ``credits`` days, starting ``HISTORY_DAYS`` before the campaign."""
    history_start = datasets.campaign.start_date - timedelta(days=HISTORY_DAYS)
    extended_campaign = replace(datasets.campaign, start_date=history_start)
    credits = (
        datasets.sources["credits"]
        .filter(
            f"cust_id IS NOT NULL AND {in_scope('created_date', extended_campaign)}"
        )
        .selectExpr(
            *SELLER, "created_date AS event_date", f"{literal(_CREDIT)} AS kind"
        )
    )
    events = union_by_name(
        Datasets(datasets.sources, extended_campaign).card_events, credits
    )
    return build_seller_activity(
        events, extended_campaign, more_days={"credits": is_event_sql(_CREDIT)}
    )


def add_history_features(
    offers: DataFrame, activity: DataFrame, campaign: Campaign
) -> DataFrame:
    """Add the seller's timeline and their view, click and credit day counts before each offer."""
    click_columns = product_columns("clicks", campaign)
    day_masks = {
        "past_views": "m.views",
        "past_clicks": f"({' | '.join(f'm.{column}' for column in click_columns)})",
        "past_product_clicks": product_value_sql("m.clicks", campaign),
        "past_credits": "m.credits",
    }
    joined = offers.join(
        build_timelines(activity, ["views", "credits", *click_columns]), SELLER, "left"
    )
    history_exprs = (
        f"{days_around_offer_sql(day_masks[name], -HISTORY_DAYS, 0)} AS {name}"
        for name in day_masks
    )
    return joined.selectExpr("*", *history_exprs)


def days_around_offer_sql(day_mask: str, start_offset: int, end_offset: int) -> str:
    """Return SQL counting timeline days in ``[start_offset, end_offset)`` from the offer date."""
    days_from_start = days_on_or_after(
        day_mask, "m.month", f"date_add(created_date, {start_offset})"
    )
    days_in_window = days_before(
        days_from_start, "m.month", f"date_add(created_date, {end_offset})"
    )
    return f"coalesce(reduce(months, 0, (n, m) -> n + bit_count({days_in_window})), 0)"


def offer_feature_exprs(campaign: Campaign) -> list[str]:
    """Return SQL for offer-level features. Categories come from the campaign, so none is unseen."""
    return [
        *(f"site = {literal(site)}" for site in campaign.sites),
        *(f"product = {literal(product)}" for product in campaign.products),
        *(
            f"{user_class('user_status')} = {literal(user_type)}"
            for user_type in (NEW, OLD)
        ),
        is_renewal_sql(campaign),
        "amount_usd IS NULL",
        "log1p(greatest(amount_usd, 0))",
    ]


def feature_value(feature: str) -> str:
    """Return SQL that casts a feature to DOUBLE and replaces null with zero."""
    return f"coalesce(CAST(({feature}) AS DOUBLE), 0D)"


def assemble_features(
    df: DataFrame, feature_exprs: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns`` and a ``features`` vector, with nulls imputed as zero."""
    values = ", ".join(map(feature_value, feature_exprs))
    vector = array_to_vector(expr(f"array({values})"))
    return df.select(*map(expr, passthrough_columns), vector.alias("features"))
