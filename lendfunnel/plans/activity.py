"""Aggregate each seller's card activity from the event logs in a single shuffle.

The activity table has one row per ``cust_id``, ``site`` and ``month`` with

* ``views``: the days on which the seller viewed the card,
* ``clicks_<product>``: the days on which they clicked that product,
* ``depth_<product>``: the rank of the furthest application step they visited, if any.

Days are stored as bitmasks (see ``functions.daysets``); ranks are defined in ``functions.depth``.
Every column is a fixed-width aggregate, so partial aggregation reduces even the busiest seller to
one row per month per task. Touches, depth and exposure are then derived row by row, without
joining the logs to each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import month_start
from lendfunnel.functions.daysets import (
    day_bitmask_agg,
    explode_day_offsets,
    has_offset,
)
from lendfunnel.functions.depth import depth_rank, decode_depth_rank
from lendfunnel.functions.expressions import (
    any_of,
    case_when,
    literal,
    record,
    explode_records,
)
from lendfunnel.operators.grouping import summarize
from lendfunnel.plans.events import CLICK, VIEW, VISIT, is_event_sql

SELLER = ["cust_id", "site"]
SELLER_MONTH_KEYS = [*SELLER, "month"]
SELLER_PRODUCT_KEYS = [*SELLER, "product"]
EVENT_MONTH = f"{month_start('event_date')} AS month"


def build_seller_activity(
    events: DataFrame,
    campaign: Campaign,
    *,
    per: Sequence[str] = (EVENT_MONTH,),
    more_days: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the activity table from batch or streaming events.

    ``per`` lists the grouping keys in addition to the seller. If it omits the month, a day bitmask
    only indicates whether any event occurred. ``more_days`` maps extra bitmask column names to
    their conditions.
    """
    day_conditions = {"views": is_event_sql(VIEW), **(more_days or {})}
    depth_aggs = {}
    for product in campaign.products:
        day_conditions[f"clicks_{product}"] = is_event_sql(CLICK, product)
        depth_aggs[f"depth_{product}"] = (
            f"max(IF(product = {literal(product)}, rank, NULL))"
        )
    rank_expr = f"IF({is_event_sql(VISIT)}, {depth_rank('step', 'path', campaign)}, NULL) AS rank"
    return summarize(
        events.selectExpr("*", rank_expr),
        [*SELLER, *per],
        **{
            name: day_bitmask_agg(condition, "event_date")
            for name, condition in day_conditions.items()
        },
        **depth_aggs,
    )


def merge_activity(
    activity: DataFrame, campaign: Campaign, keys: Sequence[str]
) -> DataFrame:
    """Aggregate activity to one row per key.

    A day bitmask merged across months only indicates whether any event occurred.
    """
    return summarize(
        activity,
        keys,
        views="bit_or(views)",
        **{
            clicks_col: f"bit_or({clicks_col})"
            for clicks_col in product_columns("clicks", campaign)
        },
        **{
            depth_col: f"max({depth_col})"
            for depth_col in product_columns("depth", campaign)
        },
    )


def build_timelines(activity: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per seller, with a ``months`` array holding one struct per active month."""
    return summarize(
        activity, SELLER, months=f"collect_list(struct(month, {', '.join(columns)}))"
    )


def product_columns(prefix: str, campaign: Campaign) -> list[str]:
    """Return the ``<prefix>_<product>`` column names for all products."""
    return [f"{prefix}_{product}" for product in campaign.products]


def product_value_sql(prefix: str, campaign: Campaign) -> str:
    """Return a SQL expression that selects ``<prefix>_<product>`` for the row's ``product``."""
    return case_when(
        "product", {product: f"{prefix}_{product}" for product in campaign.products}
    )


def has_any_click_sql(campaign: Campaign) -> str:
    """Return a SQL predicate that matches activity rows with a click on any product."""
    return any_of(
        *(f"{clicks_col} != 0" for clicks_col in product_columns("clicks", campaign))
    )


def explode_clicked_products(
    activity: DataFrame, campaign: Campaign, *extra_prefixes: str
) -> DataFrame:
    """Unpivot ``clicks`` and the ``extra_prefixes`` columns to one row per clicked ``product``."""
    prefixes = ["clicks", *extra_prefixes]
    unpivot_expr = explode_records(
        record(
            product=literal(product),
            **{prefix: f"{prefix}_{product}" for prefix in prefixes},
        )
        for product in campaign.products
    )
    return (
        activity.filter(has_any_click_sql(campaign))
        .selectExpr("*", unpivot_expr)
        .filter("clicks != 0")
    )


def explode_click_dates(activity: DataFrame, campaign: Campaign) -> DataFrame:
    """Return one row per seller, product and ``click_date``, with a same-day ``viewed`` flag."""
    return (
        explode_clicked_products(activity, campaign)
        .selectExpr(
            *SELLER_PRODUCT_KEYS,
            "month",
            "views",
            "clicks",
            f"{explode_day_offsets()} AS day",
        )
        .filter(has_offset("clicks", "day"))
        .selectExpr(
            *SELLER_PRODUCT_KEYS,
            "date_add(month, day) AS click_date",
            f"{has_offset('views', 'day')} AS viewed",
        )
    )


def audience(activity: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the touches: days on which a seller both viewed the card and clicked a product."""
    return (
        explode_click_dates(activity, campaign)
        .filter("viewed")
        .selectExpr(*SELLER_PRODUCT_KEYS, "click_date AS touch_date")
    )


def compute_application_depth(
    activity: DataFrame, campaign: Campaign, *keys: str
) -> DataFrame:
    """Return the furthest ``step`` and ``path`` per activity row and clicked, visited product."""
    return (
        explode_clicked_products(activity, campaign, "depth")
        .filter("depth IS NOT NULL")
        .selectExpr(*SELLER_PRODUCT_KEYS, *keys, *decode_depth_rank("depth", campaign))
    )
