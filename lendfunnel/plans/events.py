"""Extract campaign events from the three raw logs.

An event has ``cust_id``, ``site``, ``event_date``, ``loaded_ts`` and ``kind``. Clicks and
application visits also have a ``product``, and visits have a ``step`` and a ``path``. Extraction
only filters and projects, so the same functions work on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import (
    all_of,
    any_of,
    array_literal,
    case_when,
    literal,
    is_in,
    recode,
)
from lendfunnel.functions.payloads import payload_matches
from lendfunnel.functions.scope import in_scope
from lendfunnel.operators.grouping import summarize

VIEW, CLICK, VISIT = "view", "click", "visit"

# Event date column for each of the three logs.
EVENT_DATE_COLUMNS = {
    "tracks": "event_date",
    "card_clicks": "click_date",
    "nav_steps": "nav_date",
}

# Maps each parsed column in the loaded log to the raw payload key that the campaign reads.
PAYLOAD_KEYS = {"component_id": "component_id", "line_product": "credit_line.product"}

_DECIMAL_ID_PATTERN = r"\A(0|-?[1-9][0-9]*)\z"


def is_event_sql(kind: str, product: str | None = None) -> str:
    """Return a SQL predicate that matches events by ``kind`` and, optionally, ``product``."""
    condition = f"kind = {literal(kind)}"
    return f"{condition} AND product = {literal(product)}" if product else condition


def extract_tracked_events(
    tracks: DataFrame, campaign: Campaign, kinds: Sequence[str] = (VIEW, VISIT)
) -> DataFrame:
    """Extract card views and seller-line visits in a single scan of the tracking log.

    ``tracks`` can be the raw log or the loaded log, whose payloads are already parsed.
    """
    is_parsed = PAYLOAD_KEYS.keys() <= set(tracks.columns)
    user_id_col = "cust_id" if is_parsed else "usr.user_id"

    def payload_field_equals(column: str, value: str) -> str:
        if is_parsed:
            return f"{column} = {literal(value)}"
        return payload_matches("event_data", PAYLOAD_KEYS[column], value)

    is_view_page = f"path = {literal(campaign.view_path)}"
    conditions_by_kind = {
        VIEW: all_of(
            is_view_page, payload_field_equals("component_id", campaign.view_component)
        ),
        VISIT: all_of(
            is_in("path", campaign.line_steps),
            payload_field_equals("line_product", campaign.line_payload),
        ),
    }
    return tracks.filter(
        all_of(
            in_scope("event_date", campaign),
            f"{user_id_col} IS NOT NULL",
            any_of(*(conditions_by_kind[kind] for kind in kinds)),
        )
    ).selectExpr(
        f"{user_id_col} AS cust_id",
        "site",
        "event_date",
        f"IF({is_view_page}, {literal(VIEW)}, {literal(VISIT)}) AS kind",
        f"IF({is_view_page}, NULL, {literal(campaign.line_product)}) AS product",
        f"CAST({recode('path', campaign.line_steps)} AS INT) AS step",
        "CAST(NULL AS STRING) AS path",
        "loaded_ts",
    )


def view_events(tracks: DataFrame, campaign: Campaign) -> DataFrame:
    """Extract card views that have a non-null user ID."""
    return extract_tracked_events(tracks, campaign, [VIEW])


def click_events(card_clicks: DataFrame, campaign: Campaign) -> DataFrame:
    """Extract card clicks on promoted products that have a non-null customer ID."""
    product_by_card_key = {key: product for product, key in campaign.card_keys.items()}
    return card_clicks.filter(
        all_of(
            in_scope("click_date", campaign),
            "cust_id IS NOT NULL",
            is_in("card_key", product_by_card_key),
        )
    ).selectExpr(
        "cust_id",
        "site",
        "click_date AS event_date",
        f"{literal(CLICK)} AS kind",
        f"{recode('card_key', product_by_card_key)} AS product",
        "loaded_ts",
    )


def extract_page_visits(
    nav_steps: DataFrame, campaign: Campaign, cust_id_expr: str = "cust_id"
) -> DataFrame:
    """Extract application page visits, with one row for each product mapped to the page.

    The navigation log stores visitor IDs as free text; ``cust_id_expr`` can convert them.
    """
    products_by_path: dict[str, list[str]] = {}
    for product, paths in campaign.application_paths.items():
        for path in paths:
            products_by_path.setdefault(path, []).append(product)
    products_expr = case_when(
        "path",
        {path: array_literal(products) for path, products in products_by_path.items()},
        "CAST(NULL AS ARRAY<STRING>)",
    )
    return (
        nav_steps.filter(
            all_of(in_scope("nav_date", campaign), is_in("path", products_by_path))
        )
        .selectExpr(
            f"{cust_id_expr} AS cust_id",
            "site",
            "nav_date AS event_date",
            f"{literal(VISIT)} AS kind",
            f"explode({products_expr}) AS product",
            "step",
            "path",
            "loaded_ts",
        )
        .filter("cust_id IS NOT NULL")
    )


def extract_navigation_events(nav_steps: DataFrame, campaign: Campaign) -> DataFrame:
    """Extract page visits with a canonical integer customer ID, dropping others such as guests."""
    cust_id_expr = f"IF(cust_id RLIKE {literal(_DECIMAL_ID_PATTERN)}, try_cast(cust_id AS BIGINT), NULL)"
    return extract_page_visits(nav_steps, campaign, cust_id_expr)


def view_days(views: DataFrame) -> DataFrame:
    """Count views per customer, site and day."""
    return summarize(
        views, ["cust_id", "site", "event_date AS view_date"], view_rows="count(*)"
    )


def click_days(clicks: DataFrame) -> DataFrame:
    """Count clicks per customer, site, product and day."""
    keys = ["cust_id", "site", "product", "event_date AS click_date"]
    return summarize(clicks, keys, click_rows="count(*)")
