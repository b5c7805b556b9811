"""Dashboard filters, and cube measures aggregated per *slice* (combination of filter values)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import month_key
from lendfunnel.functions.expressions import (
    any_of,
    case_when,
    literal,
    record,
    explode_records,
)
from lendfunnel.functions.labels import (
    NEW,
    NO_FILTER_LABEL,
    OLD,
    month_name,
    user_class,
    strip_sort_prefix,
)
from lendfunnel.operators.grouping import summarize
from lendfunnel.operators.slices import ALL, SliceFilter, aggregate_slices

MONTHLY_FILTERS = ("site", "month", "product")
COHORT_FILTERS = (*MONTHLY_FILTERS, "segment", "entity_type", "user_class")
ENTITY_TYPES = ("person", "company")

# Minimum loan application step for each funnel stage.
SIMULATOR_STEP, AMOUNT_STEP, REVIEW_STEP = 2, 3, 4
# Pages within the amount step that indicate a loan term was also selected.
TERM_PAGES = ("term_selection", "payments_detail")


def filters(campaign: Campaign, *names: str) -> list[SliceFilter]:
    """Return the named dashboard filters, defined over cube columns."""
    supported_filters = [
        SliceFilter("site", "site", campaign.sites),
        SliceFilter("month", month_key("month")),
        SliceFilter("product", "product", campaign.products),
        SliceFilter("segment", "segment"),
        SliceFilter("entity_type", "entity_type", ENTITY_TYPES),
        SliceFilter("user_class", user_class("first_credit"), (NEW, OLD)),
    ]
    filters_by_name = {
        slice_filter.name: slice_filter for slice_filter in supported_filters
    }
    if not filters_by_name.keys() >= set(names):
        raise ValueError(
            f"filters must be among {', '.join(filters_by_name)}, not {', '.join(names)}"
        )
    return [filters_by_name[name] for name in names]


def get_slice_keys(slices_df: DataFrame, without: str | None = None) -> list[str]:
    """Return the filter columns present in ``slices_df``, optionally excluding one."""
    return [
        name for name in slices_df.columns if name in COHORT_FILTERS and name != without
    ]


def is_all(column: str) -> str:
    """Build a SQL predicate that is true when a filter column holds the ``ALL`` rollup value."""
    return f"({column} = {literal(ALL)})"


def monthly_slices(monthly_cube: DataFrame, campaign: Campaign) -> DataFrame:
    """Aggregate the monthly cube by site, month and product. Null user status counts as ``OLD``."""
    user_class_expr = user_class(f"coalesce(user_status, {literal(OLD)})")
    measures = {
        **_identity_mapping("offered", "originated", "offer_usd", "credit_usd"),
        **_stage_measure_exprs(),
        "new_originated": f"IF({user_class_expr} = {literal(NEW)}, originated, 0)",
        "old_originated": f"IF({user_class_expr} = {literal(OLD)}, originated, 0)",
    }
    return aggregate_slices(monthly_cube, filters(campaign, *MONTHLY_FILTERS), measures)


def with_exposure(
    slices_df: DataFrame, exposure_cube: DataFrame, campaign: Campaign
) -> DataFrame:
    """Add ``views``, ``clicks`` and ``views_all`` to monthly slices.

    In the all-products rollup, ``views`` is ``views_all`` counted once per site and month, to
    avoid double-counting viewers who clicked multiple products.
    """
    ranked_df = exposure_cube.selectExpr(
        "*", "row_number() OVER (PARTITION BY site, month ORDER BY product) AS position"
    )
    measures = {
        **_identity_mapping("views", "clicks", "views_all"),
        "views_once": "IF(position = 1, views_all, 0)",
    }
    exposure_df = aggregate_slices(
        ranked_df, filters(campaign, *MONTHLY_FILTERS), measures, dense=False
    )
    return slices_df.join(exposure_df, list(MONTHLY_FILTERS), "left").selectExpr(
        *slices_df.columns,
        f"coalesce(IF({is_all('product')}, views_once, views), 0) AS views",
        "coalesce(clicks, 0) AS clicks",
        "coalesce(views_all, 0) AS views_all",
    )


def cohort_slices(cohort_cube: DataFrame, campaign: Campaign) -> DataFrame:
    """Aggregate the cohort cube by all six filters. Only converted offers have a user class."""
    on_term_page = any_of(*(f"contains(path, {literal(page)})" for page in TERM_PAGES))
    has_selected_term = (
        f"step >= {REVIEW_STEP} OR (step = {AMOUNT_STEP} AND {on_term_page})"
    )
    is_new, is_old = (
        f"{user_class('first_credit')} = {literal(label)}" for label in (NEW, OLD)
    )
    measures = {
        "cube_rows": "1",
        **_identity_mapping("offered", "views", "clicks", "originated"),
        **_identity_mapping("offer_usd", "offer_lc", "credit_usd", "credit_lc"),
        **_stage_measure_exprs(),
        "loan_amount": f"IF(step >= {AMOUNT_STEP}, offered, 0)",
        "loan_term": f"IF({has_selected_term}, offered, 0)",
        "new_originated": f"IF({is_new}, originated, 0)",
        "old_originated": f"IF({is_old}, originated, 0)",
        "new_usd": f"IF({is_new}, credit_usd, 0)",
        "old_usd": f"IF({is_old}, credit_usd, 0)",
    }
    return aggregate_slices(cohort_cube, filters(campaign, *COHORT_FILTERS), measures)


def filter_options(offers_df: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the ordered, labelled options for the month, site, product and segment filters.

    Accepts either the monthly cube or its underlying offers.
    """
    slice_filters = filters(campaign, "month", "site", "product", "segment")
    distinct_values_df = summarize(
        offers_df,
        [],
        **{f.name: f"sort_array(collect_set({f.value}))" for f in slice_filters},
    )
    label_expr = case_when(
        "dimension",
        {
            "month": month_name("try_cast(value AS DATE)"),
            "segment": strip_sort_prefix("value"),
        },
        "value",
    )
    return (
        distinct_values_df.selectExpr(
            explode_records(
                record(dimension=literal(f.name), found=f.name) for f in slice_filters
            )
        )
        .selectExpr(
            "dimension",
            f"posexplode(array_prepend(found, {literal(ALL)})) AS (position, value)",
        )
        .selectExpr(
            "dimension",
            "value",
            "position",
            f"IF(position = 0, {literal(NO_FILTER_LABEL)}, {label_expr}) AS label",
        )
    )


def _identity_mapping(*measures: str) -> dict[str, str]:
    return {measure: measure for measure in measures}


def _stage_measure_exprs() -> dict[str, str]:
    return {
        "simulator": f"IF(step >= {SIMULATOR_STEP}, offered, 0)",
        "review": f"IF(step >= {REVIEW_STEP}, offered, 0)",
    }
