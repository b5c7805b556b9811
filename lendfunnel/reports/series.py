"""Monthly time series for charts. Missing categories are zero-filled in months with offers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import literal, record, explode_records
from lendfunnel.functions.labels import SEGMENT_LABELS
from lendfunnel.operators.grouping import summarize
from lendfunnel.operators.slices import explode_slices
from lendfunnel.reports.slices import filters


def origination_trend(cohort_cube: DataFrame, campaign: Campaign) -> DataFrame:
    """Pivot attributed origination counts, USD and local currency amounts by product."""
    keys = ["site", "segment", "entity_type"]
    unpivot_expr = explode_records(
        record(measure=literal(measure), value=measure)
        for measure in ("originated", "credit_usd", "credit_lc")
    )
    return summarize(
        explode_slices(
            cohort_cube, filters(campaign, *keys), "month", "product", unpivot_expr
        ),
        [*keys, "month", "measure"],
        **{
            product: _conditional_sum_expr("value", f"product = {literal(product)}")
            for product in campaign.products
        },
    )


def stacked_evolution(cohort_cube: DataFrame, campaign: Campaign) -> DataFrame:
    """Aggregate monthly offers and originations by product and by segment.

    Sellers without a segment are excluded from the segment breakdown.
    """
    keys = ["site", "entity_type", "user_class"]
    categories_by_dimension = {
        "product": campaign.products,
        "segment": SEGMENT_LABELS.values(),
    }
    categories_expr = explode_records(
        record(
            dimension=literal(dimension),
            category=literal(category),
            belongs=f"{dimension} = {literal(category)}",
        )
        for dimension, categories in categories_by_dimension.items()
        for category in categories
    )
    measures = [
        "offered",
        "offer_usd",
        "offer_lc",
        "originated",
        "credit_usd",
        "credit_lc",
    ]
    return summarize(
        explode_slices(
            cohort_cube, filters(campaign, *keys), "month", *measures, categories_expr
        ),
        [*keys, "month", "dimension", "category"],
        **{measure: _conditional_sum_expr(measure, "belongs") for measure in measures},
    )


def _conditional_sum_expr(value: str, condition: str) -> str:
    return f"coalesce(sum(IF({condition}, {value}, NULL)), 0)"
