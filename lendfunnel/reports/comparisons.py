"""Compare sites and products within a slice. Window partitions have one row per site or product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import array_literal, literal, record
from lendfunnel.functions.ratios import percent
from lendfunnel.reports.headlines import conversion_rate_expr
from lendfunnel.reports.slices import is_all, get_slice_keys


def insights(slices: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the top site by rounded conversion rate, top product by originations and USD lent."""
    return (
        slices.selectExpr("*", conversion_rate_expr(2))
        .selectExpr(
            "*",
            f"{_top_value_expr(slices, 'site', campaign.sites, 'cvr')} AS best",
            f"{_top_value_expr(slices, 'product', campaign.products, 'originated')} AS top",
        )
        .selectExpr(
            *get_slice_keys(slices),
            "best.name AS best_site",
            "best.score AS best_cvr",
            "top.name AS top_product",
            "top.score AS top_originated",
            "credit_usd",
        )
    )


def product_mix(slices: DataFrame) -> DataFrame:
    """Compute each product's share of total originations and USD lent."""
    return slices.filter(f"NOT {is_all('product')}").selectExpr(
        *get_slice_keys(slices),
        "originated",
        "credit_usd",
        f"{_dimension_share_expr(slices, 'product', 'originated')} AS originated_share",
        f"{_dimension_share_expr(slices, 'product', 'credit_usd')} AS usd_share",
    )


def site_comparison(slices: DataFrame) -> DataFrame:
    """Return each site's offer and origination counts and its share of the all-site totals."""
    return slices.filter(f"NOT {is_all('site')}").selectExpr(
        *get_slice_keys(slices),
        "offered",
        "originated",
        f"{_dimension_share_expr(slices, 'site', 'offered')} AS offered_share",
        f"{_dimension_share_expr(slices, 'site', 'originated')} AS originated_share",
    )


def _window_across_dimension(slices: DataFrame, dimension: str) -> str:
    """Return an OVER clause partitioned by every slice key except ``dimension``."""
    return f"OVER (PARTITION BY {', '.join(get_slice_keys(slices, without=dimension))})"


def _dimension_share_expr(slices: DataFrame, dimension: str, measure: str) -> str:
    return percent(
        measure, f"sum({measure}) {_window_across_dimension(slices, dimension)}", 1
    )


def _top_value_expr(
    slices: DataFrame, dimension: str, values: Sequence[str], measure: str
) -> str:
    """Return a SQL struct with the ``name`` and ``score`` of a slice's top dimension value.

    Values are ranked by ``measure``, and those excluded by the slice's filter score zero. Ties go
    to the earliest entry in ``values``.
    """
    candidate = record(
        score=measure,
        priority=f"-array_position({array_literal(values)}, {dimension})",
        name=dimension,
    )
    fallback = record(score=f"{measure} * 0", priority="-1L", name=literal(values[0]))
    window_max = f"max(IF({is_all(dimension)}, NULL, {candidate})) {_window_across_dimension(slices, dimension)}"
    return f"IF({is_all(dimension)}, {window_max}, greatest({candidate}, {fallback}))"
