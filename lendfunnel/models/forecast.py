"""Forecast of daily attributed originations: a recent level times two seasonal factors.

A single site and product has too few daily credits to estimate its own seasonality, so the
day-of-week and part-of-month effects are pooled across all series.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import literal
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.operators.spans import build_date_spine

LEVEL_DAYS = 56
# Pseudo-count of credits that shrinks each seasonal factor towards 1 (no effect).
PRIOR_CREDITS = 200

_CALENDAR_EFFECTS = ("dayofweek(day)", "least((dayofmonth(day) - 1) DIV 5, 5)")


def count_daily_originations(
    touched_credits: DataFrame, campaign: Campaign
) -> DataFrame:
    """Count attributed credits as ``actual`` for every site, product and ``day``."""
    dimensions = {"site": campaign.sites, "product": campaign.products}
    date_spine = build_date_spine(
        touched_credits.sparkSession, dimensions, campaign.start_date, campaign.run_date
    )
    credits = touched_credits.selectExpr(
        *dimensions, "created_date AS day", "true AS is_credit"
    )
    return summarize(
        union_by_name(date_spine, credits),
        [*dimensions, "day"],
        actual="count(is_credit)",
    )


def forecast_originations(daily_counts: DataFrame, train_end_date: date) -> DataFrame:
    """Forecast each day after ``train_end_date`` from the history up to and including it."""
    cutoff = literal(train_end_date)
    series_window = "OVER (PARTITION BY site, product)"
    recent_actual = f"IF(datediff({cutoff}, day) < {LEVEL_DAYS}, known, NULL)"
    levels = daily_counts.selectExpr(
        "*", f"IF(day <= {cutoff}, actual, NULL) AS known"
    ).selectExpr(
        "*",
        f"avg({recent_actual}) {series_window} AS level",
        f"IF(known IS NULL, NULL, avg(known) {series_window}) AS expected",
    )
    seasonal_factors = (
        f"(coalesce(sum(known) OVER (PARTITION BY {calendar_key}), 0) + {PRIOR_CREDITS})"
        f" / (coalesce(sum(expected) OVER (PARTITION BY {calendar_key}), 0) + {PRIOR_CREDITS})"
        for calendar_key in _CALENDAR_EFFECTS
    )
    return levels.selectExpr(
        "site",
        "product",
        "day AS forecast_date",
        "actual",
        f"coalesce(level, 0) * {' * '.join(seasonal_factors)} AS forecast",
    ).filter(f"forecast_date > {cutoff}")
