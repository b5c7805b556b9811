"""Daily funnel anomaly detection, for issues that monthly totals hide, such as a renamed page."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.functions.dates import explode_date_range
from lendfunnel.functions.expressions import array_literal
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.plans.activity import SELLER_PRODUCT_KEYS, explode_click_dates
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import extract_page_visits
from lendfunnel.reports.slices import REVIEW_STEP, SIMULATOR_STEP

STAGES = ("clicked", "touched", "simulator", "review", "originated")
# Each day is compared with the same weekday in this many preceding weeks.
BASELINE_WEEKS = 4
# Minimum absolute difference in seller count required to raise an alert.
MIN_ALERT_DIFFERENCE = 10

_SERIES_KEYS = ["site", "product", "stage"]


def count_daily_sellers(data: Datasets) -> DataFrame:
    """Count distinct ``sellers`` by site, product and ``stage`` for every day of the period."""
    campaign = data.campaign

    def count_by_day(df: DataFrame, date_col: str, **count_exprs: str) -> DataFrame:
        daily_counts = summarize(
            df, ["site", "product", f"{date_col} AS activity_date"], **count_exprs
        )
        return daily_counts.unpivot(
            ["site", "product", "activity_date"], [*count_exprs], "stage", "sellers"
        )

    visits = union_by_name(
        extract_page_visits(data.sources["nav_steps"], campaign),
        data.tracked_visits.selectExpr(
            "* EXCEPT (cust_id)", "string(cust_id) AS cust_id"
        ),
    )
    date_spine = data.spark.range(1, numPartitions=1).selectExpr(
        f"explode({array_literal(campaign.sites)}) AS site",
        f"explode({array_literal(campaign.products)}) AS product",
        f"explode({array_literal(STAGES)}) AS stage",
        f"{explode_date_range(campaign.start_date, campaign.run_date)} AS activity_date",
    )
    stage_counts = union_by_name(
        date_spine,
        count_by_day(
            explode_click_dates(data.card_activity, campaign),
            "click_date",
            clicked="count(*)",
            touched="count_if(viewed)",
        ),
        count_by_day(
            summarize(visits, [*SELLER_PRODUCT_KEYS, "event_date"], step="max(step)"),
            "event_date",
            simulator=f"count_if(step >= {SIMULATOR_STEP})",
            review=f"count_if(step >= {REVIEW_STEP})",
        ),
        count_by_day(
            data.touched_credits, "created_date", originated="count(DISTINCT cust_id)"
        ),
    )
    return summarize(
        stage_counts,
        [*_SERIES_KEYS, "activity_date"],
        sellers="coalesce(sum(sellers), 0)",
    )


def add_alerts(daily_counts: DataFrame) -> DataFrame:
    """Add the baseline median as ``expected``, and an ``alert`` for counts under half or over twice it."""
    over_clause = (
        f"OVER (PARTITION BY {', '.join(_SERIES_KEYS)} ORDER BY activity_date)"
    )
    weekly_lags = ", ".join(
        f"lag(sellers, {7 * week}) {over_clause}"
        for week in range(1, BASELINE_WEEKS + 1)
    )
    median = f"(weeks[{(BASELINE_WEEKS - 1) // 2}] + weeks[{BASELINE_WEEKS // 2}]) / 2"
    alert = f"""CASE WHEN abs(sellers - expected) < {MIN_ALERT_DIFFERENCE} THEN NULL
                     WHEN sellers < expected / 2 THEN 'drop'
                     WHEN sellers > expected * 2 THEN 'spike' END"""
    return (
        daily_counts.selectExpr("*", f"sort_array(array({weekly_lags})) AS weeks")
        .selectExpr(
            "* EXCEPT (weeks)", f"IF(weeks[0] IS NULL, NULL, {median}) AS expected"
        )
        .selectExpr("*", f"{alert} AS alert")
    )
