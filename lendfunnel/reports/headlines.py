"""Headline KPIs for each dashboard, with one row per slice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.ratios import percent, ratio, average_ticket
from lendfunnel.operators.slices import aggregate_slices
from lendfunnel.reports.slices import filters, is_all, get_slice_keys

TICKET_USD_EXPR = f"{average_ticket('credit_usd', 'originated')} AS ticket_usd"
TICKET_LC_EXPR = f"{average_ticket('credit_lc', 'originated')} AS ticket_lc"
_UNIVERSE_TOTAL_COLUMNS = ("all_offered", "all_originated", "all_credit_usd")
_CLASSIFIED_ORIGINATIONS_EXPR = "(new_originated + old_originated)"


def conversion_rate_expr(digits: int) -> str:
    """Build the ``cvr`` column expression: originations as a percentage of offered sellers."""
    return f"{percent('originated', 'offered', digits)} AS cvr"


def compute_monthly_kpis(slices_df: DataFrame) -> DataFrame:
    """Compute monthly offers, exposure, originations, conversion rate and average ticket."""
    count_cols = ["offered", "views", "clicks", "originated"]
    return slices_df.selectExpr(
        *get_slice_keys(slices_df),
        *count_cols,
        "credit_usd",
        conversion_rate_expr(2),
        TICKET_USD_EXPR,
    )


def compute_origination_kpis(slices_df: DataFrame) -> DataFrame:
    """Compute attributed origination KPIs and the split between new and returning borrowers."""
    return slices_df.selectExpr(
        *get_slice_keys(slices_df),
        "offered",
        "originated",
        "credit_usd",
        conversion_rate_expr(1),
        TICKET_USD_EXPR,
        "new_originated",
        "old_originated",
        f"{percent('new_originated', _CLASSIFIED_ORIGINATIONS_EXPR, 1)} AS new_pct",
        f"{percent('old_originated', _CLASSIFIED_ORIGINATIONS_EXPR, 1)} AS old_pct",
    )


def compute_cohort_kpis(slices_df: DataFrame) -> DataFrame:
    """Compute offer cohort counts, plus amounts and average tickets in USD and local currency."""
    count_cols = ["offered", "views", "clicks", "originated"]
    amount_cols = ["offer_usd", "offer_lc", "credit_usd", "credit_lc"]
    return slices_df.selectExpr(
        *get_slice_keys(slices_df),
        *count_cols,
        *amount_cols,
        conversion_rate_expr(2),
        TICKET_USD_EXPR,
        TICKET_LC_EXPR,
    )


def compute_monthly_trend(slices_df: DataFrame) -> DataFrame:
    """Compute cohort conversion and average tickets for each month in which a slice has offers."""
    return slices_df.filter(f"cube_rows > 0 AND NOT {is_all('month')}").selectExpr(
        *get_slice_keys(slices_df, without="month"),
        "month",
        "offered",
        "originated",
        "credit_usd",
        "credit_lc",
        conversion_rate_expr(1),
        TICKET_USD_EXPR,
        TICKET_LC_EXPR,
    )


def compare_new_vs_returning(slices_df: DataFrame) -> DataFrame:
    """Compare new and returning borrowers.

    Both conversion rates use all offered sellers as the denominator, so lift is the ratio of
    their origination counts.
    """
    origination_diff_expr = "new_originated - old_originated"
    return slices_df.selectExpr(
        *get_slice_keys(slices_df),
        "offered",
        "new_originated",
        "old_originated",
        "new_usd",
        "old_usd",
        f"{percent('new_originated', 'offered', 2)} AS new_cvr",
        f"{percent('old_originated', 'offered', 2)} AS old_cvr",
        f"{percent(_CLASSIFIED_ORIGINATIONS_EXPR, 'offered', 2)} AS total_cvr",
        f"{average_ticket('new_usd', 'new_originated')} AS new_ticket",
        f"{average_ticket('old_usd', 'old_originated')} AS old_ticket",
        f"{ratio('new_originated', 'old_originated', 2, otherwise=None)} AS lift",
        f"{_share_expr(origination_diff_expr, 'old_originated')} AS lift_pct",
        f"{_share_expr('new_originated', _CLASSIFIED_ORIGINATIONS_EXPR)} AS new_mix",
    )


def new_user_share(slices_df: DataFrame) -> DataFrame:
    """Compute first-time borrowers' share of all attributed originations and USD volume."""
    measures = ["originated", "credit_usd", "new_originated", "new_usd"]
    return slices_df.selectExpr(
        *get_slice_keys(slices_df), *measures, *_new_borrower_share_exprs()
    )


def penetration(
    slices_df: DataFrame, universe_cube: DataFrame, campaign: Campaign
) -> DataFrame:
    """Compute the card's share of all offers, originations and USD volume.

    The universe is filtered by site and month only. It also counts sellers and renewals more
    strictly than the funnel does, so a share may exceed 100%.
    """
    measures = ["offered", "originated", "credit_usd", *_UNIVERSE_TOTAL_COLUMNS]
    return _join_universe_totals(slices_df, universe_cube, campaign).selectExpr(
        *get_slice_keys(slices_df), *measures, *_universe_share_exprs()
    )


def placement_panels(
    slices_df: DataFrame, universe_cube: DataFrame, campaign: Campaign
) -> DataFrame:
    """Compute all placement page metrics for every combination of the six filters.

    Per-site and per-product rows feed the detail table, and per-month rows feed the time series,
    so both respect every filter and can be broken down by product and segment.
    """
    return _join_universe_totals(slices_df, universe_cube, campaign).selectExpr(
        *get_slice_keys(slices_df),
        *("offered", "views", "clicks", "simulator", "review", "originated"),
        *("offer_usd", "offer_lc", "credit_usd", "credit_lc"),
        *(conversion_rate_expr(2), TICKET_USD_EXPR, TICKET_LC_EXPR),
        *_universe_share_exprs(),
        *_new_borrower_share_exprs(),
    )


def _join_universe_totals(
    slices_df: DataFrame, universe_cube: DataFrame, campaign: Campaign
) -> DataFrame:
    measures = {column: column for column in _UNIVERSE_TOTAL_COLUMNS}
    universe_df = aggregate_slices(
        universe_cube, filters(campaign, "site", "month"), measures, dense=False
    )
    return slices_df.join(universe_df, ["site", "month"], "left").selectExpr(
        *slices_df.columns,
        *(f"coalesce({column}, 0) AS {column}" for column in measures),
    )


def _universe_share_exprs() -> list[str]:
    return [
        f"{_share_expr('offered', 'all_offered')} AS offered_pct",
        f"{_share_expr('originated', 'all_originated')} AS originated_pct",
        f"{_share_expr('credit_usd', 'all_credit_usd')} AS usd_pct",
    ]


def _new_borrower_share_exprs() -> list[str]:
    return [
        f"{_share_expr('new_originated', 'originated')} AS new_pct",
        f"{_share_expr('new_usd', 'credit_usd')} AS new_usd_pct",
    ]


def _share_expr(numerator: str, denominator: str) -> str:
    return percent(numerator, denominator, 1, otherwise=None)
