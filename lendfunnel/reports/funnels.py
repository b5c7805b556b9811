"""Funnel reports per slice. Steps are counted independently, so counts may rise between steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import literal, record
from lendfunnel.functions.ratios import percent
from lendfunnel.reports.slices import is_all, get_slice_keys

# Funnel definitions: map each step's display name to the measure that counts its sellers.
STANDARD_STEPS = {
    "Oferta": "offered",
    "Views": "views",
    "Clicks": "clicks",
    "Simulador": "simulator",
    "R&C": "review",
    "Congrats": "originated",
}
PLACEMENT_STEPS = {
    "Oferta": "offered",
    "Views": "views",
    "Clicks": "clicks",
    "Loan Amount": "loan_amount",
    "Loan Term": "loan_term",
    "R&C": "review",
    "Originación": "originated",
}


def build_funnel(
    slices_df: DataFrame, steps: Mapping[str, str] = STANDARD_STEPS
) -> DataFrame:
    """Return one row per slice and step, with conversion from the offer and previous steps."""
    keys = get_slice_keys(slices_df)
    return slices_df.selectExpr(
        *keys, "offered", f"inline({_step_array_expr(steps)})"
    ).selectExpr(
        *keys,
        "step_no",
        "step_name",
        "sellers",
        f"{_pct_of_offered_expr('sellers')} AS pct_of_offered",
        f"{percent('sellers', 'previous_sellers', 1, otherwise=None)} AS pct_of_previous",
    )


def origination_funnel(slices_df: DataFrame) -> DataFrame:
    """Build a funnel per product, where the view step counts viewers who clicked any product."""
    funnel_df = build_funnel(
        slices_df.filter(f"NOT {is_all('product')}"),
        {**STANDARD_STEPS, "Views": "views_all"},
    )
    return funnel_df.selectExpr(
        *get_slice_keys(slices_df),
        "step_no",
        "step_name",
        "sellers",
        "IF(step_no = 1, 100D, pct_of_offered) AS pct_of_offered",
    )


def stage_conversion(slices_df: DataFrame) -> DataFrame:
    """Return the conversion rate from the offer step to each later step, per product."""
    later_steps = list(STANDARD_STEPS.values())[1:]
    return slices_df.filter(f"NOT {is_all('product')}").selectExpr(
        *get_slice_keys(slices_df),
        "offered",
        *(f"{_pct_of_offered_expr(step)} AS {step}_pct" for step in later_steps),
    )


def largest_drop(
    slices_df: DataFrame, steps: Mapping[str, str] = STANDARD_STEPS
) -> DataFrame:
    """Return the step with the highest drop-off rate per slice, omitting slices with no drop-off.

    Rates are cross-multiplied for an exact comparison. Ties resolve to the earlier step.
    """
    drop_steps_expr = f"filter({_step_array_expr(steps)}, step -> step.sellers < step.previous_sellers)"
    has_lower_conversion = (
        "CAST(step.sellers AS DECIMAL(19)) * worst.previous_sellers"
        " < CAST(worst.sellers AS DECIMAL(19)) * step.previous_sellers"
    )
    worst_step_expr = f"reduce(losses, get(losses, 0), (worst, step) -> IF({has_lower_conversion}, step, worst))"
    drop_pct_expr = percent(
        "worst.previous_sellers - worst.sellers", "worst.previous_sellers", 0
    )
    keys = get_slice_keys(slices_df)
    return (
        slices_df.selectExpr(*keys, f"{drop_steps_expr} AS losses")
        .filter("size(losses) > 0")
        .selectExpr(*keys, f"{worst_step_expr} AS worst")
        .selectExpr(*keys, "worst.*", f"CAST({drop_pct_expr} AS INT) AS drop_pct")
    )


def _pct_of_offered_expr(measure: str) -> str:
    """Build the percentage of offered, using a base of 1 so activity without offers still shows."""
    return percent(measure, "greatest(offered, 1)", 1)


def _step_array_expr(steps: Mapping[str, str]) -> str:
    previous_measures = ["CAST(NULL AS BIGINT)", *steps.values()]
    step_structs = (
        record(
            step_no=literal(index + 1),
            step_name=literal(name),
            previous_sellers=previous_measures[index],
            sellers=measure,
        )
        for index, (name, measure) in enumerate(steps.items())
    )
    return f"array({', '.join(step_structs)})"
