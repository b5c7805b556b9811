"""Analysis of the holdout experiment, which withheld the card from a random subset of sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import literal
from lendfunnel.functions.scope import in_scope
from lendfunnel.operators.grouping import summarize
from lendfunnel.operators.slices import aggregate_slices
from lendfunnel.reports.slices import filters


def get_trial_participants(holdout: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the trial's in-scope sellers, with a ``converted`` flag as of the run date."""
    converted = f"credit_date BETWEEN created_date AND {literal(campaign.run_date)}"
    return holdout.filter(in_scope("created_date", campaign)).selectExpr(
        "*", f"coalesce({converted}, false) AS converted"
    )


def holdout_lift(holdout: DataFrame, campaign: Campaign) -> DataFrame:
    """Estimate the card's incremental conversions per site and product, with ALL subtotals.

    This is an intention-to-treat analysis: sellers count in their assigned arm whether or not they
    saw the card, since only the assignment is random. The estimates are null if an arm is empty.
    """
    counts = {
        "shown": "count_if(NOT withheld)",
        "control": "count_if(withheld)",
        "shown_converted": "count_if(NOT withheld AND converted)",
        "control_converted": "count_if(withheld AND converted)",
    }
    keys = ["site", "product"]
    arm_counts = summarize(get_trial_participants(holdout, campaign), keys, **counts)
    p = "try_divide(shown_converted, shown)"
    q = "try_divide(control_converted, control)"
    variance = (
        f"try_divide({p} * (1 - {p}), shown) + try_divide({q} * (1 - {q}), control)"
    )
    totals = aggregate_slices(
        arm_counts, filters(campaign, *keys), {n: n for n in counts}, dense=False
    )
    return totals.selectExpr(
        "*",
        f"shown * ({p} - {q}) AS extra_conversions",
        f"shown * sqrt({variance}) AS std_error",
        f"try_divide({p}, {q}) AS lift",
    )
