"""Decomposition of month-over-month conversion changes into mix and rate effects.

Based on Kitagawa, "Components of a Difference Between Two Rates" (1955). Each change is weighted
by the mean of the two months, so the effects sum to the total change with no residual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendfunnel.operators.grouping import summarize

SEGMENT_KEYS = ("site", "product", "segment")


def decompose_conversion_change(
    cube: DataFrame, segment_keys: Sequence[str] = SEGMENT_KEYS
) -> DataFrame:
    """Compute each segment's contribution to the monthly conversion change, in percentage points.

    ``rate_effect`` is due to the change in the segment's conversion rate. ``mix_effect`` is due to
    the change in its share of offers, and is positive if an above-average segment grew or a
    below-average one shrank. A segment missing from one month gets a zero share there and reuses
    the other month's rate, so it has only a mix effect. Null keys are grouped like any other value.
    A month is returned only if the cube also contains the previous month.
    """
    count_exprs = {
        "prev_offered": "sum(IF(age = 1, offered, 0))",
        "prev_originated": "sum(IF(age = 1, originated, 0))",
        "offered": "sum(IF(age = 0, offered, 0))",
        "originated": "sum(IF(age = 0, originated, 0))",
    }
    with_prev_month = summarize(
        cube.selectExpr(
            "month",
            *segment_keys,
            "offered",
            "originated",
            "explode(array(0, 1)) AS age",
        ),
        ["add_months(month, age) AS month", *segment_keys],
        **count_exprs,
    )
    total_exprs = (
        f"sum({name}) OVER (PARTITION BY month) AS all_{name}" for name in count_exprs
    )
    with_totals = with_prev_month.selectExpr("*", *total_exprs).filter(
        "all_offered > 0 AND all_prev_offered > 0"
    )

    share = "offered / all_offered"
    prev_share = "prev_offered / all_prev_offered"
    rate = f"coalesce({_conversion_rate()}, {_conversion_rate('prev_')})"
    prev_rate = f"coalesce({_conversion_rate('prev_')}, {_conversion_rate()})"
    excess_rate = f"({rate} + {prev_rate}) / 2 - ({_conversion_rate('all_')} + {_conversion_rate('all_prev_')}) / 2"
    return with_totals.selectExpr(
        *with_prev_month.columns,
        f"({rate} - {prev_rate}) * ({share} + {prev_share}) / 2 AS rate_effect",
        f"({share} - {prev_share}) * ({excess_rate}) AS mix_effect",
    )


def _conversion_rate(prefix: str = "") -> str:
    return f"try_divide(100D * {prefix}originated, {prefix}offered)"
