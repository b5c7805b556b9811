"""Tests for decomposing month-over-month conversion changes into rate and mix effects."""

from collections import Counter

import pytest

from lendfunnel.analysis import queries
from lendfunnel.analysis.changes import decompose_conversion_change
from tests.building import day
from tests.comparing import assert_same_rows, query_definition_rows, rows


def collect_rate_mix_effects(spark, *cube_rows):
    """Return the rate and mix effects for each month and segment in the given cube rows."""
    records = [(day(f"{month}-01"), *rest) for month, *rest in cube_rows]
    schema = "month date, segment string, offered long, originated long"
    effects_df = decompose_conversion_change(
        spark.createDataFrame(records, schema), ["segment"]
    )
    return rows(
        effects_df.selectExpr("month(month)", "segment", "rate_effect", "mix_effect")
    )


def test_conversion_can_fall_while_every_segment_improves(spark):
    # Conversion falls from 42% to 28%: both segment rates gain 10 points, but the mix effect is -24.
    march_rows = [("03", "big", 50, 25), ("03", "big", 30, 15), ("03", None, 20, 2)]
    effects = collect_rate_mix_effects(
        spark, *march_rows, ("04", "big", 20, 12), ("04", None, 80, 16)
    )
    assert_same_rows(effects, [(4, "big", 5.0, -12.0), (4, None, 5.0, -12.0)])


def test_added_or_removed_segment_has_only_mix_effect(spark):
    effects = collect_rate_mix_effects(
        spark, ("2025-12", "old", 10, 1), ("01", "new", 10, 3)
    )
    assert_same_rows(effects, [(1, "new", 0.0, 10.0), (1, "old", 0.0, 10.0)])


def test_non_consecutive_months_are_not_compared(spark):
    assert (
        collect_rate_mix_effects(spark, ("02", "big", 5, 1), ("04", "big", 5, 2))
        == collect_rate_mix_effects(spark)
        == []
    )


def test_effects_sum_to_overall_rate_change(spark, sample_dir):
    offered = Counter()
    originated = Counter()
    total_effects = Counter()
    for month, *counts in query_definition_rows(
        "cohort_cube", sample_dir, "month, offered, originated"
    ):
        offered[month.month] += counts[0]
        originated[month.month] += counts[1]
    for row in queries.conversion_change_drivers(spark, sample_dir).collect():
        total_effects[row.month.month] += row.rate_effect + row.mix_effect
    rates = {month: 100 * originated[month] / offered[month] for month in offered}
    assert dict(total_effects) == pytest.approx(
        {n: rates[n] - rates[n - 1] for n in range(2, 7)}
    )
