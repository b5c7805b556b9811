"""Operations on spans: inclusive date ranges from ``first_day`` to ``last_day``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.functions.dates import explode_date_range, month_start
from lendfunnel.functions.expressions import (
    LiteralValue,
    all_of,
    array_literal,
    literal,
    record,
    explode_records,
)
from lendfunnel.operators.grouping import union_by_name, summarize


def clip(intervals: DataFrame, start: date, end: date) -> DataFrame:
    """Add the span where each ``start_date`` to ``end_date`` interval overlaps a period.

    Intervals that are open-ended, reversed or outside the period are dropped.
    """
    overlaps = all_of(
        "start_date <= end_date",
        f"start_date <= {literal(end)}",
        f"end_date >= {literal(start)}",
    )
    return intervals.filter(overlaps).selectExpr(
        "*",
        f"greatest(start_date, {literal(start)}) AS first_day",
        f"least(end_date, {literal(end)}) AS last_day",
    )


def explode_months(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``month`` that it overlaps."""
    months = f"sequence({month_start('first_day')}, last_day, INTERVAL 1 MONTH)"
    return spans.selectExpr("*", f"explode({months}) AS month")


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent spans per key (gaps and islands).

    ``gap_days`` counts the uncovered days since the previous merged span. Only the longest span
    per ``first_day`` is kept before windowing, so a hot key has at most one row per day.
    """
    longest_spans = summarize(spans, [*keys, "first_day"], last_day="max(last_day)")
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY first_day"
    prev_max_end = f"max(last_day) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_run_ids = longest_spans.selectExpr(
        "*", f"datediff(first_day, {prev_max_end}) - 1 AS gap"
    ).selectExpr("*", f"count_if(gap > 0) OVER ({window_spec}) AS run")
    return summarize(
        with_run_ids,
        [*keys, "run"],
        first_day="min(first_day)",
        last_day="max(last_day)",
        gap_days="max(IF(gap > 0, gap, NULL))",
    ).drop("run")


def build_date_spine(
    spark: SparkSession,
    dimensions: Mapping[str, Sequence[LiteralValue]],
    start: date,
    end: date,
) -> DataFrame:
    """Return one row per ``day`` in a period and combination of dimension values."""
    dimension_exprs = [
        f"explode({array_literal(values)}) AS {name}"
        for name, values in dimensions.items()
    ]
    return spark.range(0, 1, 1, 1).selectExpr(
        *dimension_exprs, f"{explode_date_range(start, end)} AS day"
    )


def count_spans_per_day(
    spans: DataFrame,
    dimensions: Mapping[str, Sequence[LiteralValue]],
    start: date,
    end: date,
) -> DataFrame:
    """Count the active ``spans`` on each ``day`` of a period, grouped by ``dimensions``.

    Each span emits +1 on its first day and -1 on the day after its last, so the cost is independent
    of span length. The running total is computed over one row per group and day.
    """
    deltas = spans.selectExpr(
        *dimensions,
        explode_records(
            [
                record(day="first_day", change="1"),
                record(day="date_add(last_day, 1)", change="-1"),
            ]
        ),
    )
    daily_deltas = summarize(
        union_by_name(
            deltas, build_date_spine(spans.sparkSession, dimensions, start, end)
        ),
        [*dimensions, "day"],
        change="coalesce(sum(change), 0)",
    )
    running_total = (
        f"sum(change) OVER (PARTITION BY {', '.join(dimensions)} ORDER BY day)"
    )
    return daily_deltas.selectExpr(
        *dimensions, "day", f"{running_total} AS spans"
    ).filter(f"day BETWEEN {literal(start)} AND {literal(end)}")
