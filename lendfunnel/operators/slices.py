"""Cube subtotals for every combination of filter values that a user can select."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import (
    LiteralValue,
    all_of,
    array_literal,
    literal,
    is_in,
)
from lendfunnel.operators.grouping import union_by_name, summarize

ALL = "ALL"


@dataclass(frozen=True)
class SliceFilter:
    """A dropdown filter on the string expression ``value``, offering ``choices`` plus ALL.

    Without fixed choices it offers every distinct non-null value, so the cardinality must be
    bounded, as with the months of the period. A row whose value is not a choice matches only ALL.
    """

    name: str
    value: str
    choices: Sequence[str] | None = None

    def passed(self) -> str:
        """Return a SQL expression for the array of choices that a row matches."""
        is_choice = f"{self.value} IS NOT NULL"
        if self.choices is not None:
            is_choice = is_in(self.value, self.choices)
        return f"IF({is_choice}, array({self.value}, {literal(ALL)}), array({literal(ALL)}))"

    def offered(self) -> str:
        """Return a SQL aggregate expression for the array of all choices, including ALL."""
        values = (
            f"collect_set({self.value})"
            if self.choices is None
            else array_literal(self.choices)
        )
        return f"array_append({values}, {literal(ALL)})"


def explode_slices(
    rows: DataFrame, filters: Sequence[SliceFilter], *columns: str
) -> DataFrame:
    """Select ``columns`` and explode each row into every combination of choices it matches."""
    return _explode_combinations(_add_filter_choices(rows, filters, columns), filters)


def aggregate_slices(
    cube: DataFrame,
    filters: Sequence[SliceFilter],
    measures: Mapping[str, str],
    *,
    dense: bool = True,
) -> DataFrame:
    """Sum measures for each combination of choices, treating nulls as zero.

    With ``dense``, a placeholder row that matches every choice ensures all combinations appear.
    """
    rows = _add_filter_choices(
        cube, filters, [f"{expr} AS {name}" for name, expr in measures.items()]
    )
    if dense:
        rows = union_by_name(
            rows, summarize(cube, [], **{f.name: f.offered() for f in filters})
        )
    return summarize(
        _explode_combinations(rows, filters),
        [f.name for f in filters],
        **{name: f"coalesce(sum({name}), 0L)" for name in measures},
    )


def select_slice(rows: DataFrame, /, **choices: LiteralValue) -> DataFrame:
    """Filter to rows whose columns equal the given values. ``None`` values are ignored."""
    active_filters = {
        name: value for name, value in choices.items() if value is not None
    }
    return rows.filter(
        all_of(
            *(f"`{name}` = {literal(value)}" for name, value in active_filters.items())
        )
    )


def select_unfiltered_slices(slices: DataFrame, *filter_names: str) -> DataFrame:
    """Return the slices where the named filters are ALL, and drop those columns."""
    return select_slice(slices, **dict.fromkeys(filter_names, ALL)).drop(*filter_names)


def _add_filter_choices(
    rows: DataFrame, filters: Sequence[SliceFilter], columns: Sequence[str]
) -> DataFrame:
    return rows.selectExpr(*(f"{f.passed()} AS {f.name}" for f in filters), *columns)


def _explode_combinations(rows: DataFrame, filters: Sequence[SliceFilter]) -> DataFrame:
    filter_names = [f.name for f in filters]
    return rows.selectExpr(
        *(f"explode({name}) AS {name}" for name in filter_names),
        f"* EXCEPT ({', '.join(filter_names)})",
    )
