"""Control totals for validating the cubes written by a refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import array_literal, literal
from lendfunnel.functions.labels import month_name
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.reports.slices import SIMULATOR_STEP
from lendfunnel.sources.snapshots import COHORT, EXPOSURE, MONTHLY, UNIVERSE

_SITE_MONTH_COLUMNS = ["site", "month", f"{month_name('month')} AS month_name"]

# Map each cube's measures to common control columns: sellers, stages, originations and USD lent.
_FUNNEL_CONTROL_COLUMNS = (
    "offered AS sellers",
    f"IF(step >= {SIMULATOR_STEP}, offered, 0) AS simulator",
    "originated",
    "coalesce(credit_usd, 0) AS credit_usd",
)
_CONTROL_COLUMNS = {
    MONTHLY: _FUNNEL_CONTROL_COLUMNS,
    EXPOSURE: ("clicks AS sellers", "views"),
    COHORT: (*_FUNNEL_CONTROL_COLUMNS, "views"),
    UNIVERSE: (
        "all_offered AS sellers",
        "all_originated AS originated",
        "all_credit_usd AS credit_usd",
    ),
}

# For each cube, map the comparison's output columns to the measures they aggregate.
_COMPARISON_MEASURES = {
    MONTHLY: {"monthly_offered": "offered", "monthly_originated": "originated"},
    EXPOSURE: {"views": "views_all", "clicks": "clicks"},
    COHORT: {
        "cohort_offered": "offered",
        "cohort_originated": "originated",
        "cohort_credit_usd": "credit_usd",
    },
    UNIVERSE: {
        name: name for name in ("all_offered", "all_originated", "all_credit_usd")
    },
}


def compute_monthly_controls(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, seller, origination and USD totals per cube, site and month."""
    return summarize(
        _union_control_rows(cubes),
        ["dataset", *_SITE_MONTH_COLUMNS],
        cube_rows="count(*)",
        sellers="sum(sellers)",
        originated="sum(originated)",
        credit_usd="sum(credit_usd)",
    )


def compute_funnel_controls(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """Return totals per cube, site and month, including stages derived from the three logs."""
    measures = ("sellers", "views", "simulator", "originated", "credit_usd")
    aggregations = {name: f"sum({name})" for name in measures}
    group_keys = ["dataset", "site", "month"]
    return summarize(
        _union_control_rows(cubes), group_keys, cube_rows="count(*)", **aggregations
    )


def compute_cube_sizes(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and seller counts per cube, with zeros for empty cubes."""
    control_df = _union_control_rows(cubes)
    names_df = control_df.sparkSession.sql(
        f"SELECT explode({array_literal(cubes)}) AS dataset"
    )
    return summarize(
        union_by_name(control_df, names_df),
        ["dataset"],
        cube_rows="count(sellers)",
        sellers="coalesce(sum(sellers), 0)",
    )


def compare_cube_totals(cubes: Mapping[str, DataFrame]) -> DataFrame:
    """Return the main totals of all four cubes side by side, one row per site and month."""
    cube_dfs, aggregations = [], {}
    for name, columns in _COMPARISON_MEASURES.items():
        aliased_columns = (
            f"{measure} AS {column}" for column, measure in columns.items()
        )
        cube_dfs.append(cubes[name].selectExpr("site", "month", *aliased_columns))
        aggregations |= {column: f"coalesce(sum({column}), 0)" for column in columns}
    # views_all repeats on every product row of a site and month, so summing would overcount.
    aggregations["views"] = "coalesce(max(views), 0)"
    return summarize(union_by_name(*cube_dfs), _SITE_MONTH_COLUMNS, **aggregations)


def _union_control_rows(cubes: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        *(
            cube.selectExpr(
                f"{literal(name)} AS dataset", "site", "month", *_CONTROL_COLUMNS[name]
            )
            for name, cube in cubes.items()
        )
    )
