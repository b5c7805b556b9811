"""Aggregation, deduplication, row replication and union helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_REPEAT_BLOCK_SIZE = 65_536


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by columns or aliased expressions, and compute named aggregates."""
    return rows.groupBy(*map(expr, keys)).agg(
        *(expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``, which should have no ties.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles only one row
    per task.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        rows.selectExpr("*", f"{row_number} AS _position")
        .filter("_position = 1")
        .drop("_position")
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col`` and drop that column. Reads ``rows`` twice.

    Rows with very large counts are first split into blocks and repartitioned to avoid skew.
    """
    blocks = (
        rows.filter(f"{count_col} > {_REPEAT_BLOCK_SIZE}")
        .selectExpr(
            "*",
            f"explode(sequence(0L, {count_col} - 1, {_REPEAT_BLOCK_SIZE}L)) AS _done",
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, "_done")
        .selectExpr(
            f"* EXCEPT ({count_col}, _done)",
            f"least({count_col} - _done, {_REPEAT_BLOCK_SIZE}) AS {count_col}",
        )
    )
    return (
        union_by_name(rows.filter(f"{count_col} <= {_REPEAT_BLOCK_SIZE}"), blocks)
        .selectExpr("*", f"explode(sequence(1L, {count_col})) AS _copy")
        .drop(count_col, "_copy")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    result = dfs[0]
    for df in dfs[1:]:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
