"""Range and as-of joins on dates, and a left join for a skewed right side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendfunnel.functions.expressions import all_of
from lendfunnel.operators.grouping import union_by_name

# Dates are grouped into buckets of 2**5 = 32 days.
_BUCKET_BITS = 5


def range_join(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    day: str,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the spans that match on ``keys`` and contain its ``day``.

    Spans run from ``first_day`` to ``last_day``, inclusive. Each is exploded into the date buckets
    it overlaps, and the bucket becomes an extra join key. A point is therefore compared only with
    nearby spans, and a hot key is spread across its buckets. Each side gets its own shuffle, which
    lets AQE split any partitions that are still skewed.
    """
    buckets = f"sequence({_bucket('first_day')}, {_bucket('last_day')})"
    bucketed_spans = (
        spans.filter("first_day <= last_day")
        .selectExpr("*", f"explode({buckets}) AS _bucket")
        .withColumnsRenamed({key: f"_{key}" for key in keys})
    )
    condition = all_of(
        *(f"{key} = _{key}" for key in keys),
        f"{_bucket(day)} = _bucket",
        f"{day} >= first_day AND {day} <= last_day",
    )
    helper_cols = ["_bucket", "first_day", "last_day", *(f"_{key}" for key in keys)]
    return points.join(bucketed_spans, expr(condition), how).drop(*helper_cols)


def add_validity_intervals(
    history: DataFrame, keys: Sequence[str], day: str, expiry: str
) -> DataFrame:
    """Add the interval during which each row is the latest for its key, capped at ``expiry``.

    ``history`` must be unique per key and day, which limits each window partition to one row per
    calendar day.
    """
    next_start = f"lead({day}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {day})"
    return history.selectExpr(
        "*",
        f"{day} AS first_day",
        f"least(date_sub({next_start}, 1), {expiry}) AS last_day",
    )


def asof_join(
    points: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    day: str,
    history_day: str,
    expiry: str,
    since: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the latest unexpired history row for its keys on or before its ``day``.

    A key's validity intervals do not overlap, so each point matches at most one row and no ranking
    is needed. If no point is earlier than ``since``, pass it to prune history superseded by that
    date before the join.
    """
    spans = add_validity_intervals(history, keys, history_day, expiry)
    if since:
        clipped_start = expr(f"IF(first_day < {since}, {since}, first_day)")
        spans = spans.withColumn("first_day", clipped_start)
    return range_join(points, spans, keys, day, how)


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join without skew, even if one left row matches a large share of the right side.

    AQE can split a skewed right side in an inner join but not in a left outer join, so this unions
    an inner join with an anti join against the distinct right keys. If the left keys are known to
    be non-null, both joins reuse the same shuffle of the left side.
    """
    unmatched = left.join(right.select(*keys).distinct(), list(keys), "left_anti")
    return union_by_name(left.join(right, list(keys)), unmatched)


def _bucket(day: str) -> str:
    return f"shiftright(unix_date({day}), {_BUCKET_BITS})"
