"""Slowly changing dimension (SCD Type 2) history built from the monthly seller snapshots.

Each row is a span of months with unchanged attributes: ``cust_id``, ``site``, ``from_month_id``,
``to_month_id``, ``segment``, ``eligible`` and ``is_current``. A seller's window partition holds at
most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.functions.dates import is_month_id, next_month_id
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.plans.activity import SELLER
from lendfunnel.plans.sellers import PAIR_COUNT_SQL
from lendfunnel.sources.batches import BatchTable
from lendfunnel.sources.folders import Folder

_SCHEMA = (
    "cust_id bigint, site string, from_month_id int, to_month_id int,"
    " segment string, eligible boolean, is_current boolean"
)
_SPAN_COLUMNS = [*SELLER, "from_month_id", "to_month_id", "segment", "eligible"]


def update_history(snapshots_df: DataFrame, output: Folder) -> DataFrame:
    """Update the stored history through the latest snapshot month and return it.

    The first call backfills all earlier months before merging the latest. Later calls reprocess
    from the last stored month, because its snapshot may have been corrected since.
    """
    history_table = BatchTable(output / "seller_history", _SCHEMA)
    valid_df = snapshots_df.filter(f"site IS NOT NULL AND {is_month_id('month_id')}")
    latest_month = _get_column_max(valid_df.filter("is_segment_row"), "month_id")
    if latest_month is None:
        return history_table.latest()
    if history_table.batches():
        start_month = (
            _get_column_max(history_table.latest(), "to_month_id") or latest_month
        )
        if start_month > latest_month:
            raise ValueError(
                f"the history reaches {start_month}, but the snapshots end at {latest_month}"
            )
    else:
        start_month = latest_month
        backfill_df = merge_spans(
            build_monthly_spans(valid_df.filter(f"month_id < {start_month}"))
        )
        history_table.add(
            0, _add_is_current(backfill_df, _previous_month_id(start_month))
        )
    merged_df = merge_months(history_table.latest(), valid_df, start_month)
    history_table.add(
        history_table.batches()[-1] + 1, _add_is_current(merged_df, latest_month)
    )
    return history_table.latest()


def build_monthly_spans(snapshots_df: DataFrame) -> DataFrame:
    """Build a one-month span for each seller and month that has a segment row.

    Conflicting segments resolve to the minimum value.
    """
    monthly_states_df = summarize(
        snapshots_df,
        [*SELLER, "month_id"],
        segment="min(segment)",
        eligible=f"{PAIR_COUNT_SQL} > 0",
        listed="max(is_segment_row)",
    )
    return monthly_states_df.filter("listed").selectExpr(
        *SELLER,
        "month_id AS from_month_id",
        "month_id AS to_month_id",
        "segment",
        "eligible",
    )


def merge_months(
    history_df: DataFrame, snapshots_df: DataFrame, start_month: int
) -> DataFrame:
    """Extend, close or open spans using the snapshots from ``start_month`` onward.

    Existing history for those months is replaced, so the merge is idempotent. Spans that were
    closed earlier bypass the shuffle.
    """
    previous_month = _previous_month_id(start_month)
    truncated_df = history_df.filter(f"from_month_id <= {previous_month}").selectExpr(
        "* EXCEPT (to_month_id)", f"least(to_month_id, {previous_month}) AS to_month_id"
    )
    new_spans_df = build_monthly_spans(
        snapshots_df.filter(f"month_id >= {start_month}")
    )
    return union_by_name(
        truncated_df.filter(f"to_month_id < {previous_month}"),
        merge_spans(
            union_by_name(
                truncated_df.filter(f"to_month_id = {previous_month}"), new_spans_df
            )
        ),
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each seller's adjacent spans with the same state (gaps and islands)."""
    seller_window = f"OVER (PARTITION BY {', '.join(SELLER)} ORDER BY from_month_id)"
    is_continuation = (
        f"lag({next_month_id('to_month_id')}) {seller_window} <=> from_month_id"
        f" AND lag(segment) {seller_window} <=> segment AND lag(eligible) {seller_window} <=> eligible"
    )
    islands_df = spans_df.selectExpr(
        *_SPAN_COLUMNS, f"{is_continuation} AS continues"
    ).selectExpr(
        "* EXCEPT (from_month_id)",
        f"max(IF(continues, NULL, from_month_id)) {seller_window} AS from_month_id",
    )
    group_keys = [column for column in _SPAN_COLUMNS if column != "to_month_id"]
    return summarize(islands_df, group_keys, to_month_id="max(to_month_id)")


def _add_is_current(spans_df: DataFrame, latest_month: int) -> DataFrame:
    return spans_df.selectExpr(
        *_SPAN_COLUMNS, f"to_month_id = {latest_month} AS is_current"
    )


def _get_column_max(df: DataFrame, column: str) -> int | None:
    return summarize(df, [], highest=f"max({column})").first().highest


def _previous_month_id(month_id: int) -> int:
    year, month = divmod(month_id, 100)
    return month_id - 1 if month > 1 else (year - 1) * 100 + 12
