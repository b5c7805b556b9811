"""Streaming jobs that append touches and attributed credits once, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import literal, is_in, record, explode_records
from lendfunnel.operators.grouping import union_by_name
from lendfunnel.plans.activity import SELLER, SELLER_PRODUCT_KEYS
from lendfunnel.plans.attribution import touched_credits
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import CLICK, VIEW, is_event_sql
from lendfunnel.sources.batches import AppendTable
from lendfunnel.sources.folders import Folder
from lendfunnel.streaming.runner import StreamJob
from lendfunnel.streaming.state import track_seen_flags


def audience_job(data: Datasets, output: Folder) -> StreamJob:
    """Build a job that appends each touch once both its first view and first click have arrived."""
    touches_df = _detect_new_touches(data)
    table = AppendTable(output / "audience", touches_df.schema, ["touch_date"])
    return StreamJob(touches_df, table, table.current)


def attributed_credits_job(data: Datasets, output: Folder) -> StreamJob:
    """Build a job that appends each credit once it matches a touch in its attribution window.

    New touches and credits are buffered in a staging table, which is far cheaper per row than
    stream-stream join state. Each micro-batch then applies the daily refresh's attribution rule,
    limited to the sellers in that batch and the dates it can affect.
    """
    window_offsets = range(data.campaign.attribution_days + 1)
    credit_columns = [
        "credit_id",
        "offer_id",
        *SELLER_PRODUCT_KEYS,
        "created_date",
        "amount_usd",
    ]
    credits_df = data.promoted_credits.selectExpr(*credit_columns)
    # Touches share the credit schema and are identified by a null credit_id.
    changes_df = union_by_name(
        credits_df,
        _detect_new_touches(data).withColumnRenamed("touch_date", "created_date"),
    )
    sort_columns = ["created_date", "cust_id"]
    staging_table = AppendTable(
        output / "credits_and_touches", changes_df.schema, sort_columns
    )
    attributed_table = AppendTable(
        output / "attributed_credits", credits_df.schema, sort_columns
    )

    def attribute_credits(batch_id: int) -> None:
        batch_sellers_df = staging_table.read([batch_id]).select(*SELLER_PRODUCT_KEYS)

        def filter_affected_rows(df: DataFrame, dates: Iterable[date]) -> DataFrame:
            date_filtered_df = df.filter(is_in("created_date", dates))
            return date_filtered_df.join(
                batch_sellers_df.distinct(), SELLER_PRODUCT_KEYS, "left_semi"
            )

        credit_dates = _shift_dates(
            staging_table.values_in(batch_id, "created_date"), window_offsets
        )
        touch_dates = _shift_dates(credit_dates, [-offset for offset in window_offsets])
        staged_df = staging_table.current(before=batch_id + 1)
        touches_df = filter_affected_rows(
            staged_df.filter("credit_id IS NULL"), touch_dates
        )
        matched_df = touched_credits(
            filter_affected_rows(
                staged_df.filter("credit_id IS NOT NULL"), credit_dates
            ),
            touches_df.withColumnRenamed("created_date", "touch_date"),
            data.campaign,
        )
        emitted_df = filter_affected_rows(
            attributed_table.current(before=batch_id), credit_dates
        )
        attributed_table.add(
            batch_id,
            matched_df.join(emitted_df, "credit_id", "left_anti").selectExpr(
                *credit_columns
            ),
        )

    return StreamJob(
        changes_df,
        staging_table,
        attributed_table.current,
        afterwards=attribute_credits,
    )


def _detect_new_touches(data: Datasets) -> DataFrame:
    products = data.campaign.products
    conditions = {
        "view": is_event_sql(VIEW),
        **{f"click_{p}": is_event_sql(CLICK, p) for p in products},
    }
    explode_products_expr = explode_records(
        record(
            product=literal(p),
            is_new=f"has_click_{p} AND NOT (had_view AND had_click_{p})",
        )
        for p in products
    )
    return (
        track_seen_flags(data.card_events, [*SELLER, "event_date"], conditions)
        .selectExpr("*", explode_products_expr)
        .filter("has_view AND is_new")
        .selectExpr(*SELLER_PRODUCT_KEYS, "event_date AS touch_date")
    )


def _shift_dates(dates: Iterable[date], offsets: Iterable[int]) -> list[date]:
    return sorted({day + timedelta(offset) for offset in offsets for day in dates})
