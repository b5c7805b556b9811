"""Incremental updates of the touch table from batches of views and clicks."""

from __future__ import annotations

from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, Row

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import month_start
from lendfunnel.functions.daysets import explode_day_offsets, has_offset
from lendfunnel.functions.expressions import literal, is_in
from lendfunnel.functions.scope import in_period
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.plans.activity import (
    EVENT_MONTH,
    SELLER_MONTH_KEYS,
    SELLER_PRODUCT_KEYS,
    explode_clicked_products,
    product_columns,
    build_seller_activity,
)
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import EVENT_DATE_COLUMNS
from lendfunnel.runtime import persisted
from lendfunnel.sources.batches import BatchTable
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.tables import Sources

_LOG_TABLES = ("tracks", "card_clicks")
_ARRIVAL_MONTH = f"{month_start('loaded_ts')} AS arrival"


class TouchTable:
    """Stored touches (same-day view and click), plus the state needed to match late events.

    Each committed batch records a watermark per log: the latest ``loaded_ts`` read and the number
    of rows with that timestamp. Reads include the watermark itself, so one log may lag behind the
    other or append rows with the same timestamp. Days are stored as bitmasks, so reprocessing a row
    is idempotent.
    """

    def __init__(self, output: Folder, campaign: Campaign) -> None:
        self.campaign = campaign
        self._clicks = product_columns("clicks", campaign)
        bitmask_ddl = ", ".join(f"{name} bigint" for name in ("views", *self._clicks))
        self.seen = BatchTable(
            output / "seen",
            f"cust_id bigint, site string, month date, arrival date, {bitmask_ddl}",
        )
        self.touches = BatchTable(
            output / "touches",
            "cust_id bigint, site string, product string, touch_date date, added_in date",
        )

    def catch_up(self, sources: Sources) -> None:
        """Process the rows loaded since the last committed batch, one batch per arrival month.

        The logs are parsed once, regardless of how many batches are pending.
        """
        self.seen.folder.pin_settings(self.campaign.settings())
        watermarks = self._marks()
        log_filters = {
            log: f"loaded_ts >= TIMESTAMP_NTZ {literal(watermarks[log][0])}"
            for log in watermarks
        }
        sources = sources.replacing(
            **{log: sources[log].filter(log_filters[log]) for log in log_filters}
        )
        pending_loads = [
            row
            for row in self._deliveries(sources)
            if list(row.mark) != watermarks.get(row.log)
        ]
        if not pending_loads:
            return
        activity_df = build_seller_activity(
            Datasets(sources, self.campaign).card_events,
            self.campaign,
            per=[EVENT_MONTH, _ARRIVAL_MONTH],
        ).selectExpr(*self.seen.schema.names)
        committed_batches = self.touches.batches()
        state_batches = self.seen.batches()
        loads_by_month = groupby(pending_loads, key=lambda row: row.arrival)
        with persisted(activity_df):
            # Skip any batch left partially written by a failure. Its rows will be reprocessed.
            for batch, (arrival_month, loads) in enumerate(
                loads_by_month, start=max(state_batches, default=0) + 1
            ):
                event_months = set()
                for load in loads:
                    watermarks[load.log] = list(load.mark)
                    event_months.update(load.months)
                self.seen.add(
                    batch, activity_df.filter(f"arrival = {literal(arrival_month)}")
                )
                self.touches.add(
                    batch,
                    self._completed_by(batch, committed_batches, sorted(event_months)),
                )
                self.touches.folder.add_record(_watermark_file_name(batch), watermarks)
                committed_batches.append(batch)

    def read(self) -> DataFrame:
        """Read all touches. ``added_in`` is the arrival month of the later of view and click."""
        return self.touches.read().drop("batch")

    def _marks(self) -> dict[str, list]:
        folder = self.touches.folder
        watermark_files = filter(
            folder.has, map(_watermark_file_name, reversed(self.touches.batches()))
        )
        return next(map(folder.read_record, watermark_files), {})

    def _deliveries(self, sources: Sources) -> list[Row]:
        """Collect the watermark (``mark``) and event ``months`` per ``arrival`` and ``log``."""
        log_dfs = (
            sources[log].selectExpr(
                f"{literal(log)} AS log",
                f"{EVENT_DATE_COLUMNS[log]} AS event_date",
                "loaded_ts",
            )
            for log in _LOG_TABLES
        )
        timestamp_stats_df = summarize(
            union_by_name(*log_dfs).filter(in_period("event_date", self.campaign)),
            ["log", "loaded_ts"],
            loaded="count(*)",
            earliest="min(event_date)",
            latest="max(event_date)",
        )
        monthly_loads_df = summarize(
            timestamp_stats_df,
            [_ARRIVAL_MONTH, "log"],
            mark="struct(string(max(loaded_ts)), max_by(loaded, loaded_ts))",
            months=f"sequence({month_start('min(earliest)')}, max(latest), INTERVAL 1 MONTH)",
        )
        return sorted(monthly_loads_df.collect())

    def _completed_by(
        self, batch: int, committed_batches: list[int], event_months: list[date]
    ) -> DataFrame:
        """Return a batch's new touches with their arrival month, excluding committed ones."""
        bitmask_columns = ["views", *self._clicks]
        by_arrival_df = summarize(
            self.seen.read([*committed_batches, batch]).filter(
                is_in("month", event_months)
            ),
            [*SELLER_MONTH_KEYS, "arrival"],
            **{column: f"bit_or({column})" for column in bitmask_columns},
            **{
                f"old_{column}": f"bit_or(IF(batch < {batch}, {column}, 0L))"
                for column in bitmask_columns
            },
        )

        def build_touch_mask(
            view_column: str, click_column: str, frame_end: str
        ) -> str:
            frame = f"ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
            window = f"OVER (PARTITION BY {', '.join(SELLER_MONTH_KEYS)} {frame})"
            return f"coalesce(bit_or({view_column}) {window} & bit_or({click_column}) {window}, 0L)"

        new_touches_df = by_arrival_df.selectExpr(
            *SELLER_MONTH_KEYS,
            "arrival AS added_in",
            *(
                f"{build_touch_mask('views', click_column, 'CURRENT ROW')}"
                f" & ~{build_touch_mask('views', click_column, '1 PRECEDING')}"
                f" & ~{build_touch_mask('old_views', f'old_{click_column}', 'UNBOUNDED FOLLOWING')} AS {click_column}"
                for click_column in self._clicks
            ),
        )
        return (
            explode_clicked_products(new_touches_df, self.campaign)
            .selectExpr("*", f"{explode_day_offsets()} AS day")
            .filter(has_offset("clicks", "day"))
            .selectExpr(
                *SELLER_PRODUCT_KEYS, "date_add(month, day) AS touch_date", "added_in"
            )
        )


def _watermark_file_name(batch: int) -> str:
    return f"_marks-{batch}.json"
