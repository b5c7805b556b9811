"""Card reach metrics: frequency response, rolling reach, arrival delay and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import (
    array_literal,
    literal,
    record,
    explode_records,
)
from lendfunnel.operators.grouping import summarize
from lendfunnel.operators.joins import add_validity_intervals
from lendfunnel.operators.spans import count_spans_per_day
from lendfunnel.plans.activity import SELLER, SELLER_MONTH_KEYS, has_any_click_sql
from lendfunnel.plans.events import CLICK, VIEW, is_event_sql
from lendfunnel.runtime import checkpointed


def compute_frequency_response(
    activity: DataFrame, sellers: DataFrame, campaign: Campaign
) -> DataFrame:
    """Compute the click rate of eligible sellers by number of days with a view in the month."""
    return summarize(
        sellers.join(activity, SELLER_MONTH_KEYS, "left"),
        ["site", "month", "coalesce(bit_count(views), 0) AS days_viewed"],
        sellers="count(*)",
        clickers=f"count_if({has_any_click_sql(campaign)})",
    ).selectExpr("*", "100D * clickers / sellers AS click_rate")


def rolling_reach(
    events: DataFrame, campaign: Campaign, windows: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute exact distinct viewer and clicker counts over trailing windows, per site and day.

    Each active day starts a span that ends when the day leaves the window or the seller's next
    active day begins. A seller's spans never overlap, so the span count is a distinct seller count.
    """
    keys = [*SELLER, "kind"]
    active_days = events.selectExpr(*keys, "event_date").distinct()
    window_end = "date_add(first_day, window_days - 1)"
    spans = (
        add_validity_intervals(
            active_days, keys, "event_date", literal(campaign.run_date)
        )
        .selectExpr("*", f"explode({array_literal(windows)}) AS window_days")
        .selectExpr("* EXCEPT (last_day)", f"least(last_day, {window_end}) AS last_day")
    )
    dimensions = {"site": campaign.sites, "kind": (VIEW, CLICK), "window_days": windows}
    return summarize(
        count_spans_per_day(spans, dimensions, campaign.start_date, campaign.run_date),
        ["site", "day AS end_date", "window_days"],
        viewers=f"sum(IF({is_event_sql(VIEW)}, spans, 0))",
        clickers=f"sum(IF({is_event_sql(CLICK)}, spans, 0))",
    )


def compute_arrival_delay(events: DataFrame, campaign: Campaign) -> DataFrame:
    """Count touches by the delay, in days, until both their view and click were loaded."""

    def first_loaded_ts(condition: str) -> str:
        return f"min(IF({condition}, loaded_ts, NULL))"

    load_times = summarize(
        events,
        [*SELLER, "event_date"],
        view=first_loaded_ts(is_event_sql(VIEW)),
        **{
            f"click_{name}": first_loaded_ts(is_event_sql(CLICK, name))
            for name in campaign.products
        },
    )
    unpivot_clicks = explode_records(
        record(product=literal(name), click=f"click_{name}")
        for name in campaign.products
    )
    delay_days = "greatest(datediff(greatest(view, click), event_date), 0)"
    touch_counts = summarize(
        load_times.selectExpr("*", unpivot_clicks).filter(
            "view IS NOT NULL AND click IS NOT NULL"
        ),
        ["site", "product", f"{delay_days} AS days_late"],
        touches="count(*)",
    )
    running_total = "sum(touches) OVER (PARTITION BY site, product ORDER BY days_late)"
    total = "sum(touches) OVER (PARTITION BY site, product)"
    return touch_counts.selectExpr(
        "*", f"100D * {running_total} / {total} AS complete_pct"
    )


def find_heavy_hitters(tracks: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return users with at least ``1 / one_in`` of all tracking rows that have a user ID.

    Counts are exact. Partial aggregation combines each user's rows before the shuffle, so skewed
    keys are cheap. The total is derived from the per-user counts, so the log is scanned once.
    """
    users = tracks.selectExpr("usr.user_id AS cust_id").filter("cust_id IS NOT NULL")
    counts = checkpointed(summarize(users, ["cust_id"], event_rows="count(*)"))
    total = summarize(counts, [], total_rows="sum(event_rows)").scalar()
    return counts.withColumn("total_rows", total).filter(
        f"event_rows * {one_in} >= total_rows"
    )
