"""Incremental updates of the activity table between refreshes.

Every column is aggregated as a set union or a maximum, so merging the rows loaded since the last
refresh gives the same result as a full recompute, even with late-arriving or duplicate rows.
This requires append-only logs with a non-decreasing ``loaded_ts``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import all_of, any_of, literal
from lendfunnel.functions.scope import in_period
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.plans.activity import SELLER_MONTH_KEYS, merge_activity
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import EVENT_DATE_COLUMNS
from lendfunnel.sources.batches import BatchTable
from lendfunnel.sources.folders import Folder


def update_activity(datasets: Datasets, output: Folder) -> DataFrame:
    """Write and return the campaign's activity table, reusing the last version if compatible."""
    campaign = datasets.campaign
    activity_table = BatchTable(output / "activity", datasets.full_activity.schema)
    last_version = max(activity_table.batches(), default=0)
    previous_metadata = _read_compatible_metadata(
        activity_table.folder, last_version, campaign
    )

    unprocessed_logs, watermarks = {}, {}
    for name, date_column in EVENT_DATE_COLUMNS.items():
        is_unprocessed = _is_unprocessed(name, previous_metadata)
        # Scan just two columns to find the first date with new rows, so earlier dates are pruned.
        watermarks[name], first_new_date = summarize(
            datasets.sources[name].filter(in_period(date_column, campaign)),
            [],
            newest="CAST(max(loaded_ts) AS STRING)",
            first_day=f"min(IF({is_unprocessed}, {date_column}, NULL))",
        ).first()
        unprocessed_logs[name] = datasets.sources[name].filter(
            all_of(f"{date_column} >= {literal(first_new_date)}", is_unprocessed)
        )

    activity_df = Datasets(
        datasets.sources.replacing(**unprocessed_logs), campaign
    ).full_activity
    if previous_metadata:
        activity_df = merge_activity(
            union_by_name(activity_table.latest(), activity_df),
            campaign,
            SELLER_MONTH_KEYS,
        )
    activity_table.add(last_version + 1, activity_df)
    activity_table.folder.add_record(
        _metadata_file_name(last_version + 1),
        {"campaign": campaign.settings(), "loaded_until": watermarks},
    )
    return activity_table.latest()


def _read_compatible_metadata(
    folder: Folder, version: int, campaign: Campaign
) -> dict[str, Any] | None:
    """Return a version's metadata, or None if missing or for other settings or a later run date."""
    if not folder.has(_metadata_file_name(version)):
        return None
    metadata = folder.read_record(_metadata_file_name(version))
    stored_campaign = Campaign.from_settings(metadata["campaign"])
    if stored_campaign.run_date > campaign.run_date:
        return None
    return (
        metadata
        if stored_campaign.as_of(campaign.run_date).settings() == campaign.settings()
        else None
    )


def _is_unprocessed(log_name: str, metadata: dict[str, Any] | None) -> str:
    """Build a SQL predicate for rows that may be missing from a version.

    Matches rows loaded at or after the version's watermark, or dated after its run date.
    """
    if metadata is None or metadata["loaded_until"][log_name] is None:
        return "true"
    return any_of(
        f"loaded_ts >= TIMESTAMP_NTZ {literal(metadata['loaded_until'][log_name])}",
        f"{EVENT_DATE_COLUMNS[log_name]} > DATE {literal(metadata['campaign']['run_date'])}",
    )


def _metadata_file_name(version: int) -> str:
    return f"_version-{version}.json"
