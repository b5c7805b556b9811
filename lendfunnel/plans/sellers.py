"""Determine online seller eligibility from the two monthly snapshot tables.

An eligible *pair* is a seller row in ``seller_segments`` and an online row in ``seller_units`` with
the same customer, site and month. Duplicate snapshot rows produce multiple pairs, and amounts count
once per pair. Both snapshots are counted in a single aggregation and the counts are multiplied, so
pairs are stored as a weight column and never materialized as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import month_from_id
from lendfunnel.functions.expressions import literal, is_in, record, explode_records
from lendfunnel.functions.labels import SEGMENT_LABELS
from lendfunnel.operators.grouping import union_by_name, summarize

SNAPSHOT_MONTH = f"{month_from_id('month_id')} AS month"
PAIR_COUNT_SQL = "count_if(is_seller) * count_if(is_online)"


def union_snapshots(
    segments: DataFrame, units: DataFrame, campaign: Campaign
) -> DataFrame:
    """Union the snapshots, adding ``is_seller`` to segment rows and ``is_online`` to unit rows."""
    keys = ["cust_id", "site", "month_id"]
    is_seller = f"cust_type = {literal(campaign.seller_type)} AS is_seller"
    is_online = f"unit = {literal(campaign.online_unit)} AS is_online"
    return union_by_name(
        segments.selectExpr(*keys, "true AS is_segment_row", "segment", is_seller),
        units.selectExpr(*keys, "false AS is_segment_row", is_online),
    ).filter("cust_id IS NOT NULL")


def seller_months(snapshots: DataFrame) -> DataFrame:
    """Aggregate seller and online rows by ``cust_id``, ``site`` and ``month``, counting ``pairs``.

    The result keeps ``month_id`` and both flags, so it can replace the raw snapshots wherever
    duplicates do not matter.
    """
    segment_pair_counts = {
        _pair_count_column(
            segment
        ): f"count_if(segment = {literal(segment)}) * count_if(is_online)"
        for segment in SEGMENT_LABELS
    }
    return summarize(
        snapshots.filter("is_seller OR is_online"),
        ["cust_id", "site", SNAPSHOT_MONTH],
        month_id="max(month_id)",
        is_seller="bool_or(is_seller)",
        is_online="bool_or(is_online)",
        pairs=PAIR_COUNT_SQL,
        **segment_pair_counts,
    )


def filter_eligible_months(seller_months_df: DataFrame) -> DataFrame:
    """Filter ``seller_months`` to eligible rows, keeping total and per-segment pair counts."""
    return seller_months_df.filter("site IS NOT NULL AND pairs > 0").drop(
        "month_id", "is_seller", "is_online"
    )


def explode_segments(eligible_df: DataFrame, *columns: str) -> DataFrame:
    """Explode eligible rows to one row per ``segment``, each with its own ``pairs`` count.

    Unlabelled segments are grouped under null. A seller with conflicting snapshot rows appears in
    multiple segments.
    """
    pair_counts = {
        label: _pair_count_column(segment) for segment, label in SEGMENT_LABELS.items()
    }
    pair_counts[None] = " - ".join(["pairs", *pair_counts.values()])
    explode_expr = explode_records(
        record(segment=literal(label), pairs=n) for label, n in pair_counts.items()
    )
    return eligible_df.selectExpr(*columns, explode_expr).filter("pairs > 0")


def find_eligible_across_sites(snapshots: DataFrame) -> DataFrame:
    """Return each ``cust_id`` and ``month`` with both a seller and an online row, ignoring site."""
    return (
        summarize(
            snapshots.filter("is_seller OR is_online"),
            ["cust_id", SNAPSHOT_MONTH],
            pairs=PAIR_COUNT_SQL,
        )
        .filter("pairs > 0")
        .drop("pairs")
    )


def find_eligible_sellers(snapshots: DataFrame, campaign: Campaign) -> DataFrame:
    """Return eligible customers in the campaign's sites, keyed by the raw snapshot ``month_id``."""
    candidates = snapshots.filter(
        f"{is_in('site', campaign.sites)} AND (is_seller OR is_online)"
    )
    pair_counts = summarize(
        candidates, ["cust_id", "site", "month_id"], pairs=PAIR_COUNT_SQL
    )
    return pair_counts.filter("pairs > 0").drop("pairs")


def _pair_count_column(segment: str) -> str:
    return f"pairs_{segment.lower().replace(' ', '_')}"
