"""Upsert jobs that keep one row per applicant or offer slot. Batches write only changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendfunnel.functions.depth import depth_rank, decode_depth_rank
from lendfunnel.operators.grouping import summarize
from lendfunnel.plans.activity import SELLER_PRODUCT_KEYS
from lendfunnel.plans.attribution import OFFER_SLOT_KEYS, select_campaign_offers
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import extract_page_visits
from lendfunnel.sources.batches import UpsertTable
from lendfunnel.sources.folders import Folder
from lendfunnel.streaming.runner import StreamJob


def depth_job(data: Datasets, output: Folder) -> StreamJob:
    """Build a job that upserts the furthest page reached per visitor and product.

    Customer IDs remain strings, and visitors are included even without a click.
    """
    campaign = data.campaign
    applicants_df = summarize(
        extract_page_visits(data.sources["nav_steps"], campaign),
        SELLER_PRODUCT_KEYS,
        depth=f"max({depth_rank('step', 'path', campaign)})",
        first_date="min(event_date)",
        last_date="max(event_date)",
    ).selectExpr(
        *SELLER_PRODUCT_KEYS,
        *decode_depth_rank("depth", campaign),
        "first_date",
        "last_date",
    )
    return _build_upsert_job(
        "applicant_depth", applicants_df, SELLER_PRODUCT_KEYS, output
    )


def offer_job(data: Datasets, output: Folder) -> StreamJob:
    """Build a job that upserts the latest offer per seller, product and month.

    The ``superseded`` column counts the earlier offers for the same key.
    """
    latest_offers_df = summarize(
        select_campaign_offers(data.sources["offers"], data.campaign),
        OFFER_SLOT_KEYS,
        newest="max(struct(created_date, offer_id, amount_usd))",
        superseded="count(*) - 1",
    ).selectExpr(
        *OFFER_SLOT_KEYS,
        "newest.offer_id",
        "newest.created_date",
        "newest.amount_usd",
        "superseded",
    )
    return _build_upsert_job(
        "standing_offers", latest_offers_df, OFFER_SLOT_KEYS, output
    )


def _build_upsert_job(
    name: str, changes_df: DataFrame, keys: Sequence[str], output: Folder
) -> StreamJob:
    table = UpsertTable(output / name, changes_df.schema, keys)
    return StreamJob(changes_df, table, table.current)
