"""Backfills that run each streaming job to completion over stored tables, in several micro-batches.

If ``output_dir`` is set, an interrupted backfill resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.plans.datasets import Datasets
from lendfunnel.runtime import resolve_output_folder
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.tables import get_table_path
from lendfunnel.streaming.feeds import open_backfill_sources
from lendfunnel.streaming.jobs import JOBS, open_job

# Every state partition commits files in every micro-batch, so scale the partition count with input
# size: small inputs get few, and only very large ones get more than the cluster has cores.
_MIN_BYTES_PER_PARTITION = 2 * 2**20
_MAX_BYTES_PER_PARTITION = 2 * 2**30


def stream_daily_reach(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill daily card views and distinct viewers per site from the tracking stream."""
    return _run_backfill("daily_reach", spark, source_dir, campaign, output_dir)


def stream_audience(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill touches, emitting each once, as soon as both its view and click have arrived."""
    return _run_backfill("audience", spark, source_dir, campaign, output_dir)


def stream_attributed_credits(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill attributed credits, emitting each once even if its touch arrives later."""
    return _run_backfill("attributed_credits", spark, source_dir, campaign, output_dir)


def stream_depth_upsert(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the furthest page each applicant reached from the navigation stream."""
    return _run_backfill("depth", spark, source_dir, campaign, output_dir)


def stream_offer_upsert(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the latest offer per seller, site, product and month from the offer stream."""
    return _run_backfill("offers", spark, source_dir, campaign, output_dir)


def stream_exposure_cube(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the exposure cube from the view and click streams."""
    return _run_backfill("exposure_cube", spark, source_dir, campaign, output_dir)


def stream_card_originations(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill monthly payment-card purchaser counts and USD spend from the purchase stream."""
    return _run_backfill("card_originations", spark, source_dir, campaign, output_dir)


def _run_backfill(
    name: str,
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign,
    output_dir: str | None,
) -> DataFrame:
    streaming_tables = JOBS[name].streamed
    output = resolve_output_folder(spark, output_dir, name)
    sources = open_backfill_sources(source_dir, streaming_tables, output)
    job = open_job(name, Datasets(sources, campaign), output)
    input_bytes = sum(
        Folder(spark, get_table_path(source_dir, table)).size()
        for table in streaming_tables
    )
    target_partitions = min(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_BYTES_PER_PARTITION
    )
    return job.catch_up(
        max(target_partitions, input_bytes // _MAX_BYTES_PER_PARTITION, 2)
    )
