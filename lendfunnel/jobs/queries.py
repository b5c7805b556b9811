"""Batch job entry points. Each reads a folder of source tables and reports on its output."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.functions.expressions import literal
from lendfunnel.jobs import controls
from lendfunnel.jobs.refresh import build_snapshots, refresh
from lendfunnel.jobs.runs import Run
from lendfunnel.jobs.seller_history import update_history
from lendfunnel.jobs.touches import TouchTable
from lendfunnel.jobs.tracking import summarize_load, load_tracks
from lendfunnel.jobs.validation import load_validated_sources, profile_keys
from lendfunnel.operators.grouping import union_by_name
from lendfunnel.plans.datasets import Datasets
from lendfunnel.runtime import resolve_output_folder, create_scratch_folder
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.snapshots import EXPOSURE, MONTHLY
from lendfunnel.sources.tables import Sources


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily refresh and return control totals for the published snapshots."""
    output = resolve_output_folder(spark, output_dir, "refresh")
    run = refresh(spark, campaign.run_date, source_dir, output.path, campaign=campaign)
    return controls.compute_monthly_controls(run.cubes())


def incremental_refresh(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Refresh incrementally across a month boundary and return each run's control totals.

    Runs for the last day of the previous month and the following day, using only the log rows
    loaded by each date, then for the run date. All runs share an initially empty output folder.
    """
    output = create_scratch_folder(spark, "incremental")
    month_end = campaign.month_end(1)
    boundary_dates = (month_end, month_end + timedelta(days=1))
    cutoff_dates = [
        day for day in boundary_dates if campaign.start_date <= day < campaign.run_date
    ]
    control_dfs = []
    for loaded_by in [*cutoff_dates, None]:
        run_date = loaded_by or campaign.run_date
        refresh_options = {
            "campaign": campaign,
            "incremental": True,
            "loaded_by": loaded_by,
        }
        run = refresh(spark, run_date, source_dir, output.path, **refresh_options)
        control_df = controls.compute_funnel_controls(run.cubes())
        control_dfs.append(
            control_df.selectExpr(f"{literal(run_date)} AS run_date", "*")
        )
    return union_by_name(*control_dfs)


def replay_from_snapshots(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the cubes, rebuild the dashboards from snapshots only, and return cube totals."""
    output = resolve_output_folder(spark, output_dir, "replay")
    _publish_snapshots(output, source_dir, campaign)
    run = refresh(
        spark,
        campaign.run_date,
        source_dir,
        output.path,
        campaign=campaign,
        replay=True,
    )
    return controls.compare_cube_totals(run.cubes())


def refresh_restart(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Simulate failure recovery in a scratch folder and report what is published in each phase.

    Publishes snapshots as of the previous month end, interrupts a refresh for the run date after
    two cubes, then restarts it.
    """
    output = create_scratch_folder(spark, "restart")
    _publish_snapshots(
        output,
        source_dir,
        campaign.as_of(max(campaign.month_end(1), campaign.start_date)),
    )

    interrupted_run = Run.start(output, source_dir, campaign)
    build_snapshots(
        Datasets.open(spark, source_dir, campaign), interrupted_run, [MONTHLY, EXPOSURE]
    )
    before_restart_df = _summarize_published_run(output, "stopped")

    _publish_snapshots(output, source_dir, campaign)
    return union_by_name(
        before_restart_df, _summarize_published_run(output, "restarted")
    )


def source_validation(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Validate each source's schema, then count its null and duplicate keys across all dates."""
    return profile_keys(load_validated_sources(spark, source_dir))


def tracking_log_load(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the tracking log into daily partitions and count the loaded and quarantined rows."""
    output = resolve_output_folder(spark, output_dir, "tracking")
    load_tracks(Sources.from_folder(spark, source_dir)["tracks"], output)
    return summarize_load(output, campaign.view_component, campaign.line_payload)


def incremental_audience_merge(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge views and clicks into the touch table by arrival month and return the table."""
    touch_table = TouchTable(
        resolve_output_folder(spark, output_dir, "touches"), campaign
    )
    touch_table.catch_up(Sources.from_folder(spark, source_dir))
    return touch_table.read()


def seller_history_merge(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the latest seller snapshot into the SCD Type 2 segment and eligibility history."""
    snapshots_df = Datasets.open(spark, source_dir, campaign).snapshots
    return update_history(
        snapshots_df, resolve_output_folder(spark, output_dir, "sellers")
    )


def _publish_snapshots(output: Folder, source_dir: str, campaign: Campaign) -> None:
    """Start or resume a run, publish its snapshots and close it without writing reports."""
    run = Run.start(output, source_dir, campaign)
    build_snapshots(Datasets.open(output.spark, source_dir, campaign), run)
    run.publish()
    run.close()


def _summarize_published_run(output: Folder, phase: str) -> DataFrame:
    run = Run.published(output)
    return controls.compute_cube_sizes(run.cubes()).selectExpr(
        f"{literal(phase)} AS phase",
        "dataset",
        f"{literal(run.campaign.run_date)} AS run_date",
        "cube_rows",
        "sellers",
    )
