"""Daily refresh job: rebuild and publish the cubes, then overwrite all downstream outputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession

from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.functions.expressions import literal
from lendfunnel.jobs.runs import Run
from lendfunnel.jobs.stored_activity import update_activity
from lendfunnel.jobs.tracking import read_loaded
from lendfunnel.jobs.validation import load_validated_sources
from lendfunnel.plans.cubes import build_cubes
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import EVENT_DATE_COLUMNS
from lendfunnel.reports.dashboards import (
    DASHBOARD_PANELS,
    SHARED_PANELS,
    Reports,
    expand_dashboard_names,
)
from lendfunnel.runtime import run_concurrently
from lendfunnel.sources.extract import write_extract
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.snapshots import CUBE_LAYOUTS, MONTHLY, UNIVERSE

DASHBOARD_REPORTS = (*expand_dashboard_names(DASHBOARD_PANELS), *SHARED_PANELS)
ALL_REPORTS = (*DASHBOARD_REPORTS, "sheet_summary")
REPORTS_FOLDER = "reports"

log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    run_date: date,
    source_dir: str,
    output_dir: str,
    *,
    campaign: Campaign = CAMPAIGN,
    replay: bool = False,
    incremental: bool = False,
    tracking_dir: str | None = None,
    loaded_by: date | None = None,
) -> Run:
    """Refresh an output folder as of ``run_date`` and return the published run.

    Every run covers the whole period, so late-arriving rows are counted. With ``incremental``,
    newly loaded log rows are merged into the activity stored by the last incremental run. A retry
    with the same settings builds only the unfinished cubes. If a failed full run had completed a
    funnel cube, the retry reuses that run's checkpointed activity table.

    With ``replay``, no sources are read: dashboards are rebuilt from the published snapshots and
    their recorded settings, leaving the snapshots, extract and summary unchanged.
    ``tracking_dir`` points to a loaded tracking log to read instead of the raw one. ``loaded_by``
    excludes log rows that arrived after that date, to reproduce an earlier run.
    """
    output = Folder(spark, output_dir)
    if replay:
        run = Run.published(output)
        _write_reports(run, output, with_spreadsheet=False)
    else:
        campaign = campaign.as_of(run_date)
        sources = load_validated_sources(spark, source_dir)
        if tracking_dir:
            sources = sources.replacing(tracks=read_loaded(Folder(spark, tracking_dir)))
        if loaded_by:
            cutoff_filter = f"CAST(loaded_ts AS DATE) <= {literal(loaded_by)}"
            sources = sources.replacing(
                **{n: sources[n].filter(cutoff_filter) for n in EVENT_DATE_COLUMNS}
            )
        run = Run.start(output, source_dir, campaign)
        datasets = Datasets(sources, campaign)
        if incremental:
            datasets = Datasets(sources, campaign, update_activity(datasets, output))
        build_snapshots(datasets, run, keep_activity=not incremental)
        run.publish()
        _write_reports(run, output, with_spreadsheet=True)
        run.close()
    for name, row_count in run.row_counts().items():
        log.info("%s: %d rows", name, row_count)
    return run


def build_snapshots(
    datasets: Datasets,
    run: Run,
    cube_names: Sequence[str] = tuple(CUBE_LAYOUTS),
    *,
    keep_activity: bool = True,
) -> None:
    """Build and write the named cubes, skipping any that the run has already completed.

    The activity table is checkpointed for restarts. Pass ``keep_activity=False`` if ``datasets``
    already reads it from a stored table.
    """
    pending_cubes = [name for name in run.unfinished() if name in cube_names]
    if keep_activity and any(name != UNIVERSE for name in pending_cubes):
        datasets = datasets.with_activity(run.keep_activity(datasets.full_activity))
    build_cubes(datasets, pending_cubes, run.store)


def _write_reports(run: Run, output: Folder, *, with_spreadsheet: bool) -> None:
    cubes = run.cubes()
    report_names = ALL_REPORTS if with_spreadsheet else DASHBOARD_REPORTS
    reports = Reports(cubes, run.campaign)
    write_tasks = [
        partial(reports.write, report_names, output / REPORTS_FOLDER, datetime.now(UTC))
    ]
    if with_spreadsheet:
        write_tasks.append(partial(write_extract, cubes[MONTHLY], output))
    run_concurrently(output.spark, lambda task: task(), write_tasks)
