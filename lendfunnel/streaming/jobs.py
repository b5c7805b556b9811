"""Registry of streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from lendfunnel.plans.datasets import Datasets
from lendfunnel.sources.folders import Folder
from lendfunnel.streaming import attribution, totals, upserts
from lendfunnel.streaming.runner import StreamJob


class JobSpec(NamedTuple):
    """A job's factory function and the source tables it reads as streams."""

    build: Callable[[Datasets, Folder], StreamJob]
    streamed: tuple[str, ...]


JOBS = {
    "daily_reach": JobSpec(totals.daily_reach_job, ("tracks",)),
    "audience": JobSpec(attribution.audience_job, ("tracks", "card_clicks")),
    "attributed_credits": JobSpec(
        attribution.attributed_credits_job, ("tracks", "card_clicks", "credits")
    ),
    "depth": JobSpec(upserts.depth_job, ("nav_steps",)),
    "offers": JobSpec(upserts.offer_job, ("offers",)),
    "exposure_cube": JobSpec(totals.exposure_cube_job, ("tracks", "card_clicks")),
    "card_originations": JobSpec(totals.card_originations_job, ("card_purchases",)),
}


def open_job(name: str, data: Datasets, output: Folder) -> StreamJob:
    """Build the named job. Resuming in an existing ``output`` requires the same campaign config."""
    job = JOBS[name].build(data, output)
    job.table.folder.pin_settings(data.campaign.settings())
    return job
