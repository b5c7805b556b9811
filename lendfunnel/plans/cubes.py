"""Build several cubes concurrently from shared intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack, nullcontext
from typing import TypeVar

from pyspark.sql import DataFrame

from lendfunnel.plans.datasets import Datasets
from lendfunnel.runtime import checkpointed, run_concurrently, persisted
from lendfunnel.sources.snapshots import COHORT, EXPOSURE, MONTHLY, UNIVERSE

Stored = TypeVar("Stored")

# A cube's plan reads the same shuffle of these datasets twice. Spark reuses a shuffle only if there
# is no cache upstream of it, so they are checkpointed instead when derived from the cached sellers.
_SHUFFLED_TWICE = ("segmented_offers", "sellers_across_sites")


def build_cubes(
    datasets: Datasets,
    cube_names: Sequence[str],
    write_cube: Callable[[str, DataFrame], Stored],
) -> dict[str, Stored]:
    """Pass each named cube to ``write_cube``, which must write it, and return the results by name.

    Shared datasets stay cached until the cubes are written, so each log is scanned once regardless
    of how many cubes are built. The universe cube shares only the seller data with the funnel cubes
    and is built concurrently with them.
    """
    groups = [
        [n for n in cube_names if n != UNIVERSE],
        [n for n in cube_names if n == UNIVERSE],
    ]
    share_sellers = all(groups)
    if share_sellers:
        datasets = datasets.with_one_seller_count()
    if {MONTHLY, COHORT} & set(cube_names):
        datasets = datasets.with_one_activity()
        if share_sellers:
            # Offers join the activity before their last shuffle, so it cannot be cached either.
            datasets = datasets.with_activity(checkpointed(datasets.full_activity))

    def build_group(group: Sequence[str]) -> dict[str, Stored]:
        with ExitStack() as stack:
            for dataset_name in _find_shared_datasets(set(group), share_sellers):
                if share_sellers and dataset_name in _SHUFFLED_TWICE:
                    setattr(
                        datasets,
                        dataset_name,
                        checkpointed(getattr(datasets, dataset_name)),
                    )
                else:
                    stack.enter_context(persisted(getattr(datasets, dataset_name)))
            results = run_concurrently(
                datasets.spark,
                lambda name: write_cube(name, getattr(datasets, name)),
                group,
            )
        return dict(zip(group, results))

    with persisted(datasets.seller_months) if share_sellers else nullcontext():
        funnel_results, universe_results = run_concurrently(
            datasets.spark, build_group, groups
        )
    return funnel_results | universe_results


def materialize_cubes(datasets: Datasets, *cube_names: str) -> dict[str, DataFrame]:
    """Checkpoint the named cubes so that reports can read them without recomputation."""
    return build_cubes(datasets, cube_names, lambda _, cube: checkpointed(cube))


def _find_shared_datasets(cube_names: set[str], share_sellers: bool) -> list[str]:
    """Return the names of the datasets that the cubes read more than once, in dependency order.

    With ``share_sellers``, the activity and seller-months are already materialized, so simple
    filters and projections of them need no separate cache.
    """
    offer_cube_count = len(cube_names & {MONTHLY, COHORT})
    reuse_flags = {
        "full_activity": offer_cube_count > 0 and not share_sellers,
        "campaign_sellers": offer_cube_count > 0
        and EXPOSURE in cube_names
        and not share_sellers,
        "segmented_offers": offer_cube_count > 0,
        "touched_credits": offer_cube_count > 1,
        "sellers_ever": UNIVERSE in cube_names and not share_sellers,
        "sellers_across_sites": UNIVERSE in cube_names and share_sellers,
    }
    return [
        dataset_name for dataset_name, is_reused in reuse_flags.items() if is_reused
    ]
