"""Define the reports, map them to dashboards and write them to storage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.functions.expressions import literal
from lendfunnel.operators.slices import ALL, select_unfiltered_slices
from lendfunnel.reports import comparisons, funnels, headlines, series, slices, tables
from lendfunnel.runtime import checkpointed, run_concurrently
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import write_report
from lendfunnel.sources.snapshots import COHORT, EXPOSURE, MONTHLY, UNIVERSE

# Maps each dashboard's KPI report to the panel reports written with it.
DASHBOARD_PANELS = {
    "monthly_dashboard": (
        "monthly_funnel",
        "insights",
        "product_mix",
        "monthly_detail",
    ),
    "origination_dashboard": ("origination_funnel", "product_mix"),
    "cohort_dashboard": (
        "cohort_funnel",
        "largest_drop",
        "new_user_share",
        "origination_trend",
        "cohort_detail",
    ),
    "placement_dashboard": ("placement_funnel", "stacked_evolution"),
    "new_old_dashboard": (),
}
# Additional panels, written once per refresh and shared by the dashboards that show them.
SHARED_PANELS = (
    "penetration",
    "placement_panels",
    "filter_options",
    "site_comparison",
    "monthly_largest_drop",
    "stage_conversion",
    "cohort_insights",
    "cohort_product_mix",
)

_CUBE_FILTERS = {
    MONTHLY: (*slices.MONTHLY_FILTERS, "segment"),
    EXPOSURE: slices.MONTHLY_FILTERS,
    COHORT: slices.COHORT_FILTERS,
    UNIVERSE: ("site", "month"),
}


class Reports:
    """Build reports from a set of cubes. Each report requires only the cubes it reads."""

    def __init__(
        self, cubes: Mapping[str, DataFrame], campaign: Campaign = CAMPAIGN
    ) -> None:
        self.cubes = cubes
        self.campaign = campaign

    def within(self, **choices: str) -> Reports:
        """Return a new ``Reports`` over cubes filtered by ``choices``, such as ``segment="2.SMB"``.

        Use this to filter reports on a dimension they have no column for. As on the dashboards,
        cubes without that dimension are left unfiltered.
        """
        cubes = dict(self.cubes)
        for filter_spec in slices.filters(self.campaign, *choices):
            predicate = f"{filter_spec.value} = {literal(choices[filter_spec.name])}"
            for cube_name in cubes:
                if (
                    filter_spec.name in _CUBE_FILTERS[cube_name]
                    and choices[filter_spec.name] != ALL
                ):
                    cubes[cube_name] = cubes[cube_name].filter(predicate)
        return Reports(cubes, self.campaign)

    def write(
        self, report_names: Sequence[str], folder: Folder, refreshed_at: datetime
    ) -> None:
        """Overwrite the named reports in ``folder``, computing shared slices only once."""

        def checkpoint_slices(attr_name: str) -> None:
            setattr(self, attr_name, checkpointed(getattr(self, attr_name)))

        def build_and_write_report(name: str) -> None:
            write_report(getattr(self, name)(), folder, name, refreshed_at)

        if len(report_names) > 1:
            slice_attrs = {MONTHLY: "monthly_slices", COHORT: "placement_slices"}
            run_concurrently(
                folder.spark,
                checkpoint_slices,
                [slice_attrs[cube] for cube in slice_attrs.keys() & self.cubes],
            )
        run_concurrently(folder.spark, build_and_write_report, report_names)

    @cached_property
    def monthly_slices(self) -> DataFrame:
        """The monthly cube sliced by site, month and product.

        Includes views and clicks when the exposure cube is available.
        """
        offer_slices = slices.monthly_slices(self.cubes[MONTHLY], self.campaign)
        if EXPOSURE not in self.cubes:
            return offer_slices
        return slices.with_exposure(offer_slices, self.cubes[EXPOSURE], self.campaign)

    @cached_property
    def placement_slices(self) -> DataFrame:
        """The cohort cube sliced by every filter dimension, including ``user_class``."""
        return slices.cohort_slices(self.cubes[COHORT], self.campaign)

    @property
    def cohort_slices(self) -> DataFrame:
        """The cohort cube sliced by site, month, product, segment and entity type."""
        return select_unfiltered_slices(self.placement_slices, "user_class")

    @property
    def broad_cohort_slices(self) -> DataFrame:
        """The cohort cube sliced by site, month and product."""
        return select_unfiltered_slices(
            self.placement_slices, "segment", "entity_type", "user_class"
        )

    # Reports built from the monthly cube

    def filter_options(self) -> DataFrame:
        return slices.filter_options(self.cubes[MONTHLY], self.campaign)

    def sheet_summary(self) -> DataFrame:
        return tables.sheet_summary(self.monthly_slices, self.campaign)

    def origination_dashboard(self) -> DataFrame:
        return headlines.compute_origination_kpis(self.monthly_slices)

    def insights(self) -> DataFrame:
        return comparisons.insights(self.monthly_slices, self.campaign)

    def product_mix(self) -> DataFrame:
        return comparisons.product_mix(self.monthly_slices)

    def site_comparison(self) -> DataFrame:
        return comparisons.site_comparison(self.monthly_slices)

    # Reports built from the monthly and exposure cubes

    def monthly_dashboard(self) -> DataFrame:
        return headlines.compute_monthly_kpis(self.monthly_slices)

    def monthly_funnel(self) -> DataFrame:
        return funnels.build_funnel(self.monthly_slices)

    def monthly_largest_drop(self) -> DataFrame:
        return funnels.largest_drop(self.monthly_slices)

    def origination_funnel(self) -> DataFrame:
        return funnels.origination_funnel(self.monthly_slices)

    def monthly_detail(self) -> DataFrame:
        return tables.monthly_detail(self.monthly_slices)

    # Reports built from the cohort cube

    def cohort_dashboard(self) -> DataFrame:
        return headlines.compute_cohort_kpis(self.cohort_slices)

    def cohort_funnel(self) -> DataFrame:
        return funnels.build_funnel(self.cohort_slices)

    def stage_conversion(self) -> DataFrame:
        return funnels.stage_conversion(self.cohort_slices)

    def largest_drop(self) -> DataFrame:
        return funnels.largest_drop(self.cohort_slices)

    def cohort_insights(self) -> DataFrame:
        return comparisons.insights(self.cohort_slices, self.campaign)

    def cohort_product_mix(self) -> DataFrame:
        return comparisons.product_mix(self.cohort_slices)

    def new_user_share(self) -> DataFrame:
        return headlines.new_user_share(self.cohort_slices)

    def origination_trend(self) -> DataFrame:
        return series.origination_trend(self.cubes[COHORT], self.campaign)

    def cohort_detail(self) -> DataFrame:
        return tables.cohort_detail(self.broad_cohort_slices)

    def placement_dashboard(self) -> DataFrame:
        return headlines.compute_monthly_trend(self.placement_slices)

    def placement_funnel(self) -> DataFrame:
        return funnels.build_funnel(self.placement_slices, funnels.PLACEMENT_STEPS)

    def stacked_evolution(self) -> DataFrame:
        return series.stacked_evolution(self.cubes[COHORT], self.campaign)

    def new_old_dashboard(self) -> DataFrame:
        return headlines.compare_new_vs_returning(self.broad_cohort_slices)

    # Reports built from the cohort and universe cubes

    def penetration(self) -> DataFrame:
        return headlines.penetration(
            self.cohort_slices, self.cubes[UNIVERSE], self.campaign
        )

    def placement_panels(self) -> DataFrame:
        universe = self.cubes[UNIVERSE]
        return headlines.placement_panels(
            self.placement_slices, universe, self.campaign
        )


def expand_dashboard_names(dashboards: Iterable[str]) -> list[str]:
    """Return the deduplicated report names for the given dashboards and their panels."""
    return list(
        dict.fromkeys(
            name
            for dashboard in dashboards
            for name in (dashboard, *DASHBOARD_PANELS[dashboard])
        )
    )
