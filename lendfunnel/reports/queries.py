"""Entry points that build a single dashboard or panel from a directory of source tables.

For multiple reports, run the refresh job instead: it builds the cubes once and reuses them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.plans.cubes import build_cubes, materialize_cubes
from lendfunnel.plans.datasets import Datasets
from lendfunnel.reports import slices
from lendfunnel.reports.dashboards import Reports, expand_dashboard_names
from lendfunnel.runtime import resolve_output_folder
from lendfunnel.sources.extract import EXTRACT_NAME, read_extract, write_extract
from lendfunnel.sources.sinks import read_report
from lendfunnel.sources.snapshots import COHORT, EXPOSURE, MONTHLY, UNIVERSE


def flat_extract(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the CSV extract of the monthly cube and read it back."""
    folder = resolve_output_folder(spark, output_dir, EXTRACT_NAME)
    datasets = Datasets.open(spark, source_dir, campaign)
    build_cubes(datasets, [MONTHLY], lambda _, cube: write_extract(cube, folder))
    return read_extract(folder)


def sheet_summary(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the spreadsheet summary of overall, per-product and per-site totals."""
    return _write_and_read_back(
        _build_reports(spark, source_dir, campaign, MONTHLY),
        ["sheet_summary"],
        output_dir,
    )


def monthly_dashboard(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the monthly dashboard, which attributes activity to the month it occurred in."""
    reports = _build_reports(spark, source_dir, campaign, MONTHLY, EXPOSURE)
    return _write_and_read_back(
        reports, expand_dashboard_names(["monthly_dashboard"]), output_dir
    )


def origination_dashboard(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the dashboard of attributed originations by new and returning borrowers."""
    reports = _build_reports(spark, source_dir, campaign, MONTHLY, EXPOSURE)
    return _write_and_read_back(
        reports, expand_dashboard_names(["origination_dashboard"]), output_dir
    )


def cohort_dashboard(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the cohort dashboard, which attributes activity to the offer month."""
    reports = _build_reports(spark, source_dir, campaign, COHORT)
    return _write_and_read_back(
        reports, expand_dashboard_names(["cohort_dashboard"]), output_dir
    )


def placement_dashboard(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the dashboard of monthly cohort trends."""
    reports = _build_reports(spark, source_dir, campaign, COHORT)
    return _write_and_read_back(
        reports, expand_dashboard_names(["placement_dashboard"]), output_dir
    )


def new_old_dashboard(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the dashboard that compares new and returning borrowers."""
    reports = _build_reports(spark, source_dir, campaign, COHORT)
    return _write_and_read_back(
        reports, expand_dashboard_names(["new_old_dashboard"]), output_dir
    )


def filter_options(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the ordered, labelled options for the month, site, product and segment filters."""
    offers_df = Datasets.open(spark, source_dir, campaign).segmented_offers
    return slices.filter_options(offers_df, campaign)


def monthly_funnel(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the six-step funnel from offer to origination for each monthly slice."""
    return _build_reports(
        spark, source_dir, campaign, MONTHLY, EXPOSURE
    ).monthly_funnel()


def monthly_largest_drop(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the funnel step with the highest drop-off rate for each monthly slice."""
    return _build_reports(
        spark, source_dir, campaign, MONTHLY, EXPOSURE
    ).monthly_largest_drop()


def origination_funnel(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return a six-step funnel per product, where views count viewers who clicked any product."""
    return _build_reports(
        spark, source_dir, campaign, MONTHLY, EXPOSURE
    ).origination_funnel()


def monthly_detail(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the monthly funnel by site and product, with amounts and a total row."""
    return _build_reports(
        spark, source_dir, campaign, MONTHLY, EXPOSURE
    ).monthly_detail()


def insights(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the top site, top product and originated USD volume for each monthly slice."""
    return _build_reports(spark, source_dir, campaign, MONTHLY).insights()


def product_mix(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return each product's share of attributed originations and USD volume."""
    return _build_reports(spark, source_dir, campaign, MONTHLY).product_mix()


def site_comparison(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return each site's offers and attributed originations, and its share of both."""
    return _build_reports(spark, source_dir, campaign, MONTHLY).site_comparison()


def cohort_funnel(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the six-step funnel from offer to origination for each cohort slice."""
    return _build_reports(spark, source_dir, campaign, COHORT).cohort_funnel()


def placement_funnel(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the seven-step cohort funnel, with separate loan amount and loan term steps."""
    return _build_reports(spark, source_dir, campaign, COHORT).placement_funnel()


def stage_conversion(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the conversion rate from the offer step to each later step, per product."""
    return _build_reports(spark, source_dir, campaign, COHORT).stage_conversion()


def largest_drop(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the funnel step with the highest drop-off rate for each cohort slice."""
    return _build_reports(spark, source_dir, campaign, COHORT).largest_drop()


def cohort_insights(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the top site, top product and originated USD volume for each cohort slice."""
    return _build_reports(spark, source_dir, campaign, COHORT).cohort_insights()


def cohort_product_mix(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return each product's share of originations and USD, also by segment and entity type."""
    return _build_reports(spark, source_dir, campaign, COHORT).cohort_product_mix()


def cohort_detail(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the cohort funnel by site and product in USD and local currency, with a total row."""
    return _build_reports(spark, source_dir, campaign, COHORT).cohort_detail()


def new_user_share(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return first-time borrowers' share of attributed originations and USD volume."""
    return _build_reports(spark, source_dir, campaign, COHORT).new_user_share()


def origination_trend(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return monthly attributed originations, pivoted by product."""
    return _build_reports(spark, source_dir, campaign, COHORT).origination_trend()


def stacked_evolution(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return monthly offers and originations, broken down by product and by seller segment."""
    return _build_reports(spark, source_dir, campaign, COHORT).stacked_evolution()


def penetration(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the card's share of all offers, originations and USD volume for eligible sellers."""
    return _build_reports(spark, source_dir, campaign, COHORT, UNIVERSE).penetration()


def placement_panels(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the placement page's KPIs, penetration, detail and time series for all slices."""
    reports = _build_reports(spark, source_dir, campaign, COHORT, UNIVERSE)
    return _write_and_read_back(reports, ["placement_panels"], output_dir)


def _build_reports(
    spark: SparkSession, source_dir: str, campaign: Campaign, *cube_names: str
) -> Reports:
    return Reports(
        materialize_cubes(Datasets.open(spark, source_dir, campaign), *cube_names),
        campaign,
    )


def _write_and_read_back(
    reports: Reports, report_names: Sequence[str], output_dir: str | None
) -> DataFrame:
    """Write the named reports and read the first one back, excluding ``refreshed_at``."""
    first_report_df = getattr(reports, report_names[0])()
    folder = resolve_output_folder(
        first_report_df.sparkSession, output_dir, report_names[0]
    )
    reports.write(report_names, folder, datetime.now(UTC))
    return read_report(folder, report_names[0], first_report_df.schema)
