"""Entry points for the funnel analyses. Each reads from a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.analysis import (
    attribution,
    borrowers,
    changes,
    cohorts,
    lending,
    monitor,
    reach,
    removal,
    sketches,
    trial,
)
from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.functions.depth import decode_depth_rank
from lendfunnel.plans.activity import explode_click_dates
from lendfunnel.plans.cubes import materialize_cubes
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import click_days
from lendfunnel.runtime import checkpointed, resolve_output_folder, persisted
from lendfunnel.sources.snapshots import COHORT, MONTHLY


def cube_reconciliation(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Reconcile the monthly and cohort cubes to explain discrepancies between their dashboards."""
    cubes = materialize_cubes(
        Datasets.open(spark, source_dir, campaign), MONTHLY, COHORT
    )
    return cohorts.reconcile_cubes(cubes[MONTHLY], cubes[COHORT])


def cohort_restatement(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    earlier: date | None = None,
) -> DataFrame:
    """Report changes in past cohorts since an earlier run date, by default one month earlier."""
    if earlier is None:
        prev_month_end = campaign.month_end(1)
        one_month_ago = prev_month_end.replace(
            day=min(campaign.run_date.day, prev_month_end.day)
        )
        earlier = max(one_month_ago, campaign.start_date)
    return cohorts.compute_restatement(
        Datasets.open(spark, source_dir, campaign), earlier
    )


def conversion_change_drivers(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Decompose the month-over-month change in cohort conversion into mix and rate effects."""
    cubes = materialize_cubes(Datasets.open(spark, source_dir, campaign), COHORT)
    return changes.decompose_conversion_change(cubes[COHORT])


def offer_amount_inflation(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Measure how much of the offered USD in the cohort cube comes from double-counted offers."""
    data = Datasets.open(spark, source_dir, campaign)
    return cohorts.compute_amount_inflation(
        data.eligible_offers, data.attributed_credits
    )


def stalled_applications(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """List sellers to remind: those who started applying via the card and whose offer is still open."""
    data = Datasets.open(spark, source_dir, campaign)
    credits = data.sources["credits"]
    return cohorts.find_stalled_applications(
        data.eligible_offers, data.clicks_and_visits, credits, campaign
    )


def ordered_funnel(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Compute the offer-to-credit funnel, requiring steps to occur in chronological order."""
    data = Datasets.open(spark, source_dir, campaign)
    offers = data.eligible_offers
    return cohorts.ordered_funnel(
        offers, data.all_events, data.sources["credits"], campaign
    )


def unique_seller_funnel(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Compute the cohort funnel with distinct seller counts in every subtotal."""
    data = Datasets.open(spark, source_dir, campaign).with_one_activity()
    journeys = data.cohort_journeys.selectExpr(
        "*", *decode_depth_rank("depth", campaign)
    )
    with persisted(data.full_activity):
        return checkpointed(
            cohorts.count_unique_sellers(journeys, data.touched_credits, campaign)
        )


def cohort_maturity(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Compute conversion by days since the offer, so that cohorts of different ages are comparable."""
    data = Datasets.open(spark, source_dir, campaign)
    return cohorts.compute_maturity_curve(
        data.eligible_offers, data.touched_credits, campaign
    )


def last_touch_attribution(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the attribution audit trail: each credit's last touch, lag and attribution flag."""
    data = Datasets.open(spark, source_dir, campaign)
    return attribution.attribute_last_touch(
        data.promoted_credits, data.audience, campaign
    )


def attribution_window_sweep(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Measure the sensitivity of attributed lending to the attribution window length."""
    data = Datasets.open(spark, source_dir, campaign)
    return attribution.sweep_attribution_windows(data.promoted_credits, data.audience)


def attribution_leakage(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Summarize why credits of promoted products are included in or excluded from the funnel cubes."""
    data = Datasets.open(spark, source_dir, campaign)
    offer_outcomes = attribution.classify_offer_outcomes(
        data.sources["offers"], data.standing_offers, data.campaign_sellers, campaign
    )
    clicks = explode_click_dates(data.card_activity, campaign)
    return attribution.summarize_attribution_leakage(
        data.promoted_credits, clicks, offer_outcomes, campaign
    )


def cross_product_conversion(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Aggregate lending by touched and credit product. Standard attribution requires them to match."""
    data = Datasets.open(spark, source_dir, campaign)
    return attribution.attribute_cross_product(
        data.sources["credits"], data.audience, campaign
    )


def card_removal_effect(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Estimate the share of conversions each site would lose without each product's card."""
    data = Datasets.open(spark, source_dir, campaign)
    transitions = removal.count_transitions(
        click_days(data.clicks), data.promoted_credits
    )
    return removal.compute_removal_effects(transitions, campaign)


def view_frequency_response(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Compute click-through by the number of days a seller viewed the card, including non-clickers."""
    data = Datasets.open(spark, source_dir, campaign)
    return reach.compute_frequency_response(
        data.card_activity, data.campaign_sellers, campaign
    )


def rolling_reach(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Count distinct viewers and clickers over the trailing 7 and 30 days, per site and day."""
    return reach.rolling_reach(
        Datasets.open(spark, source_dir, campaign).card_events, campaign
    )


def touch_arrival_delay(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Measure how many days late touches arrive, which determines when daily metrics are final."""
    return reach.compute_arrival_delay(
        Datasets.open(spark, source_dir, campaign).card_events, campaign
    )


def heavy_tracking_users(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Find accounts, often bots, that each generate at least 0.1% of the tracking log."""
    return reach.find_heavy_hitters(
        Datasets.open(spark, source_dir, campaign).sources["tracks"]
    )


def approx_reach(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily sketches of viewers and clickers, and estimate every subtotal from them."""
    output = resolve_output_folder(spark, output_dir, "reach")
    sketches.write_daily_reach(
        Datasets.open(spark, source_dir, campaign).card_events, output
    )
    return sketches.estimate_reach_subtotals(
        sketches.read_daily_reach(output), campaign
    )


def approx_audience_overlap(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Estimate the number of sellers who clicked both cards, for every pair of products."""
    return sketches.estimate_clicker_overlap(
        Datasets.open(spark, source_dir, campaign).clicks, campaign
    )


def approx_ticket_quantiles(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Estimate percentiles of offer and credit amounts, to complement the average ticket size."""
    data = Datasets.open(spark, source_dir, campaign)
    return sketches.estimate_amount_quantiles(
        data.standing_offers, data.promoted_credits
    )


def daily_live_offers(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Count sellers with an active express or consumer offer on each day."""
    data = Datasets.open(spark, source_dir, campaign)
    spans = lending.get_active_offer_spans(
        data.express_intervals, data.consumer_intervals, campaign
    )
    return lending.live_sellers(spans, campaign)


def offer_coverage_spans(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return each seller's contiguous spans with an express or consumer offer, and the gaps."""
    data = Datasets.open(spark, source_dir, campaign)
    spans = lending.get_active_offer_spans(
        data.express_intervals, data.consumer_intervals, campaign
    )
    return lending.compute_offer_coverage(spans)


def fx_gap_audit(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Report days with no usable FX rate and the card spend missing from USD totals as a result."""
    data = Datasets.open(spark, source_dir, campaign)
    return lending.find_fx_rate_gaps(
        data.sources["fx_rates"], data.sources["card_purchases"], campaign
    )


def renewal_chains(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Trace every credit, regardless of date, through its renewals to the original loan."""
    return lending.renewal_chains(
        Datasets.open(spark, source_dir, campaign).sources["credits"]
    )


def daily_funnel_monitor(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Count daily sellers per funnel stage, with alerts for drops or spikes against prior weeks."""
    data = Datasets.open(spark, source_dir, campaign)
    with persisted(data.card_activity):
        return monitor.add_alerts(checkpointed(monitor.count_daily_sellers(data)))


def holdout_lift(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Estimate the card's incremental conversions in the randomized trial, with standard error."""
    holdout = Datasets.open(spark, source_dir, campaign).sources["card_holdout"]
    return trial.holdout_lift(holdout, campaign)


def borrower_retention(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Compute monthly repeat lending for borrowers acquired via the card and via other channels."""
    data = Datasets.open(spark, source_dir, campaign)
    return borrowers.compute_retention(data.sources["credits"], data.audience, campaign)


def new_borrower_audit(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Check the new-or-returning flags on offers and credits against the credit history."""
    sources = Datasets.open(spark, source_dir, campaign).sources
    return borrowers.audit_new_borrower_flags(
        sources["credits"], sources["offers"], campaign
    )
