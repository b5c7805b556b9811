"""Entry points that fit each model on a directory of source tables.

Offers and credits from the run month and the previous month are held out and returned with both
the actual outcome and the prediction. The forecast holds out only the run month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.analysis.trial import holdout_lift, get_trial_participants
from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.models import (
    amounts,
    clusters,
    forecast,
    persuasion,
    propensity,
    uplift,
)
from lendfunnel.plans.datasets import Datasets


def origination_propensity(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Predict each recent offer's probability of converting through the card, for targeting."""
    examples = propensity.build_labelled_offers(
        Datasets.open(spark, source_dir, campaign)
    )
    return propensity.score_offer_propensity(examples, campaign.month_end(2))


def credit_amount_model(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Predict each recent credit's USD amount from its offer's features alone."""
    datasets = Datasets.open(spark, source_dir, campaign)
    examples = amounts.join_credits_to_offers(
        datasets.promoted_credits, datasets.sources["offers"], campaign
    )
    return amounts.predict_credit_amounts(examples, campaign.month_end(2))


def seller_clusters(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Group offered sellers into five clusters by their offer, view, click and credit counts."""
    datasets = Datasets.open(spark, source_dir, campaign)
    return clusters.cluster_sellers(clusters.count_seller_activity(datasets))


def origination_forecast(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Forecast the run month's daily attributed originations from the preceding months."""
    datasets = Datasets.open(spark, source_dir, campaign)
    daily_counts = forecast.count_daily_originations(datasets.touched_credits, campaign)
    return forecast.forecast_originations(daily_counts, campaign.month_end(1))


def card_uplift(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Estimate the card's incremental originations relative to matched unexposed sellers."""
    datasets = Datasets.open(spark, source_dir, campaign)
    return uplift.estimate_uplift(uplift.build_offer_event_dates(datasets), campaign)


def persuadable_sellers(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Predict the card's uplift in conversion probability per recent trial seller, for targeting."""
    holdout = Datasets.open(spark, source_dir, campaign).sources["card_holdout"]
    sellers = get_trial_participants(holdout, campaign)
    return persuasion.score_seller_uplift(sellers, campaign.month_end(2), campaign)


def uplift_validation(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Validate the matching estimate against the effect measured by the randomised trial.

    The ``card_uplift`` method is applied to the trial's treatment arm only. ``bias`` is the
    matching estimate minus the trial estimate.
    """
    holdout = Datasets.open(spark, source_dir, campaign).sources["card_holdout"]
    matched_estimates = uplift.estimate_uplift(
        uplift.build_trial_event_dates(holdout, campaign), campaign
    )
    return matched_estimates.join(
        holdout_lift(holdout, campaign), ["site", "product"]
    ).selectExpr(
        "site",
        "product",
        "shown",
        "originations AS after_view",
        "incremental AS matched_effect",
        "standard_error AS matched_error",
        "extra_conversions AS trial_effect",
        "std_error AS trial_error",
        "incremental - extra_conversions AS bias",
    )
