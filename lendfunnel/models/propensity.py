"""Propensity of offers to convert through the card: a logistic regression on earlier offers."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import literal
from lendfunnel.functions.scope import in_period
from lendfunnel.models.features import (
    build_activity_history,
    offer_feature_exprs,
    assemble_features,
    add_history_features,
)
from lendfunnel.operators.grouping import summarize
from lendfunnel.plans.activity import audience
from lendfunnel.plans.attribution import OFFER_KEYS, touched_credits
from lendfunnel.plans.datasets import Datasets
from lendfunnel.runtime import checkpointed, persisted

_BEHAVIOUR_FEATURES = (
    "past_views",
    "past_clicks",
    "past_product_clicks",
    "past_credits",
)


def build_labelled_offers(datasets: Datasets) -> DataFrame:
    """Return standing offers that have a ``cust_id``, with ``features`` and a ``converted`` label."""
    campaign = datasets.campaign
    activity = build_activity_history(datasets)
    touches = audience(activity, campaign).filter(in_period("touch_date", campaign))
    conversions = summarize(
        touched_credits(datasets.promoted_credits, touches, campaign),
        OFFER_KEYS,
        conversions="count(*)",
    )
    offers = add_history_features(
        datasets.standing_offers.filter("cust_id IS NOT NULL"), activity, campaign
    )
    examples = assemble_features(
        offers.join(conversions, OFFER_KEYS, "left"),
        [
            *offer_feature_exprs(campaign),
            *(f"log1p({column})" for column in _BEHAVIOUR_FEATURES),
        ],
        "offer_id",
        "created_date",
        "conversions IS NOT NULL AS converted",
    )
    with persisted(activity):
        return checkpointed(examples)


def score_offer_propensity(examples: DataFrame, train_end_date: date) -> DataFrame:
    """Train on offers made through ``train_end_date`` and score later ones by conversion probability.

    If the training set does not contain both classes, every score is its smoothed conversion rate.
    """
    is_train = f"created_date <= {literal(train_end_date)}"
    train_df = examples.filter(is_train).selectExpr(
        "features", "DOUBLE(converted) AS label"
    )
    test_df = examples.filter(f"NOT {is_train}")
    train_stats = summarize(
        train_df, [], offers="count(*)", converted="count_if(label = 1)"
    ).first()
    if train_stats.converted in (0, train_stats.offers):
        smoothed_rate = (train_stats.converted + 1) / (train_stats.offers + 2)
        return test_df.selectExpr(
            "offer_id", "converted", f"DOUBLE({smoothed_rate}) AS score"
        )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(train_df)
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(test_df).select("offer_id", "converted", score)
