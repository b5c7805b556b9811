"""Seller-level uplift model for the card, trained on the randomised trial.

A logistic regression estimates each seller's conversion probability in both arms, with the card
multiplying the odds by a per-site factor. Any remaining treatment effect is then fitted to the
residuals, weighted by inverse propensity (Kennedy, "Towards Optimal Doubly Robust Estimation of
Heterogeneous Causal Effects", 2023). A lasso keeps only corrections that exceed the trial's noise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import literal
from lendfunnel.functions.labels import NEW, OLD, SEGMENT_LABELS, user_class
from lendfunnel.models.features import feature_value, assemble_features
from lendfunnel.operators.grouping import summarize

# Spline knots, in days, for the response to prior views.
_VIEW_KNOTS = (0, 2, 8)


def score_seller_uplift(
    participants: DataFrame, train_end_date: date, campaign: Campaign
) -> DataFrame:
    """Train on offers made through ``train_end_date`` and predict each later seller's ``effect``.

    The effect is the conversion probability with the card minus that without it, from -1 to 1. It
    uses only features known at offer time; a missing or unseen value matches none of the known
    categories. If the training set lacks either arm or either outcome, every effect is 0.
    """
    is_train = f"created_date <= {literal(train_end_date)}"
    train_df = participants.filter(is_train)
    test_df = participants.filter(f"NOT {is_train}")
    output_columns = ("cust_id", "site", "withheld", "converted")
    train_stats = summarize(
        train_df,
        [],
        sellers="count(*)",
        shown="count_if(NOT withheld)",
        wins="count_if(converted)",
    ).first()
    if {train_stats.shown, train_stats.wins} & {0, train_stats.sellers}:
        return test_df.selectExpr(*output_columns, "0D AS effect")

    covariates = _seller_feature_exprs(campaign)
    treatment_features = [
        "shown",
        *(f"shown AND site = {literal(site)}" for site in campaign.sites),
    ]
    logit = _fit_linear_predictor_sql(
        LogisticRegression(regParam=1e-4, maxIter=50),
        train_df.selectExpr("*", "NOT withheld AS shown", "DOUBLE(converted) AS label"),
        covariates + treatment_features,
    )
    treatment_rate = f"{train_stats.shown / train_stats.sellers}D"
    weighted_residual = (
        f"IF(withheld, (without_card - INT(converted)) / (1 - {treatment_rate}),"
        f" (INT(converted) - with_card) / {treatment_rate})"
    )
    residuals = _add_conversion_probabilities(train_df, logit).selectExpr(
        "*", f"{weighted_residual} AS label"
    )
    (residual_stddev,) = residuals.selectExpr("stddev_pop(label)").first()
    # Set the penalty to the largest correlation this many covariates would reach with pure noise.
    l1_penalty = residual_stddev * math.sqrt(
        2 * math.log(len(covariates)) / train_stats.sellers
    )
    correction = _fit_linear_predictor_sql(
        LinearRegression(regParam=l1_penalty, elasticNetParam=1), residuals, covariates
    )
    effect = f"greatest(-1D, least(1D, with_card - without_card + {correction}))"
    return _add_conversion_probabilities(test_df, logit).selectExpr(
        *output_columns, f"{effect} AS effect"
    )


def _seller_feature_exprs(campaign: Campaign) -> list[str]:
    return [
        *(f"site = {literal(site)}" for site in campaign.sites),
        *(f"product = {literal(product)}" for product in campaign.products),
        *(f"segment = {literal(segment)}" for segment in SEGMENT_LABELS),
        *(
            f"{user_class('user_status')} = {literal(user_type)}"
            for user_type in (NEW, OLD)
        ),
        *(f"log1p(greatest(prior_view_days, {knot}))" for knot in _VIEW_KNOTS),
        "prior_view_days IS NULL",
        "entity_type = 'company'",
        "log1p(greatest(amount_usd, 0))",
        "amount_usd IS NULL",
    ]


def _fit_linear_predictor_sql(
    estimator: Estimator, train_df: DataFrame, feature_exprs: Sequence[str]
) -> str:
    """Fit ``estimator`` on ``label`` and return its linear predictor as a SQL expression."""
    model = estimator.fit(assemble_features(train_df, feature_exprs, "label"))
    terms = (
        f"{w}D * {feature_value(x)}"
        for w, x in zip(model.coefficients, feature_exprs)
        if w
    )
    return "({})".format(" + ".join([f"{model.intercept}D", *terms]))


def _add_conversion_probabilities(sellers: DataFrame, logit: str) -> DataFrame:
    """Add ``with_card`` and ``without_card`` probabilities from a logit that uses ``shown``."""
    for column, shown in (("with_card", "true"), ("without_card", "false")):
        sellers = sellers.selectExpr("*", f"{shown} AS shown").selectExpr(
            "* EXCEPT (shown)", f"1 / (1 + exp(-{logit})) AS {column}"
        )
    return sellers
