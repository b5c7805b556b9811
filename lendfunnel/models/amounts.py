"""Credit amount model: a regression on the log of the drawdown ratio (borrowed / offered).

The log scale limits the influence of outliers, and the fitted value estimates the median ratio,
which is the right target when evaluating by absolute error.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import literal
from lendfunnel.models.features import offer_feature_exprs, assemble_features
from lendfunnel.operators.grouping import summarize
from lendfunnel.plans.attribution import OFFER_KEYS
from lendfunnel.runtime import checkpointed


def join_credits_to_offers(
    credits: DataFrame, offers: DataFrame, campaign: Campaign
) -> DataFrame:
    """Join credits to their offer's ``features``, keeping rows where both USD amounts are positive."""
    valid_credits = credits.filter("amount_usd > 0").selectExpr(
        *OFFER_KEYS,
        "credit_id",
        "created_date AS credit_date",
        "amount_usd AS actual_usd",
    )
    return checkpointed(
        assemble_features(
            valid_credits.join(offers.filter("amount_usd > 0"), OFFER_KEYS),
            offer_feature_exprs(campaign),
            "credit_id",
            "credit_date",
            "actual_usd",
            "DOUBLE(amount_usd) AS offer_usd",
        )
    )


def predict_credit_amounts(examples: DataFrame, train_end_date: date) -> DataFrame:
    """Train on credits granted through ``train_end_date`` and predict later credits' USD amounts.

    Predicted ratios are clipped to the range seen in training. Without training data, the
    prediction is the full offer amount.
    """
    is_train = f"credit_date <= {literal(train_end_date)}"
    train_df = examples.filter(is_train).selectExpr(
        "features", "ln(actual_usd / offer_usd) AS label"
    )
    test_df = examples.filter(f"NOT {is_train}")
    min_label, max_label = summarize(
        train_df, [], low="coalesce(min(label), 0)", high="coalesce(max(label), 0)"
    ).first()
    log_ratio = f"DOUBLE({min_label})"
    if min_label < max_label:
        test_df = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(test_df)
        )
        log_ratio = (
            f"least(greatest(prediction, DOUBLE({min_label})), DOUBLE({max_label}))"
        )
    return test_df.selectExpr(
        "credit_id", "actual_usd", f"offer_usd * exp({log_ratio}) AS predicted_usd"
    )
