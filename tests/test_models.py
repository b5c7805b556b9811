"""Tests for model accuracy on holdout data and for leakage of that data into training."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from lendfunnel.models import queries
from tests.building import credit, day, offer, sellers, view
from tests.comparing import query_definition_rows, rows
from tests.messy import generate_messy_tables

HOLDOUT_START_DATE = day("05-01")


def is_held_out(row, first=HOLDOUT_START_DATE):
    return row["created_date"] is not None and row["created_date"] >= first


def test_propensity_ranks_converted_offers_higher(spark, large_dir):
    scored_pdf = queries.origination_propensity(spark, large_dir).toPandas()
    converted_keys = set(
        query_definition_rows("attributed_credits", large_dir, "offer_id, site")
    )
    offers = query_definition_rows(
        "offer_base", large_dir, "offer_id, site, cust_id, created_date"
    )
    assert sorted(zip(scored_pdf.offer_id, scored_pdf.converted)) == [
        (offer_id, (offer_id, site) in converted_keys)
        for offer_id, site, cust_id, created_date in offers
        if cust_id is not None and created_date >= HOLDOUT_START_DATE
    ]
    n_positive = scored_pdf.converted.sum()
    mann_whitney_u = (
        scored_pdf.score.rank()[scored_pdf.converted].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert mann_whitney_u / (n_positive * (len(scored_pdf) - n_positive)) > 0.62
    assert scored_pdf.score.between(0, 1).all()


def test_propensity_does_not_leak_holdout_labels(spark, messy_dir, sources):
    tables = generate_messy_tables(seed=1)
    holdout_offer_ids = {
        row["offer_id"] for row in tables["offers"] if is_held_out(row)
    }
    for row in tables["credits"]:
        if row["offer_id"] in holdout_offer_ids:
            row["offer_id"] = None
    before = rows(queries.origination_propensity(spark, messy_dir))
    after = rows(queries.origination_propensity(spark, sources(**tables)))
    assert any(row[1] for row in before) and not any(row[1] for row in after)
    assert [row[2] for row in after] == pytest.approx([row[2] for row in before])


def test_amount_model_outperforms_median_baseline(spark, large_dir):
    predictions_pdf = queries.credit_amount_model(spark, large_dir).toPandas()
    credits = query_definition_rows(
        "promoted_credits", large_dir, "created_date, amount_usd"
    )
    median = np.median(
        [float(usd) for dt, usd in credits if usd and dt < HOLDOUT_START_DATE]
    )
    actual = predictions_pdf.actual_usd.astype(float)
    assert len(predictions_pdf) > 1000 and predictions_pdf.credit_id.is_unique
    assert (actual - predictions_pdf.predicted_usd).abs().mean() < 0.4 * (
        actual - median
    ).abs().mean()


def test_amount_model_does_not_leak_holdout_amounts(spark, messy_dir, sources):
    tables = generate_messy_tables(seed=1)
    for row in filter(is_held_out, tables["credits"]):
        row["amount_usd"] = row["amount_usd"] and row["amount_usd"] * 2
    before = rows(
        queries.credit_amount_model(spark, messy_dir), "credit_id", "predicted_usd"
    )
    after_df = queries.credit_amount_model(spark, sources(**tables))
    assert before and all(0 <= usd < math.inf for _, usd in before)
    assert dict(rows(after_df, "credit_id", "predicted_usd")) == pytest.approx(
        dict(before)
    )


def test_models_handle_empty_training_data(spark, sources, empty_dir):
    source_dir = sources(offers=[offer(1, "05-10", 800)], credits=[credit(1, "05-11")])
    assert rows(queries.origination_propensity(spark, source_dir)) == [(1, False, 0.5)]
    assert rows(queries.credit_amount_model(spark, source_dir)) == [(1, 100, 800)]
    assert rows(queries.seller_clusters(spark, source_dir), "cust_id", "cluster") == [
        (1, 0)
    ]
    assert rows(queries.seller_clusters(spark, empty_dir)) == []


@pytest.mark.parametrize("kinds", [2, 5, 6])
def test_cluster_count_equals_distinct_feature_vectors_up_to_k(spark, sources, kinds):
    offers = [offer(n, "02-10", cust_id=n) for n in range(2 * kinds)]
    tracks = [
        view(f"02-1{day_offset}", n)
        for n in range(2 * kinds)
        for day_offset in range(n % kinds)
    ]
    clusters_df = queries.seller_clusters(spark, sources(offers=offers, tracks=tracks))
    assert len(set(rows(clusters_df, "cluster"))) == min(kinds, 5)
    assert len(set(rows(clusters_df, "view_count", "cluster"))) == kinds


def test_clusters_converge_with_low_inertia(spark, large_dir):
    cluster_rows = rows(queries.seller_clusters(spark, large_dir))
    features = np.log1p([row[2:6] for row in cluster_rows])
    labels = np.array([row[6] for row in cluster_rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.98
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.33 * total_sum_of_squares
    )


def test_cluster_features_match_reference_counts_on_messy_tables(spark, messy_dir):
    dataset_names = ("offer_base", "view_days", "click_days", "attributed_credits")
    counters = [
        Counter(query_definition_rows(name, messy_dir, "cust_id, site"))
        for name in dataset_names
    ]
    assert {
        row[:2]: list(row[2:6])
        for row in rows(queries.seller_clusters(spark, messy_dir))
    } == {
        seller: [counter[seller] for counter in counters]
        for seller in counters[0]
        if seller[0] is not None
    }


def test_forecast_error_is_comparable_to_trailing_mean_baseline(spark, large_dir):
    daily_counts = Counter(
        query_definition_rows(
            "touched_credits", large_dir, "site, product, created_date"
        )
    )
    forecast_rows = rows(queries.origination_forecast(spark, large_dir))
    forecast_error = baseline_error = 0
    for site, product, forecast_date, actual, forecast in forecast_rows:
        assert actual == daily_counts[site, product, forecast_date]
        trailing_mean = (
            sum(
                daily_counts[site, product, day("05-31") - timedelta(n)]
                for n in range(28)
            )
            / 28
        )
        forecast_error += abs(actual - forecast)
        baseline_error += abs(actual - trailing_mean)
    assert len(forecast_rows) == 240
    assert forecast_error < 1.05 * baseline_error


def test_forecast_does_not_leak_holdout_actuals(spark, messy_dir, sources):
    tables = generate_messy_tables(seed=1)
    tables["credits"] = [
        row for row in tables["credits"] if not is_held_out(row, day("06-01"))
    ]
    before = rows(queries.origination_forecast(spark, messy_dir))
    after = rows(queries.origination_forecast(spark, sources(**tables)))
    assert any(row[3] for row in before) and not any(row[3] for row in after)
    assert [row[4] for row in after] == pytest.approx([row[4] for row in before])


def get_total_uplift(spark, source_dir):
    return (
        queries.card_uplift(spark, source_dir)
        .where("site = 'ALL' AND product = 'ALL'")
        .first()
    )


@pytest.mark.parametrize(
    "earlier, offered, viewed, lent",
    [
        ("03-01", "03-10", "03-12", "03-20"),
        ("03-01", "03-10", "03-30", "04-20"),
        ("06-01", "06-10", "06-15", "06-15"),
    ],
)
def test_uplift_adjusts_for_confounding_by_prior_engagement(
    spark, sources, earlier, offered, viewed, lent
):
    # Engaged sellers viewed the card before their offer, are exposed more often, and have a 50%
    # baseline conversion rate versus 10% for the rest. Exposure adds 10 percentage points in both
    # groups, so the true effect is 10 incremental loans across the 100 exposed offers.
    groups = [
        (True, True, 80, 48),
        (True, False, 20, 10),
        (False, True, 20, 4),
        (False, False, 80, 8),
    ]
    offers, tracks, credits = [], [], []
    for is_engaged, is_exposed, size, n_borrowers in groups:
        for i in range(size):
            n = len(offers)
            offers.append(offer(n, offered, cust_id=n))
            tracks += [view(earlier, n)] * is_engaged + [view(viewed, n)] * is_exposed
            credits += [credit(n, lent, offer_id=n, cust_id=n)] * (i < n_borrowers)
    source_dir = sources(
        **sellers(*range(200)), offers=offers, tracks=tracks, credits=credits
    )

    total = get_total_uplift(spark, source_dir)
    assert (total.exposed_offers, total.control_offers, total.originations) == (
        100,
        100,
        52,
    )
    assert total.incremental == pytest.approx(10)
    assert 0 < total.standard_error < 15


def test_views_after_origination_produce_no_uplift(spark, sources):
    source_dir = sources(
        **sellers(*range(100)),
        offers=[offer(n, "03-10", cust_id=n) for n in range(100)],
        credits=[credit(n, "03-11", offer_id=n, cust_id=n) for n in range(20)],
        tracks=[view("03-15", n) for n in range(30)],
    )
    total = get_total_uplift(spark, source_dir)
    assert (total.exposed_offers, total.originations, total.incremental) == (10, 0, 0)


def test_uplift_validation_compares_matched_and_trial_estimates(spark, sources):
    def make_group(start_id, size, n_borrowers, **overrides):
        base_row = {
            "site": "SA",
            "product": "express",
            "created_date": day("03-01"),
        } | overrides
        credit_dates = [day("03-09")] * n_borrowers + [None] * (size - n_borrowers)
        return [
            base_row | {"cust_id": start_id + i, "credit_date": dt}
            for i, dt in enumerate(credit_dates)
        ]

    # Viewers convert at 60% and non-viewers at 20%, but the control group converts at 30%,
    # so half of the matched effect is selection bias.
    participants = [
        *make_group(0, 10, 6, withheld=False, view_date=day("03-02")),
        *make_group(10, 10, 2, withheld=False),
        *make_group(20, 10, 3, withheld=True),
    ]
    result_df = queries.uplift_validation(spark, sources(card_holdout=participants))
    assert (
        rows(result_df, "matched_effect", "trial_effect", "bias")
        == [pytest.approx((4, 2, 2))] * 4
    )


def test_uplift_subtotals_sum_to_grand_total_on_messy_tables(spark, messy_dir):
    uplift_rows = rows(
        queries.card_uplift(spark, messy_dir), "site", "product", "incremental"
    )
    group_effects = [effect for *key, effect in uplift_rows if "ALL" not in key]
    assert uplift_rows[0] == ("ALL", "ALL", pytest.approx(sum(group_effects)))
