"""Behavioural k-means clustering of sellers who received an offer."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from lendfunnel.functions.expressions import array_literal
from lendfunnel.models.features import assemble_features
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.plans.activity import SELLER
from lendfunnel.plans.datasets import Datasets
from lendfunnel.runtime import checkpointed, run_concurrently, persisted

COUNT_COLUMNS = ["offer_count", "view_count", "click_count", "credit_count"]
_FEATURE_EXPRS = [f"log1p({column})" for column in COUNT_COLUMNS]


def count_seller_activity(datasets: Datasets) -> DataFrame:
    """Count standing offers, view days, click days and attributed credits per offered seller."""
    click_days = " + ".join(
        f"bit_count(clicks_{product})" for product in datasets.campaign.products
    )
    counts = summarize(
        union_by_name(
            datasets.standing_offers.selectExpr(*SELLER, "1 AS offer_count"),
            datasets.card_activity.selectExpr(
                *SELLER,
                "bit_count(views) AS view_count",
                f"{click_days} AS click_count",
            ),
            datasets.attributed_credits.selectExpr(*SELLER, "1 AS credit_count"),
        ),
        SELLER,
        **{column: f"coalesce(sum({column}), 0)" for column in COUNT_COLUMNS},
    )
    with persisted(datasets.card_activity):
        return checkpointed(counts.filter("cust_id IS NOT NULL AND offer_count > 0"))


def cluster_sellers(
    counts: DataFrame, num_clusters: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Add each seller's ``cluster`` (0 is the least active), using the best of several restarts.

    There are far fewer distinct combinations of counts than sellers, so k-means runs on the
    distinct points weighted by seller count. This optimises the same objective on less data.
    """
    distinct_counts = summarize(
        counts, COUNT_COLUMNS, sellers="count(*)"
    ).sortWithinPartitions(*COUNT_COLUMNS)
    points = checkpointed(assemble_features(distinct_counts, _FEATURE_EXPRS, "sellers"))
    k = min(num_clusters, points.count())
    if k < 2:
        return counts.selectExpr("*", "0 AS cluster")

    def fit_kmeans(seed: int) -> KMeansModel:
        # Initialising from k of the distinct points guarantees k distinct centroids.
        return KMeans(
            k=k, weightCol="sellers", initMode="random", seed=seed, tol=1e-2
        ).fit(points)

    models = run_concurrently(counts.sparkSession, fit_kmeans, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_activity = [sum(centroid) for centroid in best_model.clusterCenters()]
    ranked_clusters = array_literal(
        sorted(range(k), key=lambda cluster: cluster_activity[cluster])
    )
    return best_model.transform(
        assemble_features(counts, _FEATURE_EXPRS, *counts.columns)
    ).selectExpr(
        *counts.columns,
        f"CAST(array_position({ranked_clusters}, prediction) - 1 AS INT) AS cluster",
    )
