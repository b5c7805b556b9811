"""Entry points that build each cube and intermediate dataset from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.functions.depth import decode_depth_rank
from lendfunnel.operators.grouping import repeat_rows, union_by_name
from lendfunnel.plans import activity, events, sellers
from lendfunnel.plans.cubes import build_cubes
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.universe_offers import (
    select_long_term_offers,
    convert_to_usd_at_month_end,
    join_latest_debt,
)
from lendfunnel.runtime import checkpointed, resolve_output_folder, persisted
from lendfunnel.sources.snapshots import (
    COHORT,
    EXPOSURE,
    MONTHLY,
    UNIVERSE,
    read_snapshot,
    write_snapshot,
)


def eligible_sellers(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the online sellers per site and month. The cubes include only these sellers."""
    return sellers.find_eligible_sellers(
        Datasets.open(spark, source_dir, campaign).snapshots, campaign
    )


def view_days(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return daily card view counts per seller."""
    return events.view_days(Datasets.open(spark, source_dir, campaign).views)


def click_days(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return daily click counts per seller and product."""
    return events.click_days(Datasets.open(spark, source_dir, campaign).clicks)


def audience(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return touchpoints: days on which a seller both viewed the card and clicked a product."""
    return Datasets.open(spark, source_dir, campaign).audience


def offer_base(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return each seller's latest offer per site, product and month (the top of the funnel)."""
    return Datasets.open(spark, source_dir, campaign).standing_offers.selectExpr(
        "offer_id",
        "cust_id",
        "site",
        "product",
        "month",
        "created_date",
        "user_status",
        "amount_lc",
        "amount_usd",
    )


def attributed_credits(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return deduplicated credits granted shortly after a touchpoint for the same product."""
    return Datasets.open(spark, source_dir, campaign).attributed_credits


def nav_depth_monthly(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return each clicker's furthest page in the navigation log, per product and month."""
    datasets = Datasets.open(spark, source_dir, campaign)
    return _compute_monthly_depth(datasets, datasets.navigation_visits)


def track_depth_monthly(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return each seller-line clicker's furthest step in the tracking log, per month."""
    datasets = Datasets.open(spark, source_dir, campaign)
    return _compute_monthly_depth(datasets, datasets.tracked_visits)


def depth_ever(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return each clicker's furthest step per product over the whole period, across both logs."""
    datasets = Datasets.open(spark, source_dir, campaign)
    period_activity = activity.build_seller_activity(
        datasets.clicks_and_visits, campaign, per=[]
    )
    return activity.compute_application_depth(period_activity, campaign)


def seller_exposure(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return view and per-product click flags for every seller with a card event in the period."""
    datasets = Datasets.open(spark, source_dir, campaign)
    return activity.build_seller_activity(
        datasets.card_events, campaign, per=[]
    ).selectExpr(
        *activity.SELLER,
        "views != 0 AS viewed",
        *(
            f"clicks_{product} != 0 AS clicked_{product}"
            for product in campaign.products
        ),
    )


def offer_outcomes(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the cohort cube's detail rows: one per offer, eligible pair and attributed credit."""
    datasets = Datasets.open(spark, source_dir, campaign).with_one_activity()
    with persisted(datasets.full_activity):
        weighted_outcomes = checkpointed(datasets.offer_outcomes)
    return repeat_rows(weighted_outcomes, "pairs").selectExpr(
        "offer_id",
        "cust_id",
        "site",
        "month",
        "product",
        "segment",
        "entity_type",
        "viewed",
        "clicked",
        *decode_depth_rank("depth", campaign),
        "offer_lc",
        "offer_usd",
        "credit_cust_id",
        "first_credit",
        "credit_lc",
        "credit_usd",
    )


def month_end_fx(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the latest exchange rate per site and month."""
    return Datasets.open(spark, source_dir, campaign).month_end_rates


def offer_debt_asof(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return long-term offers with the seller's latest known debt as of the offer date."""
    sources = Datasets.open(spark, source_dir, campaign).sources
    offers = select_long_term_offers(sources["offers"], campaign)
    return join_latest_debt(offers, sources["debt_history"], campaign).selectExpr(
        "offer_id",
        "cust_id",
        "site",
        "product",
        "created_date",
        "lookback_start",
        "snapshot_ts",
        "balance_lc",
    )


def long_term_offers(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return each seller's latest long-term offer per product and month, renewals net of debt."""
    return _cast_usd_to_double(
        Datasets.open(spark, source_dir, campaign).long_term_offers
    )


def express_intervals(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the validity interval and USD amount of every express offer version."""
    datasets = Datasets.open(spark, source_dir, campaign)
    return _cast_usd_to_double(
        convert_to_usd_at_month_end(
            datasets.express_intervals, datasets.month_end_rates
        )
    )


def express_offers(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the latest active express offer version per seller and month."""
    return _cast_usd_to_double(
        Datasets.open(spark, source_dir, campaign).express_offers
    )


def consumer_intervals(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the validity interval of every consumer offer made to an online seller."""
    return Datasets.open(spark, source_dir, campaign).consumer_intervals


def consumer_offers(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the latest active consumer offer per seller, site and month."""
    return Datasets.open(spark, source_dir, campaign).consumer_offers


def universe_offers(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the count of sellers with any offer and the total USD offered, per site and month."""
    return Datasets.open(spark, source_dir, campaign).offer_totals


def loan_originations(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the count of eligible borrowers and the new USD lent to them, per site and month."""
    return Datasets.open(spark, source_dir, campaign).loan_originations


def card_originations(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return the count of sellers with payment-card purchases and USD spent, per site and month."""
    return Datasets.open(spark, source_dir, campaign).card_originations


def universe_originations(
    spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Return combined loan and payment-card purchase totals per site and month."""
    return Datasets.open(spark, source_dir, campaign).origination_totals


def monthly_cube(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the cube of offered sellers by depth in the offer month and overwrite its snapshot."""
    return _materialize_snapshot(
        Datasets.open(spark, source_dir, campaign), MONTHLY, output_dir
    )


def exposure_cube(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the exposure cube and overwrite its snapshot.

    The cube counts the eligible clickers of each product and how many of them viewed the card.
    """
    return _materialize_snapshot(
        Datasets.open(spark, source_dir, campaign), EXPOSURE, output_dir
    )


def cohort_cube(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the cube of whole-period activity by offer month and overwrite its snapshot."""
    return _materialize_snapshot(
        Datasets.open(spark, source_dir, campaign), COHORT, output_dir
    )


def universe_cube(
    spark: SparkSession,
    source_dir: str,
    campaign: Campaign = CAMPAIGN,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the cube of all offers and lending to eligible sellers and overwrite its snapshot."""
    return _materialize_snapshot(
        Datasets.open(spark, source_dir, campaign), UNIVERSE, output_dir
    )


def _materialize_snapshot(
    datasets: Datasets, cube_name: str, output_dir: str | None
) -> DataFrame:
    folder = resolve_output_folder(datasets.spark, output_dir, cube_name)
    build_cubes(
        datasets, [cube_name], lambda _, cube: write_snapshot(cube, folder, cube_name)
    )
    return read_snapshot(folder, cube_name)


def _compute_monthly_depth(datasets: Datasets, visits: DataFrame) -> DataFrame:
    monthly_activity = activity.build_seller_activity(
        union_by_name(visits, datasets.clicks), datasets.campaign
    )
    return activity.compute_application_depth(
        monthly_activity, datasets.campaign, "month"
    )


def _cast_usd_to_double(offers: DataFrame) -> DataFrame:
    return offers.withColumn("amount_usd", expr("CAST(amount_usd AS DOUBLE)"))
