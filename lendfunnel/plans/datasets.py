"""Dependency graph of the pipeline's datasets."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.functions.dates import month_start
from lendfunnel.functions.expressions import literal, is_in
from lendfunnel.functions.scope import month_id_in_period
from lendfunnel.operators.grouping import union_by_name
from lendfunnel.plans import (
    activity,
    attribution,
    events,
    funnel,
    rates,
    sellers,
    universe_lending,
    universe_offers,
)
from lendfunnel.sources.tables import Sources


class Datasets:
    """All datasets for one campaign and set of sources, exposed as lazy DataFrames.

    Each reads only the tables it needs, and none triggers a Spark job on its own. When building
    several cubes, pass a cached ``shared_activity`` table to use in place of the logs, and
    ``shared_sellers`` to use in place of the seller snapshots.
    """

    def __init__(
        self,
        sources: Sources,
        campaign: Campaign = CAMPAIGN,
        shared_activity: DataFrame | None = None,
        shared_sellers: DataFrame | None = None,
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.campaign = campaign
        self._shared_activity = shared_activity
        self._shared_sellers = shared_sellers

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, campaign: Campaign = CAMPAIGN
    ) -> Datasets:
        """Create the datasets from a directory of Parquet tables."""
        return cls(Sources.from_folder(spark, source_dir), campaign)

    def with_one_activity(self) -> Datasets:
        """Return a copy that derives all activity from ``full_activity``, to share one cache."""
        return Datasets(
            self.sources, self.campaign, self.full_activity, self._shared_sellers
        )

    def with_activity(self, precomputed_activity: DataFrame) -> Datasets:
        """Return a copy that uses a precomputed activity table."""
        return Datasets(
            self.sources, self.campaign, precomputed_activity, self._shared_sellers
        )

    def with_one_seller_count(self) -> Datasets:
        """Return a copy that derives all eligibility from ``seller_months``, to share one cache."""
        return Datasets(
            self.sources, self.campaign, self._shared_activity, self.seller_months
        )

    # Seller activity

    @cached_property
    def views(self) -> DataFrame:
        return events.view_events(self.sources["tracks"], self.campaign)

    @cached_property
    def clicks(self) -> DataFrame:
        return events.click_events(self.sources["card_clicks"], self.campaign)

    @cached_property
    def card_events(self) -> DataFrame:
        """Views and clicks."""
        return union_by_name(self.views, self.clicks)

    @cached_property
    def navigation_visits(self) -> DataFrame:
        return events.extract_navigation_events(
            self.sources["nav_steps"], self.campaign
        )

    @cached_property
    def tracked_visits(self) -> DataFrame:
        return events.extract_tracked_events(
            self.sources["tracks"], self.campaign, [events.VISIT]
        )

    @cached_property
    def clicks_and_visits(self) -> DataFrame:
        return union_by_name(self.tracked_visits, self.navigation_visits, self.clicks)

    @cached_property
    def all_events(self) -> DataFrame:
        """Views, clicks and application visits."""
        tracked_events = events.extract_tracked_events(
            self.sources["tracks"], self.campaign
        )
        return union_by_name(tracked_events, self.navigation_visits, self.clicks)

    @cached_property
    def card_activity(self) -> DataFrame:
        """The activity table for callers that do not need application depth."""
        if self._shared_activity is not None:
            return self._shared_activity
        return activity.build_seller_activity(self.card_events, self.campaign)

    @cached_property
    def full_activity(self) -> DataFrame:
        """The activity table built from all three logs."""
        if self._shared_activity is not None:
            return self._shared_activity
        return activity.build_seller_activity(self.all_events, self.campaign)

    @cached_property
    def audience(self) -> DataFrame:
        return activity.audience(self.card_activity, self.campaign)

    # Seller eligibility

    @cached_property
    def snapshots(self) -> DataFrame:
        return sellers.union_snapshots(
            self.sources["seller_segments"], self.sources["seller_units"], self.campaign
        )

    @cached_property
    def period_snapshots(self) -> DataFrame:
        return self._in_period(self.snapshots)

    @cached_property
    def seller_months(self) -> DataFrame:
        """Snapshot counts per seller and month, across all sites and periods."""
        if self._shared_sellers is not None:
            return self._shared_sellers
        return sellers.seller_months(self.snapshots)

    @cached_property
    def campaign_sellers(self) -> DataFrame:
        """Eligible seller-months within the campaign's sites and period."""
        site_filter = is_in("site", self.campaign.sites)
        if self._shared_sellers is not None:
            return sellers.filter_eligible_months(
                self._in_period(self.seller_months).filter(site_filter)
            )
        return sellers.filter_eligible_months(
            sellers.seller_months(self.period_snapshots.filter(site_filter))
        )

    @cached_property
    def sellers_ever(self) -> DataFrame:
        """Eligible seller-months across all sites and periods."""
        eligible_months = sellers.filter_eligible_months(self.seller_months)
        return eligible_months.selectExpr(*activity.SELLER_MONTH_KEYS, "pairs")

    @cached_property
    def sellers_across_sites(self) -> DataFrame:
        if self._shared_sellers is not None:
            return sellers.find_eligible_across_sites(
                self._in_period(self.seller_months)
            )
        return sellers.find_eligible_across_sites(self.period_snapshots)

    # Card funnel

    @cached_property
    def standing_offers(self) -> DataFrame:
        return attribution.standing_offers(self.sources["offers"], self.campaign)

    @cached_property
    def eligible_offers(self) -> DataFrame:
        """Standing offers for sellers eligible in the offer's month, with their ``pairs``."""
        return self.standing_offers.join(
            self.campaign_sellers, activity.SELLER_MONTH_KEYS
        )

    @cached_property
    def segmented_offers(self) -> DataFrame:
        return funnel.segmented_offers(self.eligible_offers)

    @cached_property
    def promoted_credits(self) -> DataFrame:
        return attribution.promoted_credits(self.sources["credits"], self.campaign)

    @cached_property
    def touched_credits(self) -> DataFrame:
        return attribution.touched_credits(
            self.promoted_credits, self.audience, self.campaign
        )

    @cached_property
    def attributed_credits(self) -> DataFrame:
        return attribution.attributed_credits(self.touched_credits)

    @cached_property
    def cohort_journeys(self) -> DataFrame:
        return funnel.cohort_journeys(
            self.segmented_offers, self.full_activity, self.campaign
        )

    @cached_property
    def offer_outcomes(self) -> DataFrame:
        journeys = funnel.add_entity_type(
            self.cohort_journeys, self.sources["entities"]
        )
        return funnel.join_attributed_credits(journeys, self.attributed_credits)

    @cached_property
    def monthly_cube(self) -> DataFrame:
        journeys = funnel.build_monthly_journeys(
            self.segmented_offers, self.full_activity, self.campaign
        )
        credits = attribution.attributed_credits(
            self.touched_credits, with_first_credit=False
        )
        return funnel.monthly_cube(
            funnel.join_attributed_credits(journeys, credits), self.campaign
        )

    @cached_property
    def exposure_cube(self) -> DataFrame:
        return funnel.exposure_cube(
            self.card_activity, self.campaign_sellers, self.campaign
        )

    @cached_property
    def cohort_cube(self) -> DataFrame:
        return funnel.cohort_cube(self.offer_outcomes, self.campaign)

    # Lending universe

    @cached_property
    def month_end_rates(self) -> DataFrame:
        return rates.month_end_rates(self.sources["fx_rates"], self.campaign)

    @cached_property
    def long_term_offers(self) -> DataFrame:
        return universe_offers.long_term_offers(
            self.sources["offers"],
            self.sources["debt_history"],
            self.sources["fx_rates"],
            self.sellers_across_sites,
            self.campaign,
        )

    @cached_property
    def express_intervals(self) -> DataFrame:
        return universe_offers.express_intervals(
            self.sources["offer_versions"], self.sources["offers"], self.campaign
        )

    @cached_property
    def express_offers(self) -> DataFrame:
        return universe_offers.express_offers(
            self.express_intervals,
            self.month_end_rates,
            self.sellers_across_sites,
            self.campaign,
        )

    @cached_property
    def consumer_intervals(self) -> DataFrame:
        return universe_offers.consumer_intervals(
            self.sources["offers"], self.sellers_ever, self.campaign
        )

    @cached_property
    def consumer_offers(self) -> DataFrame:
        return universe_offers.consumer_offers(self.consumer_intervals, self.campaign)

    @cached_property
    def offer_totals(self) -> DataFrame:
        return universe_offers.offer_totals(
            self.long_term_offers, self.express_offers, self.consumer_offers
        )

    @cached_property
    def loan_originations(self) -> DataFrame:
        return self._loans_to(self.campaign_sellers)

    @cached_property
    def card_spending(self) -> DataFrame:
        return universe_lending.card_spending(
            self.sources["card_purchases"], self.sources["fx_rates"], self.campaign
        )

    @cached_property
    def cardholders(self) -> DataFrame:
        return universe_lending.cardholders(self.sources["entities"], self.sellers_ever)

    @cached_property
    def card_originations(self) -> DataFrame:
        return universe_lending.card_originations(self.card_spending, self.cardholders)

    @cached_property
    def origination_totals(self) -> DataFrame:
        """Loan and card purchase totals. Purchases need ``sellers_ever``, so loans reuse it."""
        start = literal(self.campaign.start_date)
        end = literal(self.campaign.run_date)
        period_sellers = self.sellers_ever.filter(
            f"month BETWEEN {month_start(start)} AND {end}"
        )
        loans = self._loans_to(period_sellers)
        return universe_lending.origination_totals(loans, self.card_originations)

    @cached_property
    def universe_cube(self) -> DataFrame:
        return universe_lending.universe_cube(
            self.offer_totals, self.origination_totals
        )

    def _loans_to(self, eligible_sellers: DataFrame) -> DataFrame:
        return universe_lending.loan_originations(
            self.sources["credits"],
            self.sources["fx_rates"],
            eligible_sellers,
            self.campaign,
        )

    def _in_period(self, df: DataFrame) -> DataFrame:
        return df.filter(month_id_in_period("month_id", self.campaign))
