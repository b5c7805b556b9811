"""Incremental originations caused by the card, estimated by discrete-time survival analysis.

Attribution assigns the card every credit that follows a touch, although some of those sellers would
have borrowed anyway. Here an offer is unexposed until its seller first views the card, and exposed
from that day on. It is observed until its first credit, attributed or not, or until the run date.

Unexposed days give the conversion hazard at each offer age, among offers with the same pre-exposure
covariates (coarsened exact matching: Iacus, King and Porro, 2012). Compounding those hazards from
an offer's first view to the run date gives its probability of converting without the card. Exposure
is not randomised, so this is valid only as far as the matched covariates explain who sees the card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.daysets import earliest_day, days_on_or_after
from lendfunnel.functions.expressions import literal
from lendfunnel.functions.labels import user_class
from lendfunnel.functions.scope import in_scope
from lendfunnel.models.features import build_activity_history, add_history_features
from lendfunnel.operators.grouping import first_per_key, summarize
from lendfunnel.operators.slices import explode_slices
from lendfunnel.plans.attribution import OFFER_KEYS, OFFER_SLOT_KEYS
from lendfunnel.plans.datasets import Datasets
from lendfunnel.reports.slices import filters
from lendfunnel.runtime import checkpointed


def build_offer_event_dates(datasets: Datasets) -> DataFrame:
    """Return each eligible offer's ``stratum`` and its creation, first view and first credit dates."""
    campaign = datasets.campaign
    offers = first_per_key(
        datasets.segmented_offers, OFFER_SLOT_KEYS, "segment NULLS LAST"
    )
    credit_days = summarize(
        datasets.sources["credits"].filter(in_scope("created_date", campaign)),
        OFFER_KEYS,
        days="collect_set(created_date)",
    )
    first_view = earliest_day(
        days_on_or_after("m.views", "m.month", "created_date"), "m.month"
    )
    return (
        add_history_features(offers, build_activity_history(datasets), campaign)
        .join(datasets.sources["entities"], "cust_id", "left")
        .join(credit_days, OFFER_KEYS, "left")
        .selectExpr(
            _stratum_sql("past_views", "past_credits > 0"),
            "created_date",
            f"array_min(transform(months, m -> {first_view})) AS view_date",
            "array_min(filter(days, day -> day >= created_date)) AS credit_date",
        )
    )


def build_trial_event_dates(holdout: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the ``stratum`` and event dates for the randomised trial's treatment arm."""
    return holdout.filter(
        f"NOT withheld AND {in_scope('created_date', campaign)}"
    ).selectExpr(
        _stratum_sql("prior_view_days", "false"),
        "created_date",
        "IF(view_date >= created_date, view_date, NULL) AS view_date",
        "IF(credit_date >= created_date, credit_date, NULL) AS credit_date",
    )


def estimate_uplift(offers: DataFrame, campaign: Campaign) -> DataFrame:
    """Estimate the effect on exposed offers per site and product, with ALL rollups for each.

    ``originations`` counts conversions on or after a first view, ``baseline`` is the expected count
    had those offers not been exposed, and ``incremental`` is the difference. Its ``standard_error``
    is approximate. ``control_offers`` counts offers never exposed while under observation.
    """
    trajectories = checkpointed(_count_offer_trajectories(offers, campaign))
    exposure_hazards = "filter(rates, r -> r.age BETWEEN exposed_at AND seen_until)"
    survival_prob = (
        f"aggregate({exposure_hazards}, 1D, (still, r) -> still * (1 - r.rate))"
    )
    strata = summarize(
        trajectories.join(_compute_baseline_hazards(trajectories), "stratum", "left"),
        ["stratum"],
        exposed_offers="sum(IF(exposed_at IS NULL, 0, offers))",
        control_offers="sum(IF(exposed_at IS NULL, offers, 0))",
        originations="sum(IF(exposed_at IS NULL OR converted_at IS NULL, 0, offers))",
        control_wins="sum(IF(exposed_at IS NULL AND converted_at IS NOT NULL, offers, 0))",
        baseline=f"sum(offers * coalesce(1 - {survival_prob}, 0))",
    )
    measures = ["exposed_offers", "control_offers", "originations", "baseline"]
    # Originations are binomial; baseline variance depends on the number of unexposed conversions.
    variance = (
        "originations * (1 - originations / greatest(exposed_offers, 1))"
        " + baseline * baseline / greatest(control_wins, 1)"
    )
    totals = summarize(
        explode_slices(
            strata.selectExpr("*", "stratum.site", "stratum.product"),
            filters(campaign, "site", "product"),
            *measures,
            f"{variance} AS variance",
        ),
        ["site", "product"],
        **{name: f"sum({name})" for name in (*measures, "variance")},
    )
    return totals.selectExpr(
        "* EXCEPT (variance)",
        "originations - baseline AS incremental",
        "sqrt(variance) AS standard_error",
        "try_divide(100 * (originations - baseline), originations) AS incremental_pct",
    )


def _stratum_sql(past_views: str, has_borrowed: str) -> str:
    view_bucket = f"least(floor(log2({past_views} + 1)), 3) AS keenness"
    seller_covariates = f"segment, entity_type, {user_class('user_status')}, {view_bucket}, {has_borrowed}"
    return f"struct(site, product, {seller_covariates}) AS stratum"


def _count_offer_trajectories(offers: DataFrame, campaign: Campaign) -> DataFrame:
    """Count ``offers`` by stratum and by offer age at exposure, conversion and the run date."""
    run_date = literal(campaign.run_date)

    def age_sql(event_date: str, censor_date: str) -> str:
        return f"IF({event_date} <= {censor_date}, datediff({event_date}, created_date), NULL)"

    age_exprs = [
        f"{age_sql('view_date', f'least(credit_date, {run_date})')} AS exposed_at",
        f"{age_sql('credit_date', run_date)} AS converted_at",
        f"datediff({run_date}, created_date) AS seen_until",
    ]
    return summarize(offers, ["stratum", *age_exprs], offers="count(*)")


def _compute_baseline_hazards(trajectories: DataFrame) -> DataFrame:
    """Return each stratum's hazard ``rates``: the share of unexposed offers converting at each age.

    If a stratum has no unexposed offers at risk at some age, fall back to the rate pooled over the
    same site and prior-view bucket, since prior views are the strongest predictor of borrowing.
    """
    exit_counts = summarize(
        trajectories,
        [
            "stratum",
            "coalesce(exposed_at - 1, converted_at, seen_until) AS last_age",
            "exposed_at IS NULL AND converted_at IS NOT NULL AS converted",
        ],
        offers="sum(offers)",
        oldest="max(seen_until)",
    )
    life_table = summarize(
        exit_counts.selectExpr("*", "explode(sequence(0, oldest)) AS age"),
        ["stratum", "age"],
        waiting="sum(IF(age <= last_age, offers, 0))",
        wins="sum(IF(age = last_age AND converted, offers, 0))",
    )
    pooling_window = "OVER (PARTITION BY stratum.site, stratum.keenness, age)"
    pooled_rate = (
        f"try_divide(sum(wins) {pooling_window}, sum(waiting) {pooling_window})"
    )
    hazard_rate = f"coalesce(try_divide(wins, waiting), {pooled_rate})"
    hazards = life_table.selectExpr("stratum", "age", f"{hazard_rate} AS rate").filter(
        "rate > 0"
    )
    return summarize(
        hazards, ["stratum"], rates="sort_array(collect_list(struct(age, rate)))"
    )
