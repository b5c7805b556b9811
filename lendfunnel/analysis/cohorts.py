"""Stricter funnel definitions and data quality checks on the cubes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.daysets import earliest_day, days_on_or_after
from lendfunnel.functions.depth import depth_rank, decode_depth_rank
from lendfunnel.functions.expressions import all_of, literal, record, explode_records
from lendfunnel.functions.money import exact_sum
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.operators.slices import explode_slices
from lendfunnel.plans.activity import (
    EVENT_MONTH,
    SELLER,
    SELLER_PRODUCT_KEYS,
    product_value_sql,
    product_columns,
    build_seller_activity,
    build_timelines,
)
from lendfunnel.plans.attribution import OFFER_KEYS, OFFER_SLOT_KEYS
from lendfunnel.plans.datasets import Datasets
from lendfunnel.plans.events import CLICK, VISIT, is_event_sql
from lendfunnel.reports.slices import REVIEW_STEP, SIMULATOR_STEP, filters
from lendfunnel.runtime import checkpointed, run_concurrently, persisted

COHORT_KEYS = ["site", "month", "product"]
OPEN_OFFER_STATUS = "APPROVED"


def reconcile_cubes(monthly_cube: DataFrame, cohort_cube: DataFrame) -> DataFrame:
    """Compare the monthly and cohort funnel cubes. Differences are reported, not corrected."""
    measures = {
        "offered": "offered",
        "simulator": f"IF(step >= {SIMULATOR_STEP}, offered, 0)",
        "originated": "originated",
        "credit_usd": "credit_usd",
    }
    counts_match = (
        "monthly_offered = cohort_offered AND monthly_originated = cohort_originated"
    )
    aligned = _align_cube_measures(
        {"monthly": monthly_cube, "cohort": cohort_cube}, measures
    )
    return aligned.selectExpr("*", f"{counts_match} AS counts_agree")


def compute_restatement(data: Datasets, earlier: date) -> DataFrame:
    """Compute the change in each cohort's measures from ``earlier`` to the campaign's run date.

    The logs are scanned once, with activity split at the earlier date.
    """
    cutoff_flag = f"event_date <= {literal(earlier)} AS known_earlier"
    activity = build_seller_activity(
        data.all_events, data.campaign, per=[EVENT_MONTH, cutoff_flag]
    )
    runs = [
        Datasets(
            data.sources, data.campaign.as_of(earlier), activity.filter("known_earlier")
        ),
        Datasets(data.sources, data.campaign, activity),
    ]
    with persisted(activity):
        before, after = run_concurrently(
            data.spark, lambda run: checkpointed(run.cohort_cube), runs
        )
    measure_names = ["offered", "views", "clicks", "originated", "credit_usd"]
    changes = explode_records(
        record(
            measure=literal(name),
            value_before=f"before_{name}",
            value_after=f"after_{name}",
            delta=f"after_{name} - before_{name}",
        )
        for name in measure_names
    )
    aligned = _align_cube_measures(
        {"before": before, "after": after}, dict(zip(measure_names, measure_names))
    )
    return aligned.selectExpr(*COHORT_KEYS, changes)


def compute_amount_inflation(
    offers: DataFrame, attributed_credits: DataFrame
) -> DataFrame:
    """Compute offered USD and the cohort cube's overcount from fan-out on ``pairs`` and credits."""
    credit_counts = summarize(attributed_credits, OFFER_KEYS, credits="count(*)")
    return summarize(
        offers.join(credit_counts, OFFER_KEYS, "left"),
        COHORT_KEYS,
        offer_usd=exact_sum("amount_usd"),
        added_by_snapshots=exact_sum("amount_usd * (pairs - 1)"),
        added_by_credits=exact_sum("amount_usd * pairs * (credits - 1)"),
        reported_usd=exact_sum("amount_usd * pairs * coalesce(credits, 1)"),
    )


def find_stalled_applications(
    offers: DataFrame, events: DataFrame, credits: DataFrame, campaign: Campaign
) -> DataFrame:
    """Find open offers with no credit whose seller has since clicked and reached the simulator.

    An offer is open if it is approved and has neither expired nor finished by the run date.
    ``step`` and ``path`` describe the deepest visit since the offer was created, across all months.
    """
    run_date = literal(campaign.run_date)
    is_open = all_of(
        f"status = {literal(OPEN_OFFER_STATUS)} AND expiry_date >= {run_date}",
        f"finished_date IS NULL OR finished_date > {run_date}",
    )
    reached_simulator = f"{is_event_sql(VISIT)} AND step >= {SIMULATOR_STEP}"
    daily_activity = summarize(
        events,
        [*SELLER_PRODUCT_KEYS, "event_date"],
        clicked=f"bool_or({is_event_sql(CLICK)})",
        depth=f"max(IF({reached_simulator}, {depth_rank('step', 'path', campaign)}, NULL))",
    )
    applicants = summarize(
        daily_activity,
        SELLER_PRODUCT_KEYS,
        last_click="max(IF(clicked, event_date, NULL))",
        visits="collect_list(struct(event_date, depth)) FILTER (WHERE depth IS NOT NULL)",
    )
    visits_since_offer = "filter(visits, v -> v.event_date >= created_date)"
    converted_offers = (
        credits.filter(f"created_date <= {run_date}").select(*OFFER_KEYS).distinct()
    )
    return (
        offers.filter(is_open)
        .join(applicants, SELLER_PRODUCT_KEYS)
        .selectExpr("*", f"array_max({visits_since_offer}.depth) AS depth")
        .filter("last_click >= created_date AND depth IS NOT NULL")
        .join(converted_offers, OFFER_KEYS, "left_anti")
        .selectExpr(
            "offer_id",
            *OFFER_SLOT_KEYS,
            *decode_depth_rank("depth", campaign),
            "expiry_date",
            "amount_usd",
        )
    )


def ordered_funnel(
    offers: DataFrame, events: DataFrame, credits: DataFrame, campaign: Campaign
) -> DataFrame:
    """Count the offers that reach each stage on or after the date they reached the previous one.

    Each offer is joined to its seller's timeline once, and all stages are evaluated within that row.
    """
    visit_conditions = {
        f"{stage}_{product}": f"{is_event_sql(VISIT, product)} AND step >= {step}"
        for stage, step in (("simulations", SIMULATOR_STEP), ("reviews", REVIEW_STEP))
        for product in campaign.products
    }
    click_columns = product_columns("clicks", campaign)
    activity = build_seller_activity(events, campaign, more_days=visit_conditions)
    last_credits = summarize(
        credits.filter(f"created_date <= {literal(campaign.run_date)}"),
        OFFER_KEYS,
        last_credit="max(created_date)",
    )
    journeys = offers.join(
        build_timelines(activity, ["views", *click_columns, *visit_conditions]),
        SELLER,
        "left",
    )
    stages = {
        "viewed": "m.views",
        "clicked": product_value_sql("m.clicks", campaign),
        "simulator": product_value_sql("m.simulations", campaign),
        "review": product_value_sql("m.reviews", campaign),
    }
    prev_stage = "created_date"
    for stage, days in stages.items():
        first_date = earliest_day(
            days_on_or_after(days, "m.month", prev_stage), "m.month"
        )
        reached_date = f"IF({prev_stage} IS NULL, NULL, array_min(transform(months, m -> {first_date})))"
        journeys = journeys.selectExpr("*", f"{reached_date} AS {stage}")
        prev_stage = stage
    return summarize(
        journeys.join(last_credits, OFFER_KEYS, "left"),
        COHORT_KEYS,
        offered="count(*)",
        **{stage: f"count({stage})" for stage in stages},
        originated="count_if(last_credit >= review)",
    )


def count_unique_sellers(
    journeys: DataFrame, touched_credits: DataFrame, campaign: Campaign
) -> DataFrame:
    """Count distinct sellers per cohort funnel stage, for every subtotal of site, month and product.

    Each seller has only a few journeys. They are repartitioned by seller before being exploded
    into the eight subtotals, so the exploded rows are never shuffled.
    """
    credit_counts = summarize(touched_credits, OFFER_KEYS, credits="count(*)")
    stages = {
        "views": "viewed",
        "clicks": "clicked",
        "simulator": f"step >= {SIMULATOR_STEP}",
        "review": f"step >= {REVIEW_STEP}",
        "originated": "credits > 0",
    }
    subtotals = explode_slices(
        journeys.join(credit_counts, OFFER_KEYS, "left").repartition("cust_id"),
        filters(campaign, *COHORT_KEYS),
        "cust_id",
        *(f"{condition} AS {stage}" for stage, condition in stages.items()),
    )
    sellers = summarize(
        subtotals,
        [*COHORT_KEYS, "cust_id"],
        **{stage: f"max({stage})" for stage in stages},
    )
    return summarize(
        sellers,
        COHORT_KEYS,
        offered="count(*)",
        **{stage: f"count_if({stage})" for stage in stages},
    )


def compute_maturity_curve(
    offers: DataFrame,
    touched_credits: DataFrame,
    campaign: Campaign,
    max_age_days: int = 30,
) -> DataFrame:
    """Compute cumulative conversion by ``age_days``, among offers that have reached that age."""
    credit_dates = summarize(
        touched_credits, OFFER_KEYS, days="collect_set(created_date)"
    )
    conversion_date = "array_min(filter(days, day -> day >= created_date))"
    offer_ages = offers.join(credit_dates, OFFER_KEYS, "left").selectExpr(
        *COHORT_KEYS,
        f"least(datediff({literal(campaign.run_date)}, created_date), {max_age_days}) AS seen_for",
        f"datediff({conversion_date}, created_date) AS converted_at",
    )
    offer_counts = summarize(offer_ages, offer_ages.columns, offers="count(*)")
    return summarize(
        offer_counts.selectExpr("*", "explode(sequence(0, seen_for)) AS age_days"),
        [*COHORT_KEYS, "age_days"],
        observed="sum(offers)",
        converted="sum(IF(converted_at <= age_days, offers, 0))",
    ).selectExpr("*", "100D * converted / observed AS cvr")


def _align_cube_measures(
    cubes: Mapping[str, DataFrame], measures: Mapping[str, str]
) -> DataFrame:
    """Return one row per cohort in any cube, with a ``<cube>_<measure>`` column per combination."""
    prefixed_cubes = (
        cube.selectExpr(
            *COHORT_KEYS,
            *(f"{expr} AS {prefix}_{name}" for name, expr in measures.items()),
        )
        for prefix, cube in cubes.items()
    )
    columns = [f"{prefix}_{name}" for name in measures for prefix in cubes]
    return summarize(
        union_by_name(*prefixed_cubes),
        COHORT_KEYS,
        **{name: f"coalesce(sum({name}), 0)" for name in columns},
    )
