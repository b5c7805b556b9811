"""All long-term, express and consumer offers to eligible sellers, regardless of card exposure.

Long-term offers count in the month they are created. Express and consumer offers count in every
month in which they are active. Each offer type has its own month and site rules for eligibility.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import lookback_start, month_start
from lendfunnel.functions.expressions import all_of, literal, is_in
from lendfunnel.functions.money import USD_TYPE, to_usd, rounded_sum
from lendfunnel.functions.scope import in_scope
from lendfunnel.operators.grouping import first_per_key, union_by_name, summarize
from lendfunnel.operators.joins import asof_join
from lendfunnel.operators.spans import clip, explode_months
from lendfunnel.plans.attribution import NEWEST_FIRST
from lendfunnel.plans.rates import (
    select_daily_rates,
    get_max_daily_rates,
    join_fx_rates,
)

# Upper bound on the lookback window: the offer month, the previous month and up to three more days.
_MAX_LOOKBACK_DAYS = 31 + 31 + 3


def is_renewal_sql(campaign: Campaign) -> str:
    """Return a SQL predicate for offers whose free-text ``category`` indicates a loan renewal."""
    return f"coalesce(contains(upper(category), {literal(campaign.renewal_marker)}), false)"


def select_long_term_offers(offers: DataFrame, campaign: Campaign) -> DataFrame:
    """Select the period's long-term offers, excluding rows flagged as duplicates."""
    return offers.filter(
        all_of(
            "is_duplicate = 0 AND product IS NOT NULL",
            in_scope("created_date", campaign),
            f"NOT {is_in('product', campaign.not_long_term_products)}",
        )
    )


def join_latest_debt(
    offers: DataFrame, debt_history: DataFrame, campaign: Campaign
) -> DataFrame:
    """As-of join each offer in the period to the seller's latest debt snapshot on the offer date.

    Offers with no snapshot in their lookback window are dropped. If snapshots share a timestamp,
    the highest balance is used.
    """
    min_date = lookback_start(literal(campaign.start_date))
    run_date = literal(campaign.run_date)
    snapshots = debt_history.filter(
        all_of(
            "cust_id IS NOT NULL",
            f"snapshot_ts >= CAST({min_date} AS TIMESTAMP_NTZ)",
            f"snapshot_ts < CAST(date_add({run_date}, 1) AS TIMESTAMP_NTZ)",
        )
    ).selectExpr("*", "CAST(snapshot_ts AS DATE) AS snapshot_date")
    closing_balances = first_per_key(
        snapshots, ["cust_id", "snapshot_date"], "snapshot_ts DESC, balance_lc DESC"
    )
    return asof_join(
        offers.selectExpr("*", f"{lookback_start('created_date')} AS lookback_start"),
        closing_balances,
        ["cust_id"],
        day="created_date",
        history_day="snapshot_date",
        expiry=f"least(date_add(snapshot_date, {_MAX_LOOKBACK_DAYS}), {run_date})",
        since=literal(campaign.start_date),
    ).filter("snapshot_date >= lookback_start")


def long_term_offers(
    offers: DataFrame,
    debt_history: DataFrame,
    fx_rates: DataFrame,
    eligible_across_sites: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Return each seller's latest long-term offer per product and month, across sites, in USD.

    Renewal amounts are net of outstanding debt and may be negative.

    Offers are deduplicated before any join. This is safe because a seller's offers in one month
    share the same eligibility and lookback start: if any has a debt snapshot, the latest does too.
    """
    candidates = select_long_term_offers(offers, campaign).selectExpr(
        "*", f"{is_renewal_sql(campaign)} AS renewal"
    )
    recoded_offers = candidates.selectExpr(
        "offer_id",
        "cust_id",
        "site",
        f"IF(renewal, {literal(campaign.renewal_product)}, product) AS product",
        f"{month_start('created_date')} AS month",
        "created_date",
        "renewal",
        "amount_lc",
        "amount_usd",
    )
    latest_offers = first_per_key(
        recoded_offers, ["cust_id", "product", "month"], NEWEST_FIRST
    ).join(eligible_across_sites, ["cust_id", "month"], "left_semi")
    rates = get_max_daily_rates(select_daily_rates(fx_rates, campaign, trimmed=True))
    net_usd_expr = to_usd("amount_lc - coalesce(balance_lc, 0)", "rate")
    return join_fx_rates(
        join_latest_debt(latest_offers, debt_history, campaign),
        rates,
        "site",
        "created_date",
    ).selectExpr(
        "cust_id",
        "product",
        "month",
        "site",
        "offer_id",
        f"IF(renewal, {net_usd_expr}, amount_usd) AS amount_usd",
    )


def express_intervals(
    offer_versions: DataFrame, offers: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return the validity interval of every express offer version.

    Versions with an ended status use the offer's expiry date as their end date.
    """
    versions = offer_versions.filter(
        f"product_type = {campaign.express_type} AND {is_in('site', campaign.sites)}"
    )
    is_ended = f"coalesce({is_in('status', campaign.ended_version_statuses)}, false)"
    expiry_dates = offers.selectExpr("offer_id", "expiry_date AS end_date")
    return union_by_name(
        versions.filter(is_ended).join(expiry_dates, "offer_id", "left"),
        versions.filter(f"NOT {is_ended}").withColumnRenamed("valid_to", "end_date"),
    ).selectExpr(
        "offer_id",
        "cust_id",
        "site",
        "valid_from AS start_date",
        "end_date",
        "amount_lc",
    )


def convert_to_usd_at_month_end(
    intervals: DataFrame, month_end_rates: DataFrame
) -> DataFrame:
    """Add ``amount_usd``, converted at the month-end rate of each interval's start month."""
    rates = month_end_rates.selectExpr(
        "site AS rate_site", "month AS rate_date", "rate"
    )
    return join_fx_rates(
        intervals, rates, "site", month_start("start_date")
    ).selectExpr(*intervals.columns, f"{to_usd('amount_lc', 'rate')} AS amount_usd")


def express_offers(
    intervals: DataFrame,
    month_end_rates: DataFrame,
    eligible_across_sites: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Return the latest active express version per seller and eligible month, across sites."""
    latest_versions = first_per_key(
        explode_months(clip(intervals, campaign.start_date, campaign.run_date)),
        ["cust_id", "month"],
        "start_date DESC, end_date DESC, offer_id DESC, amount_lc DESC, site",
    ).join(eligible_across_sites, ["cust_id", "month"], "left_semi")
    return convert_to_usd_at_month_end(latest_versions, month_end_rates).selectExpr(
        "cust_id", "month", "site", "offer_id", "start_date", "end_date", "amount_usd"
    )


def consumer_intervals(
    offers: DataFrame, eligible_sellers: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return validity intervals for consumer offers, including those created before the period.

    The customer must have been eligible in at least one site in the month the offer was created.
    """
    is_closed = f"status = {literal(campaign.closed_offer_status)}"
    return (
        offers.filter(
            all_of(
                f"product = {literal(campaign.consumer_product)}",
                is_in("site", campaign.consumer_sites),
            )
        )
        .selectExpr("*", f"{month_start('created_date')} AS month")
        .join(eligible_sellers, ["cust_id", "month"], "left_semi")
        .selectExpr(
            "offer_id",
            "cust_id",
            "site",
            "created_date AS start_date",
            f"IF({is_closed}, finished_date, expiry_date) AS end_date",
            "amount_usd",
        )
    )


def consumer_offers(intervals: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the latest active consumer offer per seller, site and month."""
    return first_per_key(
        explode_months(clip(intervals, campaign.start_date, campaign.run_date)),
        ["cust_id", "site", "month"],
        "start_date DESC, offer_id DESC",
    ).selectExpr("cust_id", "site", "month", "offer_id", "amount_usd")


def offer_totals(*offer_dfs: DataFrame) -> DataFrame:
    """Count distinct sellers with any offer and sum the USD offered, per site and month."""
    amount_expr = f"CAST(amount_usd AS {USD_TYPE}) AS amount_usd"
    return summarize(
        union_by_name(
            *(
                df.selectExpr("site", "month", "cust_id", amount_expr)
                for df in offer_dfs
            )
        ),
        ["site", "month"],
        all_offered="count(DISTINCT cust_id)",
        all_offer_usd=rounded_sum("amount_usd"),
    )
