"""Total loan and payment-card lending to eligible sellers, the baseline for the card funnel.

Credits and purchases are pre-aggregated per seller and month before joining to the seller
snapshots, so high-volume sellers do not skew those joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import month_start
from lendfunnel.functions.expressions import all_of, literal, is_in
from lendfunnel.functions.money import multiply_usd, to_usd, rounded_sum
from lendfunnel.functions.scope import in_scope, timestamp_in_period
from lendfunnel.operators.grouping import union_by_name, summarize
from lendfunnel.plans.activity import SELLER, SELLER_MONTH_KEYS
from lendfunnel.plans.rates import select_daily_rates, join_fx_rates

SITE_MONTH_KEYS = ["site", "month"]


def loan_originations(
    credits: DataFrame,
    fx_rates: DataFrame,
    eligible_sellers: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Count eligible borrowers and sum the USD lent per site and month.

    Renewals contribute only the additional amount lent.
    """
    loans = credits.filter(
        all_of(
            in_scope("created_date", campaign),
            f"NOT {is_in('status', campaign.void_credit_statuses)}",
            f"NOT {is_in('product', campaign.not_loan_products)}",
            f"NOT contains(product_code, {literal(campaign.refinancing_marker)})",
        )
    )
    rates = select_daily_rates(fx_rates, campaign, trimmed=True)
    borrowers = summarize(
        join_fx_rates(loans, rates, "upper(trim(renewal_site))", "created_date"),
        [*SELLER, f"{month_start('created_date')} AS month"],
        usd=f"sum(IF(old_credit_id IS NULL, amount_usd, {to_usd('additional_lc', 'rate')}))",
    )
    return summarize(
        borrowers.join(eligible_sellers, SELLER_MONTH_KEYS),
        SITE_MONTH_KEYS,
        borrowers="count(*)",
        loan_usd=rounded_sum(multiply_usd("usd", "pairs")),
    )


def filter_settled_purchases(
    card_purchases: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return the period's settled payment-card purchases across all sites."""
    return card_purchases.filter(
        all_of(
            timestamp_in_period("purchase_ts", campaign),
            is_in("upper(status)", campaign.purchase_statuses),
        )
    ).selectExpr(*SELLER, "CAST(purchase_ts AS DATE) AS purchase_date", "amount_lc")


def card_spending(
    card_purchases: DataFrame, fx_rates: DataFrame, campaign: Campaign
) -> DataFrame:
    """Sum the ``usd`` spent per customer, site and month, converted at the purchase date's rate.

    ``card_purchases`` may be a streaming DataFrame.
    """
    rates = select_daily_rates(fx_rates, campaign, trimmed=False)
    purchases = filter_settled_purchases(card_purchases, campaign)
    return summarize(
        join_fx_rates(purchases, rates, "upper(site)", "purchase_date"),
        [*SELLER, f"{month_start('purchase_date')} AS month"],
        usd=f"sum({to_usd('amount_lc', 'rate')})",
    )


def cardholders(entities: DataFrame, eligible_sellers: DataFrame) -> DataFrame:
    """Return sellers who were eligible in the month they opened a card account.

    ``pairs`` is summed over all of the seller's qualifying accounts.
    """
    accounts = entities.selectExpr("cust_id", "inline(card_accounts)").selectExpr(
        *SELLER, f"{month_start('created_date')} AS month"
    )
    return summarize(
        accounts.join(eligible_sellers, SELLER_MONTH_KEYS), SELLER, pairs="sum(pairs)"
    )


def card_originations(
    spending: DataFrame, eligible_cardholders: DataFrame
) -> DataFrame:
    """Count purchasers and sum the USD spent per site and month.

    Spending counts once per card account and eligible pair.
    """
    return summarize(
        spending.join(eligible_cardholders, SELLER),
        SITE_MONTH_KEYS,
        purchasers="count(*)",
        purchase_usd=rounded_sum(multiply_usd("usd", "pairs")),
    )


def origination_totals(loans: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sum loans and card purchases per site and month. A seller with both is counted twice."""
    return _sum_by_site_month(
        loans.selectExpr(
            *SITE_MONTH_KEYS,
            "borrowers AS all_originated",
            "loan_usd AS all_credit_usd",
        ),
        purchases.selectExpr(
            *SITE_MONTH_KEYS,
            "purchasers AS all_originated",
            "purchase_usd AS all_credit_usd",
        ),
    )


def universe_cube(offers: DataFrame, originations: DataFrame) -> DataFrame:
    """Combine offer and origination totals for every site and month present in either input."""
    return _sum_by_site_month(offers, originations)


def _sum_by_site_month(*dfs: DataFrame) -> DataFrame:
    combined = union_by_name(*dfs)
    measures = [column for column in combined.columns if column not in SITE_MONTH_KEYS]
    return summarize(
        combined,
        SITE_MONTH_KEYS,
        **{name: f"coalesce(sum({name}), 0L)" for name in measures},
    )
