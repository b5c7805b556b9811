"""Borrower retention and validation of new-borrower flags."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import month_start
from lendfunnel.functions.expressions import all_of, literal, is_in
from lendfunnel.functions.labels import NEW, OLD, user_class
from lendfunnel.functions.money import MONEY_TOTAL_TYPE, exact_sum
from lendfunnel.functions.scope import in_scope
from lendfunnel.operators.grouping import summarize
from lendfunnel.plans.activity import SELLER, SELLER_PRODUCT_KEYS
from lendfunnel.plans.attribution import OFFER_KEYS, promoted_credits


def compute_retention(
    credits: DataFrame, audience: DataFrame, campaign: Campaign
) -> DataFrame:
    """Compute repeat lending per ``month``, by cohort month and acquisition ``channel``.

    A borrower's cohort is set by their first credit of a promoted product in a site. The channel
    is 'card' if that credit is attributed, and any credit on a later day is a repeat. Credits are
    pre-aggregated by day, which bounds each borrower's array to the number of days in the period.
    """
    is_valid_credit = all_of(
        "cust_id IS NOT NULL AND status IS NOT NULL",
        in_scope("created_date", campaign),
        f"NOT {is_in('status', campaign.void_credit_statuses)}",
    )
    daily_credits = summarize(
        credits.filter(is_valid_credit),
        [*SELLER, "created_date"],
        usd="coalesce(sum(amount_usd), 0)",
        entry="min(struct(created_date, credit_id, product))"
        f" FILTER (WHERE {is_in('product', campaign.products)})",
    )
    borrowers = (
        summarize(
            daily_credits,
            SELLER,
            entry="min(entry)",
            days="collect_list(struct(created_date, usd))",
        )
        .filter("entry IS NOT NULL")
        .selectExpr(*SELLER, "entry.product", "entry.created_date AS entered", "days")
    )
    touches = summarize(
        audience, SELLER_PRODUCT_KEYS, touches="collect_list(touch_date)"
    )
    in_window = f"datediff(entered, touch) BETWEEN 0 AND {campaign.attribution_days}"
    is_attributed = f"exists(touches, touch -> {in_window})"
    months = f"sequence({month_start('entered')}, {literal(campaign.run_date)}, INTERVAL 1 MONTH)"
    repeats_in_month = f"filter(repeats, r -> {month_start('r.created_date')} = month)"
    borrower_months = (
        borrowers.join(touches, SELLER_PRODUCT_KEYS, "left")
        .selectExpr("*", "filter(days, d -> d.created_date > entered) AS repeats")
        .selectExpr("*", f"explode({months}) AS month")
    )
    return summarize(
        borrower_months,
        [
            "site",
            f"{month_start('entered')} AS cohort_month",
            f"IF({is_attributed}, 'card', 'other') AS channel",
            "month",
        ],
        borrowers="count(*)",
        repeaters=f"count_if(size({repeats_in_month}) > 0)",
        ever_repeated="count_if(exists(repeats, r -> r.created_date <= last_day(month)))",
        repeat_usd=exact_sum(
            f"aggregate({repeats_in_month}, CAST(0 AS {MONEY_TOTAL_TYPE}),"
            f" (total, r) -> CAST(total + r.usd AS {MONEY_TOTAL_TYPE}))"
        ),
    )


def audit_new_borrower_flags(
    credits: DataFrame, offers: DataFrame, campaign: Campaign
) -> DataFrame:
    """Aggregate campaign credits by new/old class according to credit flag, offer and history.

    An offer with a null user status counts as old, matching the dashboards. Each customer's
    first-ever credit is joined on ``credit_id`` to avoid skew from customers with many credits.
    """
    first_credits = summarize(
        credits.filter("cust_id IS NOT NULL AND created_date IS NOT NULL"),
        ["cust_id"],
        credit_id="min(struct(created_date, credit_id)).credit_id",
    ).selectExpr("credit_id", "true AS is_first")
    offer_status = user_class(f"coalesce(user_status, {literal(OLD)})")
    class_exprs = {
        "credit_class": user_class("first_credit"),
        "offer_class": "offer_status",
        "history_class": f"IF(cust_id IS NULL, NULL, IF(is_first, {literal(NEW)}, {literal(OLD)}))",
    }
    return summarize(
        promoted_credits(credits, campaign)
        .join(
            offers.selectExpr(*OFFER_KEYS, f"{offer_status} AS offer_status"),
            OFFER_KEYS,
            "left",
        )
        .join(first_credits, "credit_id", "left"),
        [
            "site",
            f"{month_start('created_date')} AS month",
            *(
                f"coalesce({expr}, 'UNKNOWN') AS {name}"
                for name, expr in class_exprs.items()
            ),
        ],
        credit_count="count(*)",
        credit_usd=exact_sum("amount_usd"),
    )
