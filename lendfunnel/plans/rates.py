"""Exchange rates, in local currency per USD.

Missing, null or zero rates are never forward- or back-filled: the USD amount is null, but the
customer is still counted. Rate joins have no broadcast hint. Spark broadcasts the table while it is
below the session's broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lendfunnel.config import Campaign
from lendfunnel.functions.dates import month_start
from lendfunnel.functions.expressions import all_of, literal, is_in
from lendfunnel.functions.scope import in_period
from lendfunnel.operators.grouping import summarize


def month_end_rates(fx_rates: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the latest rate per site and month, even if it is null or zero."""
    campaign_rates = fx_rates.filter(
        all_of(
            is_in("site", campaign.sites), f"rate_date >= {literal(campaign.fx_start)}"
        )
    )
    return summarize(
        campaign_rates,
        ["site", f"{month_start('rate_date')} AS month"],
        rate_date="max(rate_date)",
        rate="max_by(rate, rate_date)",
    )


def select_daily_rates(
    fx_rates: DataFrame, campaign: Campaign, *, trimmed: bool
) -> DataFrame:
    """Select the period's daily rates, with the site upper-cased as ``rate_site``.

    Different spellings of a site can produce multiple rows for the same ``rate_site`` and date.
    """
    site_expr = "upper(trim(site))" if trimmed else "upper(site)"
    return fx_rates.filter(in_period("rate_date", campaign)).selectExpr(
        f"{site_expr} AS rate_site", "rate_date", "rate"
    )


def get_max_daily_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate rates by site and date, keeping the highest."""
    return summarize(rates, ["rate_site", "rate_date"], rate="max(rate)")


def join_fx_rates(
    df: DataFrame, rates: DataFrame, site_expr: str, date_expr: str
) -> DataFrame:
    """Left join rates on site and date, giving one row per match or a null ``rate`` if none."""
    return df.join(
        rates, expr(f"{site_expr} = rate_site AND {date_expr} = rate_date"), "left"
    )
