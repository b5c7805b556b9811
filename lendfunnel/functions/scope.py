"""Predicates that filter a source to the campaign. They compare plain columns with constants."""

from __future__ import annotations

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import all_of, literal, is_in


def in_period(day: str, campaign: Campaign) -> str:
    """Check whether a date is within the reporting period."""
    return f"{day} >= {literal(campaign.start_date)} AND {day} <= {literal(campaign.run_date)}"


def timestamp_in_period(timestamp: str, campaign: Campaign) -> str:
    """Check whether a TIMESTAMP_NTZ value is within the reporting period."""
    start_date = literal(campaign.start_date)
    end_date = literal(campaign.run_date)
    return all_of(
        f"{timestamp} >= CAST({start_date} AS TIMESTAMP_NTZ)",
        f"{timestamp} < CAST(date_add({end_date}, 1) AS TIMESTAMP_NTZ)",
    )


def month_id_in_period(month_id: str, campaign: Campaign) -> str:
    """Check whether a ``yyyymm`` month overlaps the reporting period."""
    return f"{month_id} >= {campaign.start_date:%Y%m} AND {month_id} <= {campaign.run_date:%Y%m}"


def in_scope(day: str, campaign: Campaign) -> str:
    """Check whether a row's ``site`` and date are within the campaign's scope."""
    return all_of(in_period(day, campaign), is_in("site", campaign.sites))


def is_promoted(day: str, campaign: Campaign) -> str:
    """Check whether a row is in scope and its ``product`` is promoted by the card."""
    return all_of(in_scope(day, campaign), is_in("product", campaign.products))
