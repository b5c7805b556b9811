"""SQL expressions for date arithmetic."""

from __future__ import annotations

from datetime import date

from lendfunnel.functions.expressions import literal


def month_start(day: str) -> str:
    """Truncate a date to the first of its month, which is how every dataset identifies a month."""
    return f"trunc({day}, 'MM')"


def month_key(day: str) -> str:
    """Format a date as ``yyyy-MM``, which sorts chronologically and is unique across years."""
    return f"date_format({day}, 'yyyy-MM')"


def is_month_id(month_id: str) -> str:
    """Check whether a number is a valid ``yyyymm`` month ID, as used in the seller snapshots."""
    return f"{month_id} BETWEEN 100001 AND 999912 AND {month_id} % 100 BETWEEN 1 AND 12"


def next_month_id(month_id: str) -> str:
    """Return the ``yyyymm`` ID of the following month."""
    return f"IF({month_id} % 100 = 12, {month_id} + 89, {month_id} + 1)"


def month_from_id(month_id: str) -> str:
    """Convert a ``yyyymm`` ID to the first day of that month, or null if the ID is invalid."""
    first_day = f"make_date(CAST({month_id} DIV 100 AS INT), {month_id} % 100, 1)"
    return f"IF({is_month_id(month_id)}, {first_day}, NULL)"


def lookback_start(day: str) -> str:
    """Return the start of the debt snapshot lookback window for an offer made on ``day``.

    This is one month before the end of the previous month: 15 March looks back to 28 January.
    """
    return f"add_months(date_sub({month_start(day)}, 1), -1)"


def explode_date_range(start_date: date, end_date: date) -> str:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return f"explode(sequence({literal(start_date)}, {literal(end_date)}))"
