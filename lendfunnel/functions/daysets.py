"""Sets of days within a month, encoded as integer bitmasks.

Bit ``n`` represents day ``n + 1``. Union is ``bit_or``, intersection is ``&`` and cardinality is
``bit_count``. A bitmask has a fixed width regardless of the event count, so Spark can partially
aggregate it in a hash aggregate before the shuffle. Duplicate events do not affect the result.
"""

from __future__ import annotations

from lendfunnel.functions.expressions import array_literal

MAX_DAYS_IN_MONTH = 31


def day_bitmask_agg(condition: str, day: str) -> str:
    """Aggregate the days of matching rows into a bitmask. The caller must group by month."""
    return f"bit_or(IF({condition}, shiftleft(1L, dayofmonth({day}) - 1), 0L))"


def explode_day_offsets() -> str:
    """Generate one row per bit position, i.e. per day offset from the first of the month."""
    return f"explode({array_literal(range(MAX_DAYS_IN_MONTH))})"


def has_offset(bitmask: str, offset: str) -> str:
    """Check whether a bitmask contains the day ``offset`` days after the first of its month."""
    return f"bit_get({bitmask}, {offset}) = 1"


def days_on_or_after(bitmask: str, month: str, start_date: str) -> str:
    """Keep only the days on or after ``start_date``, which may be in any month."""
    return f"({bitmask} & ~{_mask_before_day(month, start_date)})"


def days_before(bitmask: str, month: str, end_date: str) -> str:
    """Keep only the days before ``end_date``, which may be in any month."""
    return f"({bitmask} & {_mask_before_day(month, end_date)})"


def earliest_day(bitmask: str, month: str) -> str:
    """Return the earliest day in a bitmask as a date, or null if the bitmask is empty."""
    return f"IF({bitmask} != 0, date_add({month}, bit_count(({bitmask} & -{bitmask}) - 1)), NULL)"


def _mask_before_day(month: str, day: str) -> str:
    return f"(shiftleft(1L, least(greatest(datediff({day}, {month}), 0), {MAX_DAYS_IN_MONTH})) - 1)"
