"""Rounded ratios of integer measures.

Ratios use decimal arithmetic and round half away from zero: 23 of 80 is 28.8 percent, whereas
binary floating point would give 28.7. ``otherwise`` is returned when the denominator is not
positive.
"""

from __future__ import annotations

from lendfunnel.functions.expressions import literal


def ratio(
    numerator: str, denominator: str, scale: int, otherwise: int | None = 0
) -> str:
    """Return ``numerator / denominator`` as a double."""
    return _safe_divide(_to_decimal(numerator), denominator, scale, otherwise, "DOUBLE")


def percent(
    numerator: str, denominator: str, scale: int, otherwise: int | None = 0
) -> str:
    """Return ``100 * numerator / denominator`` as a double."""
    return _safe_divide(
        f"100 * {_to_decimal(numerator)}", denominator, scale, otherwise, "DOUBLE"
    )


def average_ticket(amount: str, origination_count: str) -> str:
    """Return the average amount per origination as an integer, or zero if there are none."""
    return _safe_divide(_to_decimal(amount), origination_count, 0, 0, "BIGINT")


def _to_decimal(number: str) -> str:
    return f"CAST({number} AS DECIMAL(19, 0))"


def _safe_divide(
    numerator: str,
    denominator: str,
    scale: int,
    otherwise: int | None,
    result_type: str,
) -> str:
    rounded = f"round(try_divide({numerator}, {denominator}), {scale})"
    return (
        f"CAST(IF({denominator} > 0, {rounded}, {literal(otherwise)}) AS {result_type})"
    )
