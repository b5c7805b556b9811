"""Currency conversion and totals, using decimals so that results do not depend on row order."""

from __future__ import annotations

USD_TYPE = "DECIMAL(38, 15)"
MONEY_TOTAL_TYPE = "DECIMAL(28, 2)"

# Quotients have a scale of 15. Rounding to 10 places first removes the division error, so that
# repeating fractions that sum to exactly 0.5 (such as 1/3 + 1/6) are rounded as 0.5.
_RELIABLE_SCALE = 10


def to_usd(amount: str, rate: str) -> str:
    """Convert a local currency amount to USD, or null if the rate is null or zero."""
    return f"CAST(try_divide({amount}, {rate}) AS {USD_TYPE})"


def multiply_usd(usd: str, count: str) -> str:
    """Multiply a USD amount by ``count`` without losing precision.

    The integer and fractional parts are multiplied separately, because Spark reduces the scale to
    six when a product could exceed 38 digits.
    """
    integer_part = f"CAST(floor({usd}) * {count} AS DECIMAL(22, 0))"
    fractional_part = f"CAST({usd} - CAST(floor({usd}) AS DECIMAL(22, 0)) AS DECIMAL(16, 15)) * {count}"
    return f"IF({count} = 1, {usd}, CAST({integer_part} + {fractional_part} AS {USD_TYPE}))"


def whole(amount: str) -> str:
    """Round an amount to an integer, half away from zero."""
    return f"CAST(round(round({amount}, {_RELIABLE_SCALE})) AS BIGINT)"


def rounded_sum(amount: str) -> str:
    """Sum amounts and round to an integer, half away from zero; null if all amounts are null."""
    return whole(f"sum({amount})")


def exact_sum(amount: str) -> str:
    """Sum amounts to two decimal places; zero if all amounts are null."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL_TYPE})"
