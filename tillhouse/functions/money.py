"""Exact decimal arithmetic for monetary amounts. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.schema import MONEY, MONEY_TOTAL


def to_cents(amount: str) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero (HALF_UP)."""
    return expr(f"CAST({amount} AS {MONEY})")


def money_sum(amount: str, condition: str = "true") -> Column:
    """Return the exact sum over the rows in a group that match ``condition``, or 0 if none match."""
    return expr(
        f"CAST(coalesce(sum(CASE WHEN {condition} THEN {amount} END), 0) AS {MONEY_TOTAL})"
    )


def rounded_money_mean(total: str, count: str) -> Column:
    """Return ``total / count`` rounded to the nearest cent, avoiding double rounding.

    Decimal division rounds implicitly, which could turn 0.0049999996 into 0.005 and then into 0.01.
    Truncating the quotient to three decimal places first makes the division exact.
    """
    return to_cents(f"({total} - {total} % ({count} * 0.001)) / {count}")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")
