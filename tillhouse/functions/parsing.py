"""Parse dates and numbers from source strings. Invalid input returns null and never raises.

Spark's casts are more permissive than the source format allows (``2024`` as a date, tabs around a number,
non-ASCII digits), so values are validated with a regex before casting.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    lower,
    octet_length,
    translate,
    trim,
    when,
)

from tillhouse.schema import AMOUNT

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
_MANTISSA_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_AMOUNT_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?0*[0-9]{1,3})? *+\z"
_SCIENTIFIC_NOTATION_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?[0-9]++ *+\z"


def is_missing(column: str) -> Column:
    """Check whether the value is null or empty. Whitespace-only strings are not missing."""
    return expr(f"{column} IS NULL OR {column} = ''")


def null_if_missing(column: str) -> Column:
    return expr(f"nullif({column}, '')")


def as_text(column: str) -> Column:
    """Return the string unchanged, replacing null with an empty string."""
    return expr(f"coalesce({column}, '')")


def normalize_text(column: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    text = trim(column)
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def as_date(column: str) -> Column:
    """Parse a valid year-month-day date. Zero-padding is optional for the month and day."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_DATE_PATTERN}' THEN try_cast({column} AS date) END"
    )


def as_integer(column: str) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return expr(
        f"CASE WHEN {column} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({column} AS int) END"
    )


def as_amount(column: str) -> Column:
    """Parse a decimal with at most twelve integer digits, rounded to six decimal places."""
    # An exponent such as e-999999999 makes even try_cast fail. Exponents that long mean either 0 or overflow.
    return expr(
        f"""coalesce(
            CASE WHEN {column} RLIKE r'{_AMOUNT_PATTERN}' THEN try_cast({column} AS {AMOUNT}) END,
            CASE WHEN {column} RLIKE r'{_SCIENTIFIC_NOTATION_PATTERN}' AND try_cast({column} AS double) = 0 THEN 0 END)"""
    )
