"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    expr,
    month,
    quarter,
    year,
)


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return expr(
        f"bigint(year({date_col}) * 10000 + month({date_col}) * 100 + dayofmonth({date_col}))"
    )


def calendar_columns(date_col: str) -> list[Column]:
    """Derive the date dimension columns from a date."""
    return [
        date_key(date_col).alias("date_key"),
        col(date_col).alias("full_date"),
        dayofmonth(date_col).alias("day"),
        month(date_col).alias("month"),
        date_format(date_col, "MMMM").alias("month_name"),
        quarter(date_col).alias("quarter"),
        year(date_col).alias("year"),
        date_format(date_col, "EEEE").alias("day_of_week"),
    ]


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )
