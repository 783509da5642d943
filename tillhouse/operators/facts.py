"""Transform valid sales into fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import calendar_columns, date_key
from tillhouse.functions.money import to_cents
from tillhouse.operators.dedup import first_per, first_per_with_bloom_filter
from tillhouse.operators.lookup import fits_broadcast
from tillhouse.scratch import Scratch

GROSS_SALES = "quantity * unit_price"
NET_SALES = f"{GROSS_SALES} - discount_amount"
GROSS_MARGIN = f"{NET_SALES} - quantity * unit_cost"

MEASURES = (
    "quantity",
    "unit_price",
    "discount_amount",
    "gross_sales",
    "net_sales",
    "gross_margin",
)

# Fact columns with the source systems' natural keys instead of surrogate keys.
NATURAL_FACT_COLUMNS = (
    "transaction_id",
    "date_key",
    "store_id",
    "product_id",
    "customer_id",
    "customer_start",
    *MEASURES,
    "payment_method",
)


def deduplicate_new_sales(
    sales: DataFrame, existing_ids: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Return the first occurrence of each transaction that is not in ``existing_ids``.

    With ``scratch``, large inputs are scanned several times to reduce the shuffle, so ``sales`` should be materialized.
    """
    if scratch is None or fits_broadcast(sales):
        return first_per(sales, "transaction_id", unless_in=existing_ids)
    return first_per_with_bloom_filter(sales, "transaction_id", existing_ids, scratch)


def with_measures(sales: DataFrame) -> DataFrame:
    """Add the date key and the monetary measures, each computed at full precision before rounding to cents."""
    return sales.withColumns(
        {
            "date_key": date_key("sale_date"),
            "unit_price": to_cents("unit_price"),
            "discount_amount": to_cents("discount_amount"),
            "gross_sales": to_cents(GROSS_SALES),
            "net_sales": to_cents(NET_SALES),
            "gross_margin": to_cents(GROSS_MARGIN),
        }
    )


def find_missing_dates(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Return date dimension rows for sale dates not yet in ``dates``. Calendar gaps are not filled."""
    sale_dates = sales.selectExpr("sale_date AS full_date").distinct()
    return sale_dates.join(dates, "full_date", "left_anti").select(
        *calendar_columns("full_date")
    )
