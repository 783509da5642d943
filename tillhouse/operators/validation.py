"""Sales validation. A single pass resolves dimension keys and records the first rule each row fails."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from tillhouse.functions.csv_text import UNCLOSED_QUOTE, has_unclosed_quote
from tillhouse.functions.parsing import as_amount, as_date, as_integer, null_if_missing
from tillhouse.operators.dedup import last_per
from tillhouse.operators.dimension_rows import CUSTOMERS, PRODUCTS, STORES
from tillhouse.operators.lookup import HotKeys, lookup
from tillhouse.operators.timeline import Timeline
from tillhouse.operators.upsert import get_latest_records
from tillhouse.schema import LOAD_ORDER, SALES_FIELDS
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently

MALFORMED_RECORD = "Malformed record: unclosed quote"
MISSING_FIELD = "Missing required field: "
UNKNOWN_CUSTOMER = "Unknown customer_id for sale date"

# Rejection reasons and their conditions, evaluated in order after the required-field check.
RULES = {
    "Invalid numeric or date format": (
        "sale_date IS NULL OR quantity IS NULL OR unit_price IS NULL OR discount_amount IS NULL"
    ),
    "Quantity must be greater than zero": "quantity <= 0",
    "Unit price cannot be negative": "unit_price < 0",
    "Discount cannot be negative": "discount_amount < 0",
    "Discount cannot exceed gross sales": "discount_amount > quantity * unit_price",
    "Unknown store_id": "known_store IS NULL",
    "Unknown product_id": "known_product IS NULL",
    UNKNOWN_CUSTOMER: "valid_from IS NULL",
}


@dataclass(frozen=True)
class Dimensions:
    """Lookup tables for validating sales. All columns other than the ids are added to matching sales."""

    stores: DataFrame
    products: DataFrame
    customers: Timeline

    @classmethod
    def of_tables(
        cls, stores: DataFrame, products: DataFrame, history: DataFrame
    ) -> Dimensions:
        """Build lookups from dimension tables, providing surrogate keys, unit cost and ``customer_start``."""
        # Ids are not guaranteed unique in imported tables, so deduplicate them to prevent join fan-out.
        return cls(
            stores.groupBy("store_id").agg(F.max("store_key").alias("store_key")),
            last_per(
                products.select("product_id", "product_key", "unit_cost"),
                "product_id",
                order=["product_key"],
            ),
            Timeline.of_history(history, "customer_key"),
        )

    @classmethod
    def of_source_rows(
        cls, stores: DataFrame, products: DataFrame, customers: DataFrame
    ) -> Dimensions:
        """Build lookups matching an initial load of these rows, with region and unit cost but no surrogate keys."""
        return cls(
            get_latest_records(STORES, stores).select("store_id", "region"),
            get_latest_records(PRODUCTS, products).select("product_id", "unit_cost"),
            Timeline.of_first_days(CUSTOMERS.usable(customers)),
        )

    def kept(self, scratch: Scratch) -> Dimensions:
        """Return a materialized copy of the dimensions for reuse across batches."""
        stores, products, ranges = run_concurrently(
            scratch.spark,
            lambda: scratch.keep(self.stores),
            lambda: scratch.keep(self.products),
            lambda: scratch.keep(self.customers.ranges),
        )
        return Dimensions(stores, products, replace(self.customers, ranges=ranges))


def type_sales(sales: DataFrame) -> DataFrame:
    """Parse the date and numeric columns, setting unparseable values to null."""
    return sales.withColumns(
        {
            "sale_date": as_date("sale_date"),
            "quantity": as_integer("quantity"),
            "unit_price": as_amount("unit_price"),
            "discount_amount": as_amount("discount_amount"),
        }
    )


def attach_dimensions(
    sales: DataFrame, dimensions: Dimensions, scratch: Scratch | None = None
) -> DataFrame:
    """Join parsed sales to customers, stores and products without dropping or duplicating rows.

    Customers are the most likely to exceed the broadcast limit, so they are joined first, while rows are narrow.
    """
    hot_keys = HotKeys(sales, ["store_id", "product_id", "customer_id"])
    skew_options = {"spread_by": LOAD_ORDER, "hot_keys": hot_keys, "scratch": scratch}
    stores = dimensions.stores.withColumn("known_store", lit(True))
    products = dimensions.products.withColumn("known_product", lit(True))
    with_customer = dimensions.customers.as_of(sales, "sale_date", **skew_options)
    with_store = lookup(with_customer, stores, "store_id", "left", **skew_options)
    return lookup(with_store, products, "product_id", "left", **skew_options)


def validate_sales(
    sales: DataFrame, dimensions: Dimensions, scratch: Scratch | None = None
) -> DataFrame:
    """Parse source rows, join their dimensions and add a rejection ``reason``, which is null for valid sales."""
    missing_cases = " ".join(
        f"WHEN coalesce({name}, '') = '' THEN '{MISSING_FIELD}{name}'"
        for name in SALES_FIELDS
    )
    rule_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in RULES.items()
    )
    incomplete_reason = when(has_unclosed_quote(sales), MALFORMED_RECORD).otherwise(
        expr(f"CASE {missing_cases} END")
    )
    return (
        sales.withColumn("reason", incomplete_reason)
        .drop(UNCLOSED_QUOTE)
        .withColumn("transaction_id", null_if_missing("transaction_id"))
        .transform(type_sales)
        .transform(attach_dimensions, dimensions, scratch)
        .withColumn("reason", expr(f"coalesce(reason, CASE {rule_cases} END)"))
        .drop("known_store", "known_product", "valid_from")
    )


def filter_valid_sales(validated: DataFrame) -> DataFrame:
    """Return the sales that passed validation, including duplicates."""
    return validated.filter("reason IS NULL")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the source file, line number, transaction id and reason for each rejected sale."""
    return validated.filter("reason IS NOT NULL").select(
        *LOAD_ORDER, "transaction_id", "reason"
    )
