from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted, source_rows
from tillhouse.operators.facts import (
    deduplicate_new_sales,
    find_missing_dates,
    with_measures,
)
from tillhouse.operators.validation import (
    Dimensions,
    validate_sales,
    filter_valid_sales,
)
from tillhouse.schema import SALES_FIELDS
from tillhouse.session import small_frame

# Overrides for a valid sale (2 units at 2.50), each with its expected rejection reason, or None if valid.
VALIDATION_CASES = [
    ({}, None),
    *(
        ({field: empty_value}, f"Missing required field: {field}")
        for field in SALES_FIELDS
        for empty_value in (None, "")
    ),
    ({"sale_date": "2024-02-30"}, "Invalid numeric or date format"),
    ({"quantity": "2.0"}, "Invalid numeric or date format"),
    ({"unit_price": "nan"}, "Invalid numeric or date format"),
    ({"discount_amount": " "}, "Invalid numeric or date format"),
    ({"quantity": "0"}, "Quantity must be greater than zero"),
    ({"unit_price": "-0.01"}, "Unit price cannot be negative"),
    ({"discount_amount": "-0.01"}, "Discount cannot be negative"),
    ({"discount_amount": "5.000001"}, "Discount cannot exceed gross sales"),
    ({"store_id": "s1"}, "Unknown store_id"),
    ({"product_id": "P1 "}, "Unknown product_id"),
    ({"customer_id": "C2"}, "Unknown customer_id for sale date"),
    ({"sale_date": "2023-12-31"}, "Unknown customer_id for sale date"),
    ({"sale_date": "2024-1-1"}, None),
    ({"payment_method": " "}, None),
    ({"quantity": "3", "unit_price": "1.15", "discount_amount": "3.45"}, None),
    ({"unit_price": "0", "discount_amount": "0"}, None),
    ({"payment_method": "", "store_id": ""}, "Missing required field: store_id"),
    ({"payment_method": "", "quantity": "x"}, "Missing required field: payment_method"),
    ({"quantity": "0", "unit_price": "x"}, "Invalid numeric or date format"),
    ({"quantity": "-1", "unit_price": "-1"}, "Quantity must be greater than zero"),
    ({"unit_price": "-1", "discount_amount": "-1"}, "Unit price cannot be negative"),
    ({"discount_amount": "9", "store_id": "S2"}, "Discount cannot exceed gross sales"),
    ({"store_id": "S2", "product_id": "P2"}, "Unknown store_id"),
    ({"product_id": "P2", "customer_id": "C2"}, "Unknown product_id"),
]


@pytest.fixture
def judge(spark):
    def validate(*overrides):
        dimension_dfs = (
            source_rows(spark, kind, {}) for kind in ("stores", "products", "customers")
        )
        return validate_sales(
            source_rows(spark, "sales", *overrides),
            Dimensions.of_source_rows(*dimension_dfs),
        )

    return validate


def test_rejection_reason_is_first_failed_rule(judge, either_join):
    overrides, expected_reasons = zip(*VALIDATION_CASES)
    assert collect_sorted(judge(*overrides), "line_no", "reason") == list(
        enumerate(expected_reasons, 1)
    )


def test_largest_parseable_sale_does_not_overflow(judge):
    sale = {
        "quantity": "2147483647",
        "unit_price": "999999999999.99",
        "discount_amount": "0",
    }
    assert collect_sorted(
        with_measures(filter_valid_sales(judge(sale))), "net_sales"
    ) == [(2147483647 * Decimal("999999999999.99"),)]


def test_deduplication_keeps_first_valid_row_per_new_transaction(
    spark, judge, either_join
):
    validated_df = judge(
        {"quantity": "0", "file_name": "sales_a.csv"},
        {"quantity": "5", "file_name": "sales_b.csv"},
        {"quantity": "6", "file_name": "sales_a.csv"},
        {"quantity": "7", "file_name": "sales_a.csv"},
        {"quantity": "8", "transaction_id": "t1"},
        {"quantity": "9", "transaction_id": "stored"},
    )
    existing_df = small_frame(
        spark, [("stored",), ("stored",), ("other",)], "transaction_id string"
    )
    assert collect_sorted(
        deduplicate_new_sales(filter_valid_sales(validated_df), existing_df),
        "transaction_id",
        "quantity",
    ) == [("T1", 6), ("t1", 8)]


def test_only_new_dates_are_added_regardless_of_format(spark, judge):
    sales_df = judge(
        {"sale_date": "2024-03-01"},
        {"sale_date": "2024-03-07"},
        {"sale_date": "2024-3-7"},
    )
    existing_df = small_frame(spark, [(date(2024, 3, 1),)], "full_date date")
    assert collect_sorted(find_missing_dates(sales_df, existing_df)) == [
        (20240307, date(2024, 3, 7), 7, 3, "March", 1, 2024, "Thursday")
    ]
