from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.odd_tables import OPEN_END_DATE
from tests.support import row, collect_sorted, settings, source_rows
from tillhouse.operators.dimension_rows import CUSTOMERS, PRODUCTS
from tillhouse.operators.history import (
    attribute_changes,
    build_history,
    find_conflicting_snapshots,
    merge_history,
    find_version_source_files,
)
from tillhouse.operators.upsert import get_latest_records, upsert
from tillhouse.plans.dimensions import merge_customers
from tillhouse.schema import DIM_CUSTOMER, DIM_PRODUCT, TRACKED_ATTRIBUTES
from tillhouse.session import small_frame
from tillhouse.sources.warehouse import Warehouse

VALIDITY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")


def march(day: int) -> date:
    return date(2024, 3, day)


def make_snapshots(spark, *specs):
    """Build valid customer snapshots from (day of March, segment, optional overrides) tuples."""
    overrides = [
        {"effective_date": f"2024-3-{day}", "segment": segment, **dict(*extra)}
        for day, segment, *extra in specs
    ]
    return CUSTOMERS.usable(source_rows(spark, "customers", *overrides))


def make_dim_customer(spark, *versions):
    rows = [
        (
            key,
            customer_id,
            *(row("customers", segment=segment)[name] for name in TRACKED_ATTRIBUTES),
            *validity,
        )
        for key, customer_id, segment, *validity in versions
    ]
    return small_frame(spark, rows, DIM_CUSTOMER.ddl)


def test_upsert_updates_inserts_and_preserves_unchanged_rows(spark):
    default_attributes = (
        "Oat Flakes",
        "Pantry",
        "Fieldfare",
        Decimal("1.00"),
        Decimal("2.50"),
    )
    existing_df = small_frame(
        spark,
        [(key, f"P{key}", *default_attributes) for key in (1, 2, 3, 4)],
        DIM_PRODUCT.ddl,
    )
    source_df = source_rows(
        spark,
        "products",
        {"product_id": "P1", "unit_cost": "1.004"},
        {"product_id": "P2", "brand": "Overruled"},
        {"product_id": "P2", "brand": None},
        {"product_id": "P2", "brand": "Unusable", "unit_cost": "n/a"},
        {"product_id": "P3", "current_price": ""},
        {"product_id": "p4"},
        {"product_id": "", "unit_cost": "n/a"},
    )
    upserted_df = upsert(PRODUCTS, existing_df, get_latest_records(PRODUCTS, source_df))
    assert collect_sorted(
        upserted_df, "product_id", "stored_key", "brand", "outcome"
    ) == [
        ("P1", 1, "Fieldfare", "unchanged"),
        ("P2", 2, "", "updated"),
        ("P3", 3, "Fieldfare", "unchanged"),
        ("P4", 4, "Fieldfare", "unchanged"),
        ("p4", None, "Fieldfare", "inserted"),
    ]
    quarantined = collect_sorted(PRODUCTS.set_aside(source_df), "line_no", "problem")
    assert quarantined == [
        (4, "unreadable value"),
        (5, "unreadable value"),
        (7, "missing id"),
    ]


def test_reverted_change_creates_three_versions_from_unordered_snapshots(spark):
    history_df = build_history(
        make_snapshots(spark, (20, "A"), (10, "B"), (1, "A"), (5, "A"), (12, "B"))
    )
    assert collect_sorted(history_df, *VALIDITY_COLUMNS, "segment") == [
        (march(1), march(9), False, "A"),
        (march(10), march(19), False, "B"),
        (march(20), OPEN_END_DATE, True, "A"),
    ]


def test_last_snapshot_per_day_wins_and_is_attributed_to_first_matching_file(spark):
    snapshots_df = make_snapshots(
        spark,
        (1, "B", {"file_name": "c"}),
        (1, "A", {"file_name": "a"}),
        (1, "B", {"file_name": "b"}),
        (2, "B"),
    )
    history_df = build_history(snapshots_df)
    assert collect_sorted(history_df, *VALIDITY_COLUMNS, "segment") == [
        (march(1), OPEN_END_DATE, True, "B")
    ]
    assert collect_sorted(
        find_version_source_files(history_df, snapshots_df), "file_name"
    ) == [("b",)]


def test_detects_case_and_whitespace_changes_but_treats_null_as_empty(spark):
    history_df = build_history(
        make_snapshots(
            spark, (1, None), (2, ""), (3, "a"), (4, "A", {"city": "Ashby "})
        )
    )
    assert collect_sorted(
        attribute_changes(history_df),
        "change_date",
        "attribute",
        "old_value",
        "new_value",
    ) == [
        (march(3), "segment", "", "a"),
        (march(4), "city", "Ashby", "Ashby "),
        (march(4), "segment", "a", "A"),
    ]


def test_late_snapshot_splits_existing_version_without_affecting_other_customers(spark):
    existing_df = make_dim_customer(
        spark,
        (7, "C1", "A", march(1), march(19), False),
        (8, "C1", "C", march(20), OPEN_END_DATE, True),
        (9, "C2", "A", march(9), march(2), False),
    )
    merged_df = merge_history(
        existing_df,
        make_snapshots(
            spark, (10, "B"), (20, "ignored"), (11, "A", {"customer_id": "C2"})
        ),
    )
    assert collect_sorted(
        merged_df, "customer_id", *VALIDITY_COLUMNS, "segment", "stored_key"
    ) == [
        ("C1", march(1), march(9), False, "A", 7),
        ("C1", march(10), march(19), False, "B", None),
        ("C1", march(20), OPEN_END_DATE, True, "C", 8),
        ("C2", march(9), march(2), False, "A", 9),
    ]


def test_incremental_merge_of_large_history_matches_full_merge(spark, tmp_path):
    history_df = make_dim_customer(
        spark,
        *(
            (key, f"C{key}", "A", march(1), OPEN_END_DATE, key < 9)
            for key in range(200)
        ),
    )
    source_df = source_rows(
        spark,
        "customers",
        *({"customer_id": customer_id} for customer_id in ("C1", "new", None)),
    )
    transaction = Warehouse(spark, str(tmp_path)).begin()
    transaction.append(DIM_CUSTOMER, history_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        merged_df = merge_customers(transaction, source_df)
    assert collect_sorted(merged_df.drop("customer_key")) == collect_sorted(
        merge_history(history_df, CUSTOMERS.usable(source_df))
    )
    assert len(set(collect_sorted(merged_df, "customer_key"))) == 202


def test_detects_conflicts_between_snapshots_and_with_existing_versions(
    spark, either_join
):
    existing_df = make_dim_customer(
        spark, (7, "C1", "A", march(1), OPEN_END_DATE, True)
    )
    snapshots_df = make_snapshots(
        spark,
        (1, "B"),
        (2, "A"),
        (2, "A"),
        (3, "A"),
        (3, "B"),
        (3, "B", {"customer_id": "C2"}),
    )
    assert collect_sorted(
        find_conflicting_snapshots(existing_df, snapshots_df), "line_no"
    ) == [(1,), (4,), (5,)]
