from __future__ import annotations

import time
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.corner_shop import DAY_ONE_FILES, DAY_TWO_FILES, deliver, read_exported_mart
from tests.odd_tables import OPEN_END_DATE
from tests.support import VALID_ROWS, collect_sorted, fetch_sql_rows
from tillhouse import LoadRefused, Warehouse, load_drop, load_folder, open_warehouse
from tillhouse.plans.marts import SALES_TRENDS, sales_trends
from tillhouse.plans.restatement import restate_trends
from tillhouse.rehearsals import steps, steps_sql
from tillhouse.schema import REJECTIONS, QUARANTINE, SOURCE_FIELDS, WAREHOUSE_TABLES
from tillhouse.sources.drop import DropFolder


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Load two days of corner shop data and snapshot the warehouse after each load."""
    root = tmp_path_factory.mktemp("shop")
    warehouse = Warehouse(spark, str(root / "warehouse"))

    def load(*daily_files):
        return collect_sorted(
            load_folder(
                spark,
                deliver(root / "drop", *daily_files),
                warehouse.root,
                str(root / "marts"),
            )
        )

    start_time = int(time.time())
    load(DAY_ONE_FILES)
    first_snapshot = warehouse.snapshot()
    summary = load(DAY_TWO_FILES)
    return SimpleNamespace(
        root=root,
        load=load,
        began=start_time,
        first=first_snapshot,
        second=warehouse.snapshot(),
        summary=summary,
    )


def test_summary_counts_rows_per_file_excluding_duplicates(shop):
    assert shop.summary == [
        ("customers_03_01.csv", True, 0, 0),
        ("customers_03_02.csv", False, 2, 0),
        ("sales_03_01.csv", True, 0, 0),
        ("sales_03_02.csv", False, 2, 1),
        ("sales_03_02_late.csv", False, 0, 0),
    ]
    assert collect_sorted(shop.second.ledger, "rows_loaded", "rows_rejected") == [
        (0, 0),
        (2, 0),
        (2, 0),
        (2, 1),
        (2, 1),
    ]


def test_facts_use_customer_version_at_sale_date_and_cost_at_load_time(shop):
    facts_df = shop.second.sales.join(shop.second.customers, "customer_key").orderBy(
        "sales_key"
    )
    assert facts_df.select(
        "transaction_id", "segment", "net_sales", "gross_margin"
    ).collect() == [
        ("T1", "Value", Decimal("9.50"), Decimal("5.50")),
        ("T2", "Family", Decimal("6.00"), Decimal("2.90")),
        ("T4", "Family", Decimal("4.99"), Decimal("2.59")),
        ("T5", "Value", Decimal("11.00"), Decimal("4.80")),
    ]


def test_attribute_change_expires_previous_version(shop):
    history_df = shop.second.customers
    assert collect_sorted(
        history_df,
        "customer_id",
        "effective_start_date",
        "effective_end_date",
        "is_current",
    ) == [
        ("C1", date(2024, 3, 1), date(2024, 3, 1), False),
        ("C1", date(2024, 3, 2), OPEN_END_DATE, True),
        ("C2", date(2024, 3, 1), OPEN_END_DATE, True),
        ("C3", date(2024, 3, 1), OPEN_END_DATE, True),
    ]


def test_incremental_load_preserves_existing_keys_and_facts(shop):
    immutable_columns = {
        "stores": ("store_id", "store_key"),
        "products": ("product_id", "product_key"),
        "customers": ("customer_id", "effective_start_date", "customer_key"),
        "sales": (),
    }
    for table, columns in immutable_columns.items():
        before, after = (
            set(collect_sorted(getattr(snapshot, table), *columns))
            for snapshot in (shop.first, shop.second)
        )
        assert before and before <= after


def test_skipped_duplicate_still_populates_date_dimension(shop):
    assert collect_sorted(shop.second.dates, "date_key") == [
        (20240301,),
        (20240302,),
        (20240303,),
    ]


def test_invalid_rows_are_recorded_with_line_numbers_and_not_retried(shop):
    assert collect_sorted(
        shop.second.read(REJECTIONS), "file_name", "line_no", "transaction_id", "reason"
    ) == [
        ("sales_03_01.csv", 4, "T3", "Unknown customer_id for sale date"),
        ("sales_03_02.csv", 5, "T6", "Quantity must be greater than zero"),
    ]
    [(file_name, line_no, problem, record, _)] = collect_sorted(
        shop.second.read(QUARANTINE)
    )
    assert (file_name, line_no, problem) == (
        "customers_03_02.csv",
        5,
        "unreadable value",
    )
    assert '"effective_date":"yesterday"' in record


def test_load_uses_single_timestamp_with_second_precision(shop):
    timestamps_df = shop.first.sales.select("loaded_at").union(
        shop.first.ledger.select("loaded_at")
    )
    [(loaded_at,)] = set(
        collect_sorted(
            timestamps_df.union(shop.first.read(REJECTIONS).select("rejected_at"))
        )
    )
    assert (
        loaded_at.microsecond == 0
        and shop.began <= loaded_at.timestamp() <= time.time()
    )


def test_marts_are_overwritten_with_sorted_rows(shop):
    assert read_exported_mart(shop.root / "marts" / "sales_trends") == [
        ["full_date", "region", "units_sold", "net_sales", "gross_margin"],
        ["2024-03-01", "North", "6", "20.50", "10.30"],
        ["2024-03-01", "South", "1", "6.00", "2.90"],
        ["2024-03-02", "North", "2", "4.99", "2.59"],
    ]
    assert read_exported_mart(shop.root / "marts" / "customer_segments") == [
        ["segment", "loyalty_tier", "customers", "net_sales", "avg_transaction_value"],
        ["Value", "Bronze", "1", "20.50", "10.25"],
        ["Family", "Gold", "2", "10.99", "5.50"],
    ]
    assert read_exported_mart(shop.root / "marts" / "inventory_analysis") == [
        ["category", "product_name", "units_sold", "net_sales", "gross_margin"],
        ["Pantry", "Oats, rolled", "6", "14.49", "8.09"],
        ["Dairy", "Goat Cheese", "3", "17.00", "7.70"],
    ]


def test_load_is_idempotent(spark, shop):
    assert {entry[1:] for entry in shop.load()} == {(True, 0, 0)}
    reloaded = open_warehouse(spark, shop.second.root)
    for table in (*WAREHOUSE_TABLES, QUARANTINE):
        assert collect_sorted(reloaded.read(table)) == collect_sorted(
            shop.second.read(table)
        )


def test_restated_mart_matches_full_recompute(spark, shop, tmp_path):
    published = Warehouse(spark, str(tmp_path))
    restate_trends(published, sales_trends(shop.first))
    for snapshot, expected_actions in [
        (shop.second, ["insert", "update"]),
        (shop.first, ["delete", "update"]),
    ]:
        changes_df = restate_trends(published, sales_trends(snapshot))
        assert [
            action for (action,) in collect_sorted(changes_df, "action")
        ] == expected_actions
        assert collect_sorted(
            published.snapshot().read(SALES_TRENDS.table)
        ) == collect_sorted(sales_trends(snapshot))


def test_interrupted_load_commits_nothing_and_strict_mode_rejects_invalid_drops(
    spark, tmp_path
):
    def interrupt_load(staged):
        assert staged.sales.count() == 2
        raise InterruptedError

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    folder = DropFolder(spark, deliver(tmp_path / "drop", DAY_ONE_FILES))
    with pytest.raises(InterruptedError):
        load_drop(folder, warehouse, before_commit=interrupt_load)
    assert all(warehouse.snapshot().read(table).isEmpty() for table in WAREHOUSE_TABLES)

    load_drop(folder, warehouse, strict=True)
    snapshot = warehouse.snapshot()
    assert snapshot.sales.count() == 2

    deliver(tmp_path / "drop", DAY_TWO_FILES)
    with pytest.raises(LoadRefused) as exc_info:
        load_drop(folder, warehouse, strict=True)
    assert collect_sorted(exc_info.value.offending_rows) == [
        ("customers_03_02.csv", 5, "unreadable value")
    ]
    assert warehouse.snapshot() == snapshot


def test_reports_unclosed_quote_and_loads_next_line(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    warehouse_dir = str(tmp_path / "warehouse")
    drop_dir.mkdir()
    kinds = {
        "stores.csv": "stores",
        "products.csv": "products",
        "customers_1.csv": "customers",
        "sales_1.csv": "sales",
    }
    for file_name, kind in kinds.items():
        # Include two synthetic invalid records: one with an unclosed quote and one with a missing ID.
        record_id, *other_fields = VALID_ROWS[kind]
        records = [
            SOURCE_FIELDS[kind],
            (f'"{record_id}', *other_fields),
            VALID_ROWS[kind],
            ("", *other_fields),
        ]
        (drop_dir / file_name).write_text(
            "".join(",".join(record) + "\n" for record in records)
        )

    summary_df = load_folder(spark, str(drop_dir), warehouse_dir)
    assert collect_sorted(summary_df) == [
        ("customers_1.csv", False, 1, 0),
        ("sales_1.csv", False, 1, 2),
    ]
    snapshot = open_warehouse(spark, warehouse_dir)
    assert collect_sorted(snapshot.read(REJECTIONS), "line_no", "reason") == [
        (2, "Malformed record: unclosed quote"),
        (4, "Missing required field: transaction_id"),
    ]
    quarantined = collect_sorted(snapshot.read(QUARANTINE), "line_no", "problem")
    assert quarantined == [(2, "unclosed quote")] * 3 + [(4, "missing id")] * 3


def test_appended_facts_get_increasing_keys_above_existing_max(spark, odd_dir):
    keyed_rows = collect_sorted(
        steps.fact_keys(spark, odd_dir),
        "file_name",
        "line_no",
        "sales_key",
        "transaction_id",
    )
    keys = [key for _, _, key, _ in keyed_rows]
    assert keys == sorted(set(keys))
    assert [(keys[0],)] > fetch_sql_rows("SELECT max(sales_key) FROM wh_sales", odd_dir)
    expected_ids = fetch_sql_rows(
        f"SELECT transaction_id FROM ({steps_sql.FACT_APPEND})", odd_dir
    )
    assert sorted(fact[3:] for fact in keyed_rows) == expected_ids
