from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from tests.corner_shop import DAY_ONE_FILES, deliver
from tests.support import collect_sorted, source_rows
from tillhouse import load_folder
from tillhouse.operators.dimension_rows import PRODUCTS
from tillhouse.operators.validation import UNKNOWN_CUSTOMER, Dimensions
from tillhouse.plans.sales import read_dimensions
from tillhouse.schema import DIM_CUSTOMER, REJECTIONS
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.dimensions import (
    SNAPSHOT_LOG,
    maintain_customer_history,
    upsert_dimension_stream,
)
from tillhouse.streaming.live_sales import PENDING_SALES, LiveSalesProcessor
from tillhouse.streaming.replay import StreamReplayer
from tillhouse.streaming.sales import (
    COUNTED_SALES,
    RUNNING_TRENDS,
    ingest_sales,
    monitor_rejects,
    track_trends,
)
from tillhouse.streaming.sink import run_available_now


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "store"))


@pytest.fixture
def known(spark):
    return Dimensions.of_source_rows(
        *(source_rows(spark, kind, {}) for kind in ("stores", "products", "customers"))
    )


def make_replay_stream(
    spark, base_dir: Path, kind: str, *batches: list[dict]
) -> StreamReplayer:
    """Build a replay stream with one delivery per batch. Line numbers increase across batches unless overridden."""
    rows = [
        {"file_name": str(batch_id), **overrides}
        for batch_id, batch in enumerate(batches)
        for overrides in batch
    ]
    return StreamReplayer(
        source_rows(spark, kind, *rows),
        col("file_name").cast("int"),
        str(base_dir / kind),
    )


def run_crashing_stream(monkeypatch, writer, *, after_commit: bool) -> None:
    """Run a stream that fails just before or after its warehouse commit, before Spark checkpoints the batch."""
    original_commit = Transaction.commit

    def failing_commit(transaction):
        if after_commit:
            original_commit(transaction)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", failing_commit)
        run_available_now(writer)


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_processed_exactly_once_after_crash(
    spark, tmp_path, store, known, monkeypatch, after_commit
):
    late_and_duplicate_rows = [
        {"transaction_id": "T2", "sale_date": "2024-01-01"},
        {"quantity": "50"},
    ]
    sales = make_replay_stream(spark, tmp_path, "sales", [{}], late_and_duplicate_rows)
    sales.deliver()
    run_crashing_stream(
        monkeypatch, track_trends(sales.stream, store, known), after_commit=after_commit
    )
    sales.play(lambda stream: track_trends(stream, store, known))
    totals = collect_sorted(
        store.snapshot().read(RUNNING_TRENDS), "full_date", "units_sold"
    )
    assert totals == [(date(2024, 1, 1), 2), (date(2024, 3, 1), 2)]


def test_stream_compacts_small_writes_and_still_deduplicates(
    spark, tmp_path, store, known, monkeypatch
):
    monkeypatch.setattr("tillhouse.streaming.sink.BATCHES_PER_COMPACTION", 2)
    batches = (
        [{}],
        [{"transaction_id": "T2"}],
        [{}, {"transaction_id": "T2"}, {"transaction_id": "T3"}],
    )
    make_replay_stream(spark, tmp_path, "sales", *batches).play(
        lambda stream: track_trends(stream, store, known)
    )
    assert len(store.snapshot().paths(COUNTED_SALES)) == 2
    assert collect_sorted(store.snapshot().read(RUNNING_TRENDS), "transactions") == [
        (3,)
    ]


def test_upsert_ignores_stale_row_and_preserves_surrogate_key_after_crash(
    spark, tmp_path, store, monkeypatch
):
    source_df = source_rows(
        spark, "products", {"brand": "old"}, {"product_id": "P0"}, {"brand": "new"}
    )
    products = StreamReplayer(
        source_df, expr("int(line_no < 3)"), str(tmp_path / "products")
    )
    products.deliver()
    run_crashing_stream(
        monkeypatch,
        upsert_dimension_stream(products.stream, store, PRODUCTS),
        after_commit=True,
    )
    [(original_key,)] = collect_sorted(store.snapshot().products, "product_key")
    products.play(lambda stream: upsert_dimension_stream(stream, store, PRODUCTS))
    existing_row, inserted_row = collect_sorted(
        store.snapshot().products, "product_key", "product_id", "brand"
    )
    assert existing_row == (original_key, "P1", "new")
    assert inserted_row[0] > original_key and inserted_row[1] == "P0"


def test_late_snapshots_insert_and_remove_scd2_versions(spark, tmp_path, store):
    def make_snapshot(day, segment):
        return {"effective_date": f"2024-03-{day}", "segment": segment}

    batches = (
        [make_snapshot(1, "A"), make_snapshot(20, "A")],
        [make_snapshot(10, "B")],
        [make_snapshot(10, "A")],
    )
    snapshots = make_replay_stream(spark, tmp_path, "customers", *batches)
    states = []
    while snapshots.deliver():
        run_available_now(maintain_customer_history(snapshots.stream, store))
        states.append(
            collect_sorted(
                store.snapshot().customers,
                "effective_start_date",
                "segment",
                "customer_key",
            )
        )
    assert ["".join(segment for _, segment, _ in state) for state in states] == [
        "A",
        "ABA",
        "A",
    ]
    assert len({state[0] for state in states}) == 1


def test_sale_with_late_customer_stays_pending_and_blocks_later_duplicates(
    spark, tmp_path, store, known
):
    history = Warehouse(spark, str(tmp_path / "history"))
    processor = LiveSalesProcessor(store, history, known.stores, known.products)
    snapshots = make_replay_stream(
        spark, tmp_path, "customers", [{}], [{"customer_id": "C2"}]
    )
    sales = [
        {"customer_id": "C2"},
        {"customer_id": "C1"},
        {"transaction_id": "T2", "customer_id": "C3"},
    ]

    snapshots.deliver()
    run_available_now(maintain_customer_history(snapshots.stream, history))
    make_replay_stream(spark, tmp_path, "sales", sales).play(processor.writer)
    assert processor.facts().isEmpty()

    snapshots.play(lambda stream: maintain_customer_history(stream, history))
    processor.settle()
    assert collect_sorted(processor.facts(), "transaction_id", "customer_id") == [
        ("T1", "C2")
    ]
    assert collect_sorted(
        store.snapshot().read(REJECTIONS), "transaction_id", "reason"
    ) == [("T2", UNKNOWN_CUSTOMER)]
    assert store.snapshot().read(PENDING_SALES).isEmpty()


def test_pending_sale_does_not_expire_across_batches(spark, tmp_path, store, known):
    history = Warehouse(spark, str(tmp_path / "history"))
    processor = LiveSalesProcessor(store, history, known.stores, known.products)
    sales = make_replay_stream(
        spark, tmp_path, "sales", *([{"transaction_id": f"T{n}"}] for n in range(3))
    )
    pending_rows = []
    while sales.deliver():
        run_available_now(processor.writer(sales.stream))
        pending_rows.append(collect_sorted(store.snapshot().read(PENDING_SALES))[0])
    # Each batch leaves the pending row unchanged, so additional batches cannot expire it either.
    assert len(set(pending_rows)) == 1
    make_replay_stream(spark, tmp_path, "customers", [{}]).play(
        lambda stream: maintain_customer_history(stream, history)
    )
    processor.settle()
    assert collect_sorted(processor.facts(), "transaction_id") == [
        ("T0",),
        ("T1",),
        ("T2",),
    ]


def test_single_customer_batch_writes_only_one_partition(spark, tmp_path, store):
    all_customers = [{"customer_id": f"C{n}"} for n in range(40)]
    snapshots = make_replay_stream(
        spark,
        tmp_path,
        "customers",
        all_customers,
        [{"effective_date": "2024-05-01", "city": "Brook"}],
    )
    snapshots.play(lambda stream: maintain_customer_history(stream, store))
    before, after = store.as_of(1), store.snapshot()
    for table in (DIM_CUSTOMER, SNAPSHOT_LOG):
        assert (
            len(set(after.paths(table)) - set(before.paths(table)))
            == 1
            < len(after.paths(table))
        )
    assert (
        len(set(collect_sorted(after.customers, "customer_key")))
        == after.customers.count()
        == 41
    )


def test_snapshot_log_appends_until_compaction_threshold(
    spark, tmp_path, store, monkeypatch, either_join
):
    monkeypatch.setattr("tillhouse.streaming.dimensions.MAX_LOG_FOLDERS", 2)
    city_updates = (
        [{"effective_date": f"2024-0{month}-01", "city": f"Town {month}"}]
        for month in (3, 1, 2)
    )
    make_replay_stream(spark, tmp_path, "customers", *city_updates).play(
        lambda stream: maintain_customer_history(stream, store)
    )
    v1_paths, v2_paths, v3_paths = (
        store.as_of(version).paths(SNAPSHOT_LOG) for version in (1, 2, 3)
    )
    assert v2_paths[:-1] == v1_paths and len(v3_paths) == 1
    assert store.snapshot().read(SNAPSHOT_LOG).count() == 3
    assert collect_sorted(store.snapshot().customers, "city", "is_current") == [
        (f"Town {n}", n == 3) for n in (1, 2, 3)
    ]


def test_ingest_updates_ledger_date_dimension_and_rejections(spark, tmp_path, store):
    load_folder(spark, deliver(tmp_path / "drop", DAY_ONE_FILES), store.root)
    valid_sale = {"transaction_id": "T8", "sale_date": "2024-03-05"}
    invalid_sale = {"transaction_id": "T9", "quantity": "0"}
    sales = make_replay_stream(
        spark,
        tmp_path,
        "sales",
        [valid_sale, invalid_sale],
        [{**valid_sale, "sale_date": "2024-03-06"}],
    )
    sales.play(
        lambda stream: ingest_sales(stream, store, read_dimensions(store.snapshot()))
    )
    snapshot = store.snapshot()
    assert collect_sorted(snapshot.ledger, "file_name", "rows_loaded", "rows_rejected")[
        :2
    ] == [("0", 1, 1), ("1", 0, 0)]
    assert collect_sorted(snapshot.dates, "date_key") == [
        (20240301,),
        (20240305,),
        (20240306,),
    ]
    rejections = collect_sorted(snapshot.read(REJECTIONS), "transaction_id", "reason")
    assert rejections[1:] == [("T9", "Quantity must be greater than zero")]


def test_monitor_writes_each_rejection(spark, tmp_path, store, known):
    sales = make_replay_stream(
        spark, tmp_path, "sales", [{}, {"store_id": "S7"}], [{"product_id": "P7"}]
    )
    sales.play(lambda stream: monitor_rejects(stream, store, known))
    rejections = collect_sorted(
        store.snapshot().read(REJECTIONS), "file_name", "line_no", "reason"
    )
    assert rejections == [("0", 2, "Unknown store_id"), ("1", 3, "Unknown product_id")]
