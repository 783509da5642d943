"""Test that wide rows are not shuffled and that the optimizations avoiding those shuffles preserve results."""

from __future__ import annotations

import gzip
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import OPEN_END_DATE, make_edge_case_rows, write_edge_case_tables
from tests.support import NO_BROADCAST_CONF, row, collect_sorted, settings, source_rows
from tests.traffic import traffic_of
from tillhouse import files, open_warehouse
from tillhouse.operators import dedup
from tillhouse.operators.dimension_rows import CUSTOMERS, PRODUCTS
from tillhouse.operators.history import (
    build_history,
    merge_history,
    find_version_source_files,
)
from tillhouse.operators.lookup import bucket_by_keys, lookup, scanned_bytes
from tillhouse.operators.timeline import Timeline
from tillhouse.operators.upsert import upsert
from tillhouse.operators.validation import validate_sales
from tillhouse.plans.dimensions import upsert_dimension
from tillhouse.plans.sales import validate_and_materialize, read_dimensions
from tillhouse.schema import MONEY, Table
from tillhouse.session import small_frame
from tillhouse.sources.archive import DropArchive
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.replay import (
    NUM_BATCHES,
    StreamReplayer,
    assign_batches_by_file,
)

WIDE_SALES, WIDTH = 4000, 1000


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    # Payment methods are synthetic random text, so shuffle compression cannot hide the row width.
    rng = random.Random(1)
    known_ids = {"store_id": "S0", "product_id": "P0", "customer_id": "CU000000000"}
    wide_rows = [
        row(
            "sales",
            **known_ids,
            transaction_id=f"W{n}",
            payment_method=rng.randbytes(WIDTH // 2).hex(),
        )
        | {"file_name": "sales_2024_03_20.csv", "line_no": 100_000 + n}
        for n in range(WIDE_SALES)
    ]
    sales = [
        *make_edge_case_rows("raw_sales"),
        *(tuple(sale.values()) for sale in wide_rows),
    ]
    return write_edge_case_tables(tmp_path_factory.mktemp("wide"), raw_sales=sales)


def test_large_dimension_joins_do_not_shuffle_fact_rows(spark, scratch):
    columns = (
        "id",
        "string(id % 50) AS customer_id",
        "DATE '2024-03-01' AS sold",
        "sha2(string(id), 512) AS note",
    )
    sales_df = scratch.keep(spark.range(20_000).selectExpr(*columns))
    versions = [(str(n), date(2024, 1, 1), OPEN_END_DATE) for n in range(50)]
    ranges_df = small_frame(
        spark, versions, "customer_id string, valid_from date, valid_to date"
    )
    with settings(spark, NO_BROADCAST_CONF), traffic_of(spark) as metrics:
        joined_df = lookup(
            sales_df, ranges_df, "customer_id", spread_by=["id"], scratch=scratch
        )
        as_of_df = Timeline(ranges_df).as_of(
            sales_df, "sold", spread_by=["id"], scratch=scratch
        )
        assert collect_sorted(as_of_df) == collect_sorted(joined_df, *as_of_df.columns)
    assert metrics.shuffled < 20_000 * 128 / 10
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucketing_and_prefiltering_preserve_results(spark, odd_dir, scratch):
    archive = DropArchive(spark, odd_dir)
    star = open_warehouse(spark, odd_dir)
    sales_df = archive.rows("sales")
    snapshots_df = CUSTOMERS.usable(archive.rows("customers"))
    expected_sales = collect_sorted(validate_sales(sales_df, read_dimensions(star)))
    expected_history = collect_sorted(merge_history(star.customers, snapshots_df))
    expected_source_files = collect_sorted(
        find_version_source_files(build_history(snapshots_df), snapshots_df)
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted(
                validate_and_materialize(sales_df, read_dimensions(star), scratch)
            )
            == expected_sales
        )
        assert (
            collect_sorted(merge_history(star.customers, snapshots_df, scratch))
            == expected_history
        )
        assert (
            collect_sorted(
                find_version_source_files(build_history(snapshots_df), snapshots_df)
            )
            == expected_source_files
        )


@pytest.mark.parametrize("bits", [8, 40])
def test_deduplication_handles_fingerprint_collisions(
    spark, scratch, monkeypatch, bits
):
    monkeypatch.setattr(dedup, "_FINGERPRINT_BITS", bits)
    key_expr = "CASE WHEN id % 7 > 0 THEN string(id % 400) END AS key"
    df = spark.range(500).selectExpr(
        key_expr, "string(id % 3) AS file_name", "id AS line_no"
    )
    df = df.union(df.filter("line_no % 50 = 1"))
    excluded_keys_df = small_frame(
        spark, [("1",), ("200",), ("200",), ("absent",), (None,)], "key string"
    )
    expected = collect_sorted(dedup.first_per(df, "key", unless_in=excluded_keys_df))
    assert (
        collect_sorted(
            dedup.first_per_with_bloom_filter(df, "key", excluded_keys_df, scratch)
        )
        == expected
    )


def test_scratch_and_warehouse_tables_use_zstd_compression(spark, scratch, tmp_path):
    transaction = Warehouse(spark, str(tmp_path)).begin()
    df = spark.range(0, 10, 1, 1)
    for written_df in (
        scratch.keep(df),
        transaction.append(Table("numbers", {"id": "bigint"}), df),
    ):
        assert (
            pq.read_metadata(written_df.inputFiles()[0])
            .row_group(0)
            .column(0)
            .compression
            == "ZSTD"
        )


def test_read_first_bytes_decompresses_gzip(spark, tmp_path):
    (tmp_path / "part.csv.gz").write_bytes(gzip.compress(b"a,b\r1,2\r"))
    assert files.read_first_bytes(spark, str(tmp_path / "part.csv.gz"), 5) == b"a,b\r1"


def test_large_table_buckets_are_sized_for_two_in_memory_sorts(
    spark, scratch, monkeypatch
):
    # Each row represents 1,000 sales, which take 16 bytes each in Parquet and 220 bytes in a sort.
    df = spark.range(0, 22_000, 1, 1)
    monkeypatch.setattr(
        "tillhouse.operators.lookup.scanned_bytes", lambda _: 22_000_000 * 16
    )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in bucket_by_keys(df, ["id"], scratch).inputFiles()
    ]
    assert sum(row_counts) == 22_000
    assert 2 * max(row_counts) * 1000 * 220 < 400e6


def test_large_dimension_upsert_shuffles_once(spark, scratch, tmp_path):
    products_df = scratch.keep(
        source_rows(spark, "products", *({"product_id": f"P{n}"} for n in range(500)))
    )
    transaction = Warehouse(spark, str(tmp_path)).begin()
    upsert_dimension(transaction, PRODUCTS, products_df.filter("line_no <= 400"))
    with settings(spark, NO_BROADCAST_CONF):
        with traffic_of(spark) as baseline_metrics:
            upserted_df = upsert(
                PRODUCTS, transaction.products, PRODUCTS.usable(products_df)
            )
            expected = collect_sorted(upserted_df)
        with traffic_of(spark) as metrics:
            written_df = upsert_dimension(transaction, PRODUCTS, products_df)
    assert collect_sorted(written_df, *upserted_df.columns) == expected
    assert metrics.shuffled < 1.2 * baseline_metrics.shuffled


def test_warehouse_encodes_increasing_keys_and_repeated_amounts_compactly(
    spark, tmp_path
):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id", f"CAST(pmod(hash(id), 200) / 4 AS {MONEY}) AS amount"
    )
    written_df = (
        Warehouse(spark, str(tmp_path))
        .begin()
        .append(Table("amounts", {"id": "bigint", "amount": MONEY}), df)
    )
    [parquet_path] = tmp_path.rglob("*.parquet")
    assert parquet_path.stat().st_size < 1.2 * 100_000
    assert pq.read_table(parquet_path).num_rows == 100_000
    assert written_df.exceptAll(df).isEmpty()


@pytest.fixture
def wide_snapshots(spark, scratch):
    # Emails are synthetic random text. Twenty customers have a second, conflicting snapshot for the same date.
    rng = random.Random(2)
    overrides = [
        {"customer_id": f"C{n % 1980}", "email": rng.randbytes(WIDTH // 2).hex()}
        for n in range(2000)
    ]
    duplicates = [
        {**override, "file_name": "customers_again.csv"}
        for override in overrides[10:30]
    ]
    return scratch.keep(
        CUSTOMERS.usable(source_rows(spark, "customers", *overrides, *duplicates))
    )


def test_merge_history_shuffles_only_same_day_snapshots(
    spark, scratch, tmp_path, wide_snapshots
):
    existing_df = Warehouse(spark, str(tmp_path)).snapshot().customers
    with settings(spark, NO_BROADCAST_CONF), traffic_of(spark) as metrics:
        merged = collect_sorted(merge_history(existing_df, wide_snapshots, scratch))
    assert merged == collect_sorted(merge_history(existing_df, wide_snapshots))
    assert metrics.shuffled < wide_snapshots.count() * WIDTH / 5


def test_restore_parallelizes_large_splits_without_changing_output(
    spark, wide_dir, tmp_path, monkeypatch
):
    archive = DropArchive(spark, wide_dir)

    def restore(folder):
        with settings(spark, NO_BROADCAST_CONF), traffic_of(spark) as metrics:
            archive.restore(str(folder))
        parts = [
            (part.parent.relative_to(folder), gzip.decompress(part.read_bytes()))
            for part in folder.rglob("*.gz")
        ]
        return sorted(parts), metrics.most_writers

    expected, baseline_writers = restore(tmp_path / "whole")
    split_bytes = (
        scanned_bytes(archive.rows("sales")) // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(
        "tillhouse.operators.lookup._SORTED_BYTES",
        split_bytes // (2 * baseline_writers),
    )
    monkeypatch.setattr("tillhouse.operators.lookup._MAX_BUCKETS", 1 << 20)
    parts, num_writers = restore(tmp_path / "shared")
    assert parts == expected
    assert num_writers >= 2 * baseline_writers


def test_source_file_lookup_does_not_shuffle_new_history(
    spark, scratch, wide_snapshots
):
    history_df = scratch.keep(build_history(wide_snapshots))
    snapshots_df = wide_snapshots.filter("line_no % 100 > 0")
    with settings(spark, NO_BROADCAST_CONF), traffic_of(spark) as metrics:
        source_files = collect_sorted(
            find_version_source_files(history_df, snapshots_df, scratch)
        )
    assert source_files == collect_sorted(
        find_version_source_files(history_df, snapshots_df)
    )
    assert metrics.shuffled < snapshots_df.count() * WIDTH / 5


def test_replay_batches_contain_all_rows_and_are_written_without_sorting(
    spark, odd_dir, tmp_path
):
    sales_df = DropArchive(spark, odd_dir).rows("sales")
    with traffic_of(spark) as metrics:
        replayer = StreamReplayer(
            sales_df, assign_batches_by_file(sales_df), str(tmp_path)
        )
    assert metrics.memory_of_writers == 0
    assert sum(iter(replayer.deliver, False)) == NUM_BATCHES
    assert collect_sorted(
        spark.read.parquet(*map(str, (tmp_path / "inbox").iterdir()))
    ) == collect_sorted(sales_df)
