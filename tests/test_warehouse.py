from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import NO_BROADCAST_CONF, get_query_plan, collect_sorted, settings
from tillhouse import files
from tillhouse.plans.rollups import BY_PRODUCT, read_rollup
from tillhouse.plans.seen import (
    ID_INDEX,
    read_id_summary,
    refresh_id_summary,
    find_candidate_duplicate_ids,
    intersect_ids,
)
from tillhouse.plans.upkeep import compact, find_obsolete_folders
from tillhouse.schema import DIM_PRODUCT, DIM_STORE, FACT_SALES, Table
from tillhouse.scratch import Scratch, get_checkpoint_dir
from tillhouse.sources.warehouse import ConcurrentCommitError, Warehouse, open_warehouse

NUMBERS_TABLE = Table("numbers", {"id": "bigint"}, key="id")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def commit_facts(warehouse, start, end, table=FACT_SALES):
    columns = (
        "id AS sales_key",
        "md5(string(id)) AS transaction_id",
        "1L AS product_key",
        "1 AS quantity",
    )
    transaction = warehouse.begin()
    transaction.append(
        table, warehouse.spark.range(start, end, 1, 2).selectExpr(*columns)
    )
    transaction.commit()


def test_writes_are_invisible_before_commit_and_to_earlier_snapshots(spark, warehouse):
    first_txn = warehouse.begin()
    first_txn.append(NUMBERS_TABLE, spark.range(3))
    assert first_txn.read(NUMBERS_TABLE).count() == 3
    assert warehouse.snapshot().read(NUMBERS_TABLE).isEmpty()
    first_txn.commit()

    old_snapshot = warehouse.snapshot()
    second_txn = warehouse.begin()
    second_txn.replace(NUMBERS_TABLE, spark.range(2, 4))
    second_txn.commit()
    assert collect_sorted(old_snapshot.read(NUMBERS_TABLE)) == [(0,), (1,), (2,)]
    assert collect_sorted(
        warehouse.snapshot().rows_not_in(old_snapshot, NUMBERS_TABLE)
    ) == [(3,)]


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.append(NUMBERS_TABLE, spark.range(1))
    second_txn.append(NUMBERS_TABLE, spark.range(5))
    first_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit()
    assert collect_sorted(warehouse.snapshot().read(NUMBERS_TABLE)) == [(0,)]


def test_last_key_ignores_empty_writes(spark, warehouse):
    transaction = warehouse.begin()
    assert transaction.last_key(NUMBERS_TABLE) == 0
    transaction.append(NUMBERS_TABLE, spark.range(42))
    transaction.append(NUMBERS_TABLE, spark.range(0))
    assert transaction.last_key(NUMBERS_TABLE) == 41


def test_adopt_is_zero_copy_and_reserves_orphaned_foreign_keys(
    spark, warehouse, odd_dir
):
    extract = open_warehouse(spark, odd_dir)
    warehouse.adopt(extract)
    assert not list(Path(warehouse.root).rglob("*.parquet"))
    assert collect_sorted(warehouse.snapshot().read(DIM_PRODUCT)) == collect_sorted(
        extract.products
    )
    assert max(collect_sorted(extract.stores, "store_key")) == (5,)
    assert warehouse.begin().last_key(DIM_STORE) == 6


def test_compaction_preserves_facts_and_rollups(warehouse):
    def refresh_rollup():
        transaction = warehouse.begin()
        transaction.replace_summary(BY_PRODUCT, read_rollup(transaction, BY_PRODUCT))
        transaction.commit()

    def compact_and_get_counts():
        compact(warehouse)
        snapshot = warehouse.snapshot()
        return (
            len(snapshot.paths(FACT_SALES)),
            snapshot.sales.count(),
            read_rollup(snapshot, BY_PRODUCT).first().units_sold,
        )

    commit_facts(warehouse, 0, 10)
    refresh_rollup()
    commit_facts(warehouse, 10, 20)
    commit_facts(warehouse, 20, 30)
    assert compact_and_get_counts() == (2, 30, 30)
    refresh_rollup()
    assert compact_and_get_counts() == (1, 30, 30)
    commit_facts(warehouse, 30, 40)
    assert compact_and_get_counts() == (2, 40, 40)
    assert warehouse.begin().last_key(FACT_SALES) == 39


@pytest.mark.parametrize(
    "limit", ["-1", "20000"], ids=["ids shuffled", "ids as a Bloom filter"]
)
@pytest.mark.parametrize("summarised", [False, True])
def test_duplicate_detection_is_exact_on_large_table(
    spark, warehouse, scratch, limit, summarised
):
    commit_facts(warehouse, 0, 100_000)
    if summarised:
        refresh_id_summary(warehouse)
    commit_facts(warehouse, 100_000, 110_000)
    if summarised:
        refresh_id_summary(warehouse)
    commit_facts(warehouse, 110_000, 120_000)
    incoming_df = scratch.keep(
        spark.range(0, 200_000, 100).selectExpr("md5(string(id)) AS transaction_id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        duplicate_ids = collect_sorted(
            find_candidate_duplicate_ids(
                warehouse.begin(), FACT_SALES, incoming_df, scratch
            )
        )
    assert duplicate_ids == collect_sorted(
        spark.range(0, 120_000, 100).selectExpr("md5(string(id)) AS transaction_id")
    )


def test_load_indexes_large_fact_table_and_prefilters_ids_before_shuffle(
    spark, warehouse, scratch
):
    commit_facts(warehouse, 0, 50_000)
    incoming_df = scratch.keep(
        spark.range(49_990, 51_000).selectExpr("md5(string(id)) AS transaction_id")
    )
    with settings(spark, NO_BROADCAST_CONF):
        for _ in range(2):
            transaction = warehouse.begin()
            assert (
                find_candidate_duplicate_ids(
                    transaction, FACT_SALES, incoming_df, scratch
                ).count()
                == 10
            )
            transaction.commit()
        plan = get_query_plan(
            intersect_ids(
                transaction.read(ID_INDEX).select("transaction_id"), incoming_df
            )
        )
    assert len(warehouse.snapshot().paths(ID_INDEX)) == 1
    assert (
        "BroadcastHashJoin" in plan.partition("FileScan")[0].rpartition("Exchange")[2]
    )


def test_reader_finds_duplicates_in_large_unindexed_fact_table(
    spark, warehouse, scratch
):
    commit_facts(warehouse, 0, 50_000)
    incoming_df = scratch.keep(
        spark.range(49_990, 51_000).selectExpr("md5(string(id)) AS transaction_id")
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            find_candidate_duplicate_ids(
                warehouse.snapshot(), FACT_SALES, incoming_df, scratch
            ).count()
            == 10
        )
    assert not files.exists(spark, f"{warehouse.root}/{ID_INDEX.name}")


def test_id_index_on_custom_table_stays_correct_after_compaction(
    spark, warehouse, scratch
):
    custom_table = Table("counted", {"transaction_id": "string"})
    incoming_df = scratch.keep(
        spark.range(0, 60_000, 100).selectExpr("md5(string(id)) AS transaction_id")
    )
    commit_facts(warehouse, 0, 25_000, custom_table)
    commit_facts(warehouse, 25_000, 50_000, custom_table)
    with settings(spark, NO_BROADCAST_CONF):
        transaction = warehouse.begin()
        assert (
            find_candidate_duplicate_ids(
                transaction, custom_table, incoming_df, scratch
            ).count()
            == 500
        )
        transaction.commit()
        compact(warehouse, custom_table)
        commit_facts(warehouse, 50_000, 51_000, custom_table)
        assert (
            find_candidate_duplicate_ids(
                warehouse.begin(), custom_table, incoming_df, scratch
            ).count()
            == 510
        )
    assert (
        500
        <= read_id_summary(warehouse.snapshot(), custom_table)
        .screen(incoming_df, "transaction_id")
        .count()
        < 505
    )


def test_only_owned_folders_unreferenced_by_retained_commits_are_obsolete(
    spark, warehouse, odd_dir
):
    warehouse.adopt(open_warehouse(spark, odd_dir), DIM_STORE)
    for _ in range(3):
        transaction = warehouse.begin()
        transaction.replace(DIM_STORE, transaction.stores)
        transaction.commit()
    assert [
        folder for [folder] in collect_sorted(find_obsolete_folders(warehouse, 2))
    ] == warehouse.as_of(2).paths(DIM_STORE)


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    with Scratch(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            inner.keep(spark.range(3))
            assert inner.path("").startswith(get_checkpoint_dir(spark))
        assert not files.list_names(spark, inner.path(""))
        assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
