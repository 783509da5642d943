"""Streaming dimension maintenance. Each batch reads and rewrites only the buckets that contain its IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.dedup import last_per
from tillhouse.operators.dimension_rows import CUSTOMERS, DimensionSource
from tillhouse.operators.history import build_history
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.lookup import bucket_by_keys
from tillhouse.operators.upsert import upsert
from tillhouse.schema import DIM_CUSTOMER, LOAD_ORDER, Table
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.drop import source_columns
from tillhouse.sources.warehouse import (
    NUM_BUCKETS,
    Transaction,
    Warehouse,
    collect_bucket_ids,
)
from tillhouse.streaming.sink import create_transactional_writer

SNAPSHOT_LOG = Table(
    "customer_snapshot_log", {**source_columns("customers"), "effective_date": "date"}
)
# Batches append to the log. Once it reaches this many folders, a batch compacts the buckets that it reads.
MAX_LOG_FOLDERS = 8 * NUM_BUCKETS


def upsert_dimension_stream(
    stream: DataFrame, warehouse: Warehouse, source: DimensionSource
) -> DataStreamWriter:
    """Upsert store or product rows that may arrive out of order, keeping the latest per ID by load order.

    Spark's state store holds the latest row for each ID and emits it when a batch contains that ID.
    """

    def process_batch(
        transaction: Transaction, updates_df: DataFrame, scratch: Scratch
    ) -> None:
        updates_df = scratch.keep(updates_df)
        if bucket_ids := collect_bucket_ids(updates_df, source.natural_key):
            upserted_df = upsert(
                source, transaction.read_parts(source.table, bucket_ids), updates_df
            )
            _write_parts(transaction, source, upserted_df, bucket_ids, scratch)

    latest = max_by(struct(*source.attributes), struct(*LOAD_ORDER)).alias("latest")
    latest_df = (
        source.usable(stream)
        .groupBy(source.natural_key)
        .agg(latest)
        .select(source.natural_key, "latest.*")
    )
    return create_transactional_writer(
        latest_df, warehouse, f"{source.kind}_upsert", process_batch
    ).outputMode("update")


def maintain_customer_history(
    snapshots: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the SCD Type 2 customer history so that it matches a full rebuild from all snapshots so far.

    All snapshots are logged, because an unchanged one can start a version once a late arrival precedes it.
    Each batch rebuilds only the customers it contains; versions that remain keep their surrogate keys.
    """

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        incoming_df = scratch.keep(
            last_per(CUSTOMERS.usable(batch_df), "customer_id", "effective_date")
        )
        if not (bucket_ids := collect_bucket_ids(incoming_df, "customer_id")):
            return
        affected_ids = incoming_df.select("customer_id")
        log_df = bucket_by_keys(
            transaction.read_parts(SNAPSHOT_LOG, bucket_ids).unionByName(incoming_df),
            ["customer_id"],
            scratch,
        )
        existing_df = transaction.read_parts(
            DIM_CUSTOMER, bucket_ids
        ).withColumnRenamed("customer_key", "stored_key")
        join_keys = ["customer_id", "effective_start_date"]
        rebuilt_df = build_history(
            log_df.join(affected_ids, "customer_id", "left_semi")
        )
        rebuilt_df = rebuilt_df.join(
            existing_df.select(*join_keys, "stored_key"), join_keys, "left"
        )
        unaffected_df = existing_df.join(affected_ids, "customer_id", "left_anti")

        def write_snapshot_log() -> None:
            if len(transaction.paths(SNAPSHOT_LOG)) < MAX_LOG_FOLDERS:
                transaction.append_parts(SNAPSHOT_LOG, incoming_df, "customer_id")
            else:
                transaction.replace_parts(
                    SNAPSHOT_LOG, log_df, "customer_id", bucket_ids
                )

        run_concurrently(
            warehouse.spark,
            write_snapshot_log,
            lambda: _write_parts(
                transaction,
                CUSTOMERS,
                unaffected_df.unionByName(rebuilt_df),
                bucket_ids,
                scratch,
            ),
        )

    return create_transactional_writer(
        snapshots, warehouse, "customer_history", process_batch
    )


def _write_parts(
    transaction: Transaction,
    source: DimensionSource,
    df: DataFrame,
    bucket_ids: set[int],
    scratch: Scratch,
) -> None:
    """Overwrite the given buckets, materializing new surrogate keys first so they are fixed before repartitioning."""
    table = source.table
    keyed_df = scratch.keep(
        assign_surrogate_keys(df, table.key, transaction.last_key(table)).select(
            *table.columns
        )
    )
    transaction.replace_parts(table, keyed_df, source.natural_key, bucket_ids)
