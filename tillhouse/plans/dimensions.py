"""Load steps for the store, product and customer dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillhouse.operators.dimension_rows import CUSTOMERS, DimensionSource
from tillhouse.operators.history import merge_history
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.lookup import (
    broadcast_limit,
    fits_broadcast,
    scanned_bytes,
    text_column_fits_broadcast,
)
from tillhouse.operators.upsert import upsert
from tillhouse.schema import DIM_CUSTOMER, QUARANTINE, Table
from tillhouse.scratch import Scratch
from tillhouse.sources.warehouse import Transaction


def write_dimension(
    transaction: Transaction, table: Table, rows: DataFrame
) -> DataFrame:
    """Overwrite a dimension, assigning surrogate keys above the current maximum to rows with no ``stored_key``."""
    return transaction.replace(
        table, assign_surrogate_keys(rows, table.key, transaction.last_key(table))
    )


def upsert_dimension(
    transaction: Transaction, source: DimensionSource, rows: DataFrame
) -> DataFrame:
    """Upsert store or product rows and return the dimension with each id's ``outcome``.

    The write is skipped if an existing dimension is unchanged.
    """
    upserted = upsert(source, transaction.read(source.table), source.usable(rows))
    if not transaction.paths(source.table):
        return write_dimension(transaction, source.table, upserted)
    with Scratch(transaction.spark) as scratch:
        # Materialize a large dimension so that change detection and the write share one shuffle.
        is_small = scanned_bytes(upserted) <= broadcast_limit(transaction.spark)
        outcomes = upserted if is_small else scratch.keep(upserted)
        if outcomes.filter("outcome != 'unchanged'").isEmpty():
            return upserted.withColumn(source.table.key, col("stored_key"))
        return write_dimension(transaction, source.table, outcomes)


def merge_customers(transaction: Transaction, rows: DataFrame) -> DataFrame:
    """Merge customer rows into the SCD Type 2 history and return it. New versions have a null ``stored_key``."""
    existing = transaction.customers
    snapshots = CUSTOMERS.usable(rows)
    incoming_ids = rows.select("customer_id")
    if fits_broadcast(existing) or not text_column_fits_broadcast(
        incoming_ids, "customer_id"
    ):
        with Scratch(transaction.spark) as scratch:
            return write_dimension(
                transaction, DIM_CUSTOMER, merge_history(existing, snapshots, scratch)
            )
    # When the batch is small and the history is large, copy unaffected customers without a shuffle.
    affected, unaffected = (
        existing.join(broadcast(incoming_ids), "customer_id", how)
        for how in ("left_semi", "left_anti")
    )
    history = merge_history(affected, snapshots).unionByName(
        unaffected.withColumnRenamed("customer_key", "stored_key")
    )
    return write_dimension(transaction, DIM_CUSTOMER, history)


def find_invalid_rows(rows_by_source: Mapping[DimensionSource, DataFrame]) -> DataFrame:
    """The rows of several dimension files that have no id, an unreadable value or an unclosed quote."""
    return reduce(
        DataFrame.union,
        (source.set_aside(rows) for source, rows in rows_by_source.items()),
    )


def log_quarantined_rows(
    transaction: Transaction, rows_by_source: Mapping[DimensionSource, DataFrame]
) -> DataFrame:
    """Append invalid dimension rows to the quarantine table, skipping rows that are already logged."""
    invalid_rows = find_invalid_rows(rows_by_source)
    new_rows = invalid_rows.join(
        transaction.read(QUARANTINE), invalid_rows.columns, "left_anti"
    )
    return transaction.append(
        QUARANTINE, new_rows.withColumn("set_aside_at", transaction.stamp)
    )
