"""Load a drop of CSV files into the star schema, update the ledger and export the marts.

Initial loads, daily loads, reruns and restarts share one entry point. The ledger determines which files
still need processing, and all tables are updated in one atomic commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.operators.dimension_rows import (
    CUSTOMERS,
    PRODUCTS,
    STORES,
    DimensionSource,
)
from tillhouse.operators.history import (
    find_conflicting_snapshots,
    find_version_source_files,
)
from tillhouse.plans.dimensions import (
    merge_customers,
    log_quarantined_rows,
    find_invalid_rows,
    upsert_dimension,
)
from tillhouse.plans.ledger import record_files
from tillhouse.plans.marts import export_marts
from tillhouse.plans.sales import load_sales, read_dimensions
from tillhouse.schema import LEDGER, LOAD_ORDER
from tillhouse.scratch import Scratch
from tillhouse.session import empty_frame, run_concurrently
from tillhouse.sources.drop import Drop, DropFolder, DropSource
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse


class LoadRefused(Exception):
    """Raised before any changes when a strict load finds invalid dimension rows, listed in ``offending_rows``."""

    def __init__(self, offending_rows: DataFrame):
        super().__init__(
            "dimension rows break the warehouse constraints; nothing was loaded"
        )
        self.offending_rows = offending_rows


def load_folder(
    spark: SparkSession,
    drop_dir: str,
    warehouse_dir: str,
    mart_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load new files from a drop folder; see ``load_drop``."""
    return load_drop(
        DropFolder(spark, drop_dir),
        Warehouse(spark, warehouse_dir),
        mart_dir,
        strict=strict,
    )


def load_drop(
    source: DropSource,
    warehouse: Warehouse,
    mart_dir: str | None = None,
    *,
    strict: bool = False,
    before_commit: Callable[[Snapshot], None] | None = None,
) -> DataFrame:
    """Load files not yet recorded in the ledger, then export the marts to ``mart_dir``, if given.

    Invalid dimension rows are quarantined, or raise ``LoadRefused`` if ``strict`` is set. Invalid sales
    are rejected in both modes. The ``before_commit`` hook receives the pending warehouse snapshot and can
    abort the load by raising. Returns ``file_name``, ``skipped``, ``rows_loaded`` and ``rows_rejected`` for
    each customer and sales file, in load order.
    """
    transaction = warehouse.begin()
    with Scratch(warehouse.spark) as scratch:
        drop = source.read(scratch, transaction.ledger)
        if strict:
            _validate_dimensions(drop, transaction, scratch)
        ledger_entries = _write_tables(transaction, drop, scratch)
    if before_commit:
        before_commit(transaction)
    transaction.commit()
    if mart_dir:
        export_marts(warehouse, mart_dir)
    return (
        drop.files.join(ledger_entries.drop("loaded_at"), "file_name", "left")
        .fillna(0)
        .orderBy("file_name")
    )


def _dimension_rows(drop: Drop) -> dict[DimensionSource, DataFrame]:
    return {STORES: drop.stores, PRODUCTS: drop.products, CUSTOMERS: drop.customers}


def _validate_dimensions(drop: Drop, snapshot: Snapshot, scratch: Scratch) -> None:
    conflicts = find_conflicting_snapshots(
        snapshot.customers, CUSTOMERS.usable(drop.customers)
    )
    conflicts = conflicts.withColumn("problem", lit("conflicting version"))
    invalid_rows = find_invalid_rows(_dimension_rows(drop)).drop("record")
    violations = scratch.keep(invalid_rows.union(conflicts))
    if not violations.isEmpty():
        # Use a separate scratch directory so these rows remain readable after the load's is cleaned up.
        raise LoadRefused(Scratch(snapshot.spark).keep(violations).orderBy(*LOAD_ORDER))


def _write_tables(transaction: Transaction, drop: Drop, scratch: Scratch) -> DataFrame:
    """Write the dimensions, sales and ledger in that order, and return the new ledger entries."""
    history, *_ = run_concurrently(
        transaction.spark,
        lambda: (
            None
            if "customers" in drop.settled
            else merge_customers(transaction, drop.customers)
        ),
        lambda: upsert_dimension(transaction, STORES, drop.stores),
        lambda: upsert_dimension(transaction, PRODUCTS, drop.products),
    )

    def ingest_sales() -> list[DataFrame]:
        if "sales" in drop.settled:
            return []
        return load_sales(
            transaction, drop.sales, read_dimensions(transaction), scratch
        ).tallies

    def count_new_versions() -> list[DataFrame]:
        if history is None:
            return []
        version_files = find_version_source_files(
            history.filter("stored_key IS NULL"),
            CUSTOMERS.usable(drop.customers),
            scratch,
        )
        return [
            scratch.keep(
                version_files.groupBy("file_name").agg(count("*").alias("rows_loaded"))
            )
        ]

    sales_counts, customer_counts, _ = run_concurrently(
        transaction.spark,
        ingest_sales,
        count_new_versions,
        lambda: log_quarantined_rows(transaction, _dimension_rows(drop)),
    )
    if not sales_counts and not customer_counts:
        return empty_frame(transaction.spark, LEDGER.columns)
    return record_files(
        transaction, drop.files.filter("NOT skipped"), *sales_counts, *customer_counts
    )
