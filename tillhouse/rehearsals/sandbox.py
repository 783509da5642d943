"""Isolated working directories for a single dry run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.dimension_rows import PRODUCTS, STORES
from tillhouse.plans.dimensions import merge_customers, upsert_dimension
from tillhouse.plans.load import load_folder
from tillhouse.schema import Table
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import DropArchive
from tillhouse.sources.warehouse import Transaction, Warehouse, open_warehouse


class Sandbox:
    """A dry-run environment for an archived drop, with initially empty warehouse, drop and mart folders.

    The warehouse and marts are stored in ``results``, which outlives the run. Everything else is in ``scratch``.
    """

    def __init__(self, scratch: Scratch, tables_dir: str):
        self.spark = scratch.spark
        self.archive = DropArchive(self.spark, tables_dir)
        self.scratch = scratch
        self.drop_dir = scratch.path("drop")
        self.results = Scratch(self.spark)
        self.warehouse = Warehouse(self.spark, self.results.path("warehouse"))
        self.mart_dir = self.results.path("marts")

    def adopt(self, *tables: Table) -> Sandbox:
        """Initialize the warehouse from the given stored tables, or from all of them if none are given."""
        self.warehouse.adopt(open_warehouse(self.spark, self.archive.path), *tables)
        return self

    def before_daily_load(self) -> Sandbox:
        """Initialize the warehouse from all stored tables and restore the full drop folder."""
        run_concurrently(
            self.spark, self.adopt, lambda: self.archive.restore(self.drop_dir)
        )
        return self

    def load(self) -> DataFrame:
        return load_folder(
            self.spark, self.drop_dir, self.warehouse.root, self.mart_dir
        )

    def apply_dimensions(self) -> Transaction:
        """Merge the archive's dimensions and return the open transaction, ready for loading sales."""
        transaction = self.warehouse.begin()
        run_concurrently(
            self.spark,
            lambda: merge_customers(
                transaction, self.archive.rows("customers", transaction.ledger)
            ),
            lambda: upsert_dimension(
                transaction, PRODUCTS, self.archive.rows("products")
            ),
            lambda: upsert_dimension(transaction, STORES, self.archive.rows("stores")),
        )
        return transaction


@contextmanager
def rehearsal(spark: SparkSession, tables_dir: str) -> Iterator[Sandbox]:
    """Yield a sandbox whose CSV files and intermediate tables are deleted on exit."""
    with Scratch(spark) as scratch:
        yield Sandbox(scratch, tables_dir)
