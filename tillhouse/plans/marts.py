"""Data marts for dashboards: sales trends, customer segments and inventory analysis."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse import files
from tillhouse.functions.money import rounded_money_mean
from tillhouse.plans.rollups import (
    BY_PRODUCT,
    BY_STORE_DAY,
    BY_VERSION,
    SALES_TOTALS,
    aggregate_totals,
    buyer_totals,
    product_totals,
    refresh_rollups,
    store_day_totals,
)
from tillhouse.schema import MONEY, MONEY_TOTAL, Table, columns_of_type
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_export import csv_writer, read_export
from tillhouse.sources.warehouse import Snapshot, Warehouse


def sales_trends(star: Snapshot) -> DataFrame:
    """Aggregate units, net sales and margin by day and region. Historical sales use the store's current region."""
    return aggregate_totals(store_day_totals(star), "full_date", "region").drop(
        "transactions"
    )


def customer_segments(star: Snapshot) -> DataFrame:
    """Return distinct customers, net sales and average transaction value by segment and tier at the time of sale."""
    segments = buyer_totals(star, "segment", "loyalty_tier")
    return segments.withColumn(
        "avg_transaction_value", rounded_money_mean("net_sales", "transactions")
    ).drop("transactions")


def inventory_analysis(star: Snapshot) -> DataFrame:
    """Aggregate units, net sales and margin by category and product name, combining products that share both."""
    return aggregate_totals(product_totals(star), "category", "product_name").drop(
        "transactions"
    )


class Mart(NamedTuple):
    """Definition of an exported mart: its schema, source rollup, build function and sort order."""

    table: Table
    rollup: Table
    build: Callable[[Snapshot], DataFrame]
    keys: tuple[str, ...]
    ranked_by: str | None = None

    def sort(self, rows: DataFrame) -> DataFrame:
        """Sort by ``ranked_by`` descending, if set, then by the key columns."""
        return rows.orderBy(
            *([desc(self.ranked_by)] if self.ranked_by else []), *self.keys
        )

    def read(self, spark: SparkSession, mart_dir: str) -> DataFrame:
        """Read the exported mart from ``mart_dir``."""
        return read_export(spark, f"{mart_dir}/{self.table.name}", self.table.ddl)


SALES_TRENDS = Mart(
    Table("sales_trends", {"full_date": "date", "region": "string", **SALES_TOTALS}),
    BY_STORE_DAY,
    sales_trends,
    keys=("full_date", "region"),
)
CUSTOMER_SEGMENTS = Mart(
    Table(
        "customer_segments",
        {
            **columns_of_type("string", "segment", "loyalty_tier"),
            "customers": "bigint",
            "net_sales": MONEY_TOTAL,
            "avg_transaction_value": MONEY,
        },
    ),
    BY_VERSION,
    customer_segments,
    keys=("segment", "loyalty_tier"),
    ranked_by="net_sales",
)
INVENTORY_ANALYSIS = Mart(
    Table(
        "inventory_analysis",
        {**columns_of_type("string", "category", "product_name"), **SALES_TOTALS},
    ),
    BY_PRODUCT,
    inventory_analysis,
    keys=("category", "product_name"),
    ranked_by="units_sold",
)
MARTS = (SALES_TRENDS, CUSTOMER_SEGMENTS, INVENTORY_ANALYSIS)


def export_marts(warehouse: Warehouse, mart_dir: str) -> None:
    """Refresh the rollups and replace each mart's directory with a new export of sorted CSV part files.

    All marts are staged before any is published, so a failed write leaves the previous exports
    intact. Replaced exports are moved under ``_exports``.
    """
    spark = warehouse.spark
    staging_dir = f"{mart_dir}/_exports/{uuid.uuid4().hex}"
    transaction = warehouse.begin(must_exist=True)
    refresh_rollups(transaction, *(mart.rollup for mart in MARTS))
    run_concurrently(
        spark, *(partial(_export, transaction, mart, staging_dir) for mart in MARTS)
    )
    transaction.commit()
    for name in (mart.table.name for mart in MARTS):
        if files.exists(spark, f"{mart_dir}/{name}"):
            files.publish(spark, f"{mart_dir}/{name}", f"{staging_dir}/{name}.replaced")
        files.publish(spark, f"{staging_dir}/{name}", f"{mart_dir}/{name}")


def _export(star: Snapshot, mart: Mart, folder: str) -> None:
    csv_writer(mart.sort(mart.build(star))).save(f"{folder}/{mart.table.name}")
