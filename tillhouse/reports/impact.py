"""Impact analysis of a drop's dimension changes on existing facts. The facts themselves are never updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.dimension_rows import CUSTOMERS, PRODUCTS
from tillhouse.operators.history import merge_history
from tillhouse.operators.lookup import lookup
from tillhouse.operators.timeline import Timeline
from tillhouse.operators.upsert import get_latest_records
from tillhouse.plans.rollups import BY_PRODUCT, read_rollup
from tillhouse.schema import MONEY_TOTAL
from tillhouse.scratch import Scratch
from tillhouse.sources.archive import DropArchive
from tillhouse.sources.warehouse import open_warehouse


def facts_on_outdated_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return existing facts whose date maps to a different customer version after merging pending snapshots."""
    warehouse = open_warehouse(spark, tables_dir)
    snapshots = CUSTOMERS.usable(
        DropArchive(spark, tables_dir).rows("customers", warehouse.ledger)
    )
    merged_history = merge_history(warehouse.customers, snapshots).selectExpr(
        "customer_id",
        "effective_start_date",
        "effective_end_date",
        "segment AS new_segment",
    )
    old_version_cols = (
        "customer_key",
        "customer_id",
        "effective_start_date AS old_start",
        "segment AS old_segment",
    )
    join_key_expr = "struct(customer_key, date_key) AS version_day"
    with Scratch(spark) as scratch:
        timeline = Timeline.of_history(scratch.keep(merged_history), "new_segment")
        # Facts with the same customer_key and date_key resolve to the same version, so join only distinct pairs.
        key_pairs = warehouse.sales.select("customer_key", "date_key").distinct()
        key_pairs = key_pairs.join(
            warehouse.dates.select("date_key", "full_date"), "date_key"
        )
        key_pairs = scratch.keep(
            key_pairs.join(
                warehouse.customers.selectExpr(*old_version_cols), "customer_key"
            )
        )
        outdated_pairs = Scratch(spark).keep(
            timeline.as_of(key_pairs, "full_date", spread_by=["date_key"])
            .filter("customer_start != old_start")
            .selectExpr("*", join_key_expr, "customer_start AS new_start")
        )
    facts = warehouse.sales.selectExpr(join_key_expr, "sales_key", "net_sales")
    return lookup(facts, outdated_pairs, "version_day", spread_by=["sales_key"]).select(
        "sales_key",
        "customer_id",
        "old_start",
        "new_start",
        "old_segment",
        "new_segment",
        "net_sales",
    )


def margin_at_new_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the booked and restated margin for each product whose unit cost changes in the product file."""
    warehouse = open_warehouse(spark, tables_dir)
    incoming = get_latest_records(
        PRODUCTS, DropArchive(spark, tables_dir).rows("products")
    )
    return (
        warehouse.products.selectExpr(
            "product_id", "product_key", "unit_cost AS old_cost"
        )
        .join(incoming.selectExpr("product_id", "unit_cost AS new_cost"), "product_id")
        .filter("new_cost != old_cost")
        .join(read_rollup(warehouse, BY_PRODUCT), "product_key", "left")
        .selectExpr(
            "product_id",
            "old_cost",
            "new_cost",
            "coalesce(units_sold, 0) AS units_sold",
            "coalesce(gross_margin, 0) AS booked_margin",
            f"CAST(coalesce(net_sales - units_sold * new_cost, 0) AS {MONEY_TOTAL}) AS restated_margin",
        )
    )
