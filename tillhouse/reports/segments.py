"""Sales reports by customer segment and loyalty tier as of the sale date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.money import rounded_money_mean, money_sum, safe_divide
from tillhouse.operators.history import current_versions
from tillhouse.plans.marts import CUSTOMER_SEGMENTS
from tillhouse.plans.rollups import aggregate_totals, buyer_totals, version_totals
from tillhouse.sources.warehouse import open_warehouse


def customer_segments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return distinct buyers, net sales and unrounded average sale by segment and tier, highest net sales first."""
    totals = buyer_totals(
        open_warehouse(spark, warehouse_dir), "segment", "loyalty_tier"
    )
    with_average = totals.withColumn(
        "avg_transaction_value", safe_divide("net_sales", "transactions")
    )
    return CUSTOMER_SEGMENTS.sort(with_average.drop("transactions"))


def segment_ranking(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each segment's net sales, share of total net sales and rank."""
    return aggregate_totals(
        version_totals(open_warehouse(spark, warehouse_dir)), "segment"
    ).select(
        "segment",
        "net_sales",
        safe_divide("net_sales", "sum(net_sales) OVER ()").alias("net_share"),
        expr("rank() OVER (ORDER BY net_sales DESC) AS net_rank"),
    )


def tier_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return distinct buyers and the average sale per tier. Summing the segment mart would double-count buyers."""
    warehouse = open_warehouse(spark, warehouse_dir)
    average = rounded_money_mean("net_sales", "transactions").cast(warehouse.money)
    return (
        buyer_totals(warehouse, "loyalty_tier")
        .withColumn("avg_transaction_value", average)
        .drop("net_sales")
    )


def segment_attribution(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compare net sales by segment at sale time and by current segment, with the amounts reattributed in and out."""
    warehouse = open_warehouse(spark, warehouse_dir)
    current_segments = current_versions(warehouse.customers, "segment").selectExpr(
        "customer_id", "segment AS current"
    )
    segment_transitions = (
        version_totals(warehouse)
        .join(current_segments, "customer_id", "left")
        .groupBy(expr("segment AS sold"), expr("coalesce(current, segment) AS current"))
        .agg(money_sum("net_sales").alias("net"))
    )
    unpivot_expr = "stack(2, sold, true, current, false) AS (segment, as_sold)"
    return (
        segment_transitions.selectExpr(unpivot_expr, "sold != current AS moved", "net")
        .groupBy("segment")
        .agg(
            money_sum("net", "as_sold").alias("net_as_sold"),
            money_sum("net", "NOT as_sold").alias("net_as_current"),
            money_sum("net", "moved AND NOT as_sold").alias("net_moved_in"),
            money_sum("net", "moved AND as_sold").alias("net_moved_out"),
        )
    )
