"""Approximate aggregations using sketches. Tasks shuffle a few kilobytes per group instead of raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tillhouse.plans.rollups import BY_PRODUCT, product_totals, materialize_if_needed
from tillhouse.reports.star import join_sales_dimensions
from tillhouse.schema import FACT_SALES, Table, columns_of_type
from tillhouse.scratch import Scratch
from tillhouse.sources.warehouse import Snapshot, Warehouse, open_warehouse

_SKETCH_KEYS = ("month", "segment", "loyalty_tier")
BUYER_SKETCHES = Table(
    "monthly_buyer_sketches",
    {**columns_of_type("string", *_SKETCH_KEYS), "buyers": "binary"},
)

# 2**14 registers: 8 kB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def _buyer_sketch() -> Column:
    # Hash the ID first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("customer_id"), _HLL_BITS).alias("buyers")


def distinct_buyers() -> Column:
    """Merge a group's ``buyers`` HyperLogLog (HLL) sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg("buyers"))


def monthly_buyer_sketches(snapshot: Snapshot) -> DataFrame:
    """Return buyer sketches by month, segment and tier, merging stored sketches with newly appended facts."""
    if snapshot.is_up_to_date(BUYER_SKETCHES):
        return snapshot.read(BUYER_SKETCHES)
    new_facts = snapshot.read(FACT_SALES, after=snapshot.covered_by(BUYER_SKETCHES))
    month_expr = "date_format(full_date, 'yyyy-MM') AS month"
    sales = join_sales_dimensions(
        snapshot,
        new_facts,
        day=[month_expr],
        version=["customer_id", "segment", "loyalty_tier"],
    )
    sketches = (
        sales.groupBy(*_SKETCH_KEYS)
        .agg(_buyer_sketch())
        .union(snapshot.read(BUYER_SKETCHES))
    )
    return sketches.groupBy(*_SKETCH_KEYS).agg(hll_union_agg("buyers").alias("buyers"))


def refresh_buyer_sketches(warehouse: Warehouse) -> None:
    """Materialize the monthly sketches so any range of months can be queried without scanning the fact table."""
    transaction = warehouse.begin(must_exist=True)
    if not transaction.is_up_to_date(BUYER_SKETCHES):
        transaction.replace_summary(BUYER_SKETCHES, monthly_buyer_sketches(transaction))
        transaction.commit()


def segment_buyers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate distinct buyers by segment and tier, per month and across all months (period 'all')."""
    snapshot = open_warehouse(spark, warehouse_dir)
    sketches = monthly_buyer_sketches(snapshot)
    if not snapshot.is_up_to_date(BUYER_SKETCHES):
        sketches = Scratch(spark).keep(sketches)
    return (
        sketches.withColumn("period", expr("explode(array(month, 'all'))"))
        .groupBy("period", "segment", "loyalty_tier")
        .agg(distinct_buyers().alias("customers"))
    )


def rolling_buyers(
    spark: SparkSession, warehouse_dir: str, window_days: int = 28
) -> DataFrame:
    """Estimate distinct buyers per region over the trailing ``window_days`` days, for every trading day."""
    snapshot = open_warehouse(spark, warehouse_dir)
    return (
        join_sales_dimensions(
            snapshot,
            day=["full_date AS day"],
            store=["region"],
            version=["customer_id"],
        )
        .groupBy("day", "region")
        .agg(_buyer_sketch())
        .withColumn("days_later", expr(f"explode(sequence(0, {window_days - 1}))"))
        .withColumn("full_date", date_add("day", "days_later"))
        .join(snapshot.dates, "full_date", "left_semi")
        .groupBy("full_date", "region")
        .agg(distinct_buyers().alias("active_customers"))
    )


def sale_value_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net sale value for each loyalty tier."""
    return (
        join_sales_dimensions(
            open_warehouse(spark, warehouse_dir), version=["loyalty_tier"]
        )
        .groupBy("loyalty_tier")
        .agg(
            count("*").alias("transactions"),
            percentile_approx("net_sales", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "loyalty_tier",
            "transactions",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def heavy_sellers(
    spark: SparkSession, warehouse_dir: str, share_denominator: int = 200
) -> DataFrame:
    """Return the heavy hitters: products that account for at least ``1 / share_denominator`` of all transactions.

    Counts are exact: the product rollup already contains them, so a sketch would save no work.
    """
    snapshot = open_warehouse(spark, warehouse_dir)
    products = materialize_if_needed(
        product_totals(snapshot).select("product_id", "product_name", "transactions"),
        snapshot,
        BY_PRODUCT,
    )
    is_heavy_hitter = (
        col("transactions") * share_denominator
        >= products.agg(F.sum("transactions")).scalar()
    )
    return products.filter(is_heavy_hitter)
