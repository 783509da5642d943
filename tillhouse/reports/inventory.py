"""Product and category sales reports for inventory and pricing analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr

from tillhouse.functions.money import money_sum, safe_divide
from tillhouse.plans.marts import INVENTORY_ANALYSIS, inventory_analysis
from tillhouse.plans.rollups import (
    BY_PRODUCT,
    aggregate_totals,
    facts_to_totals,
    product_totals,
    materialize_if_needed,
)
from tillhouse.reports.star import get_latest_date, join_sales_dimensions
from tillhouse.sources.warehouse import open_warehouse

_ORDER_BY_UNITS_DESC = "ORDER BY units_sold DESC, product_name"


def _totals_by_product_name(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    warehouse = open_warehouse(spark, warehouse_dir)
    return materialize_if_needed(inventory_analysis(warehouse), warehouse, BY_PRODUCT)


def product_performance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return units, net sales and margin by category and product name, sorted by units sold descending."""
    return INVENTORY_ANALYSIS.sort(
        inventory_analysis(open_warehouse(spark, warehouse_dir))
    )


def slicer_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return a cube of sales totals by region and category. Null marks a total across that dimension."""
    sales = join_sales_dimensions(
        open_warehouse(spark, warehouse_dir), store=["region"], product=["category"]
    )
    return (
        aggregate_totals(facts_to_totals(sales), "region", "category")
        .cube("region", "category")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            money_sum("net_sales").alias("net_sales"),
            money_sum("gross_margin").alias("gross_margin"),
        )
    )


def top_products(spark: SparkSession, warehouse_dir: str, size: int = 20) -> DataFrame:
    """Return the top ``size`` product names by units sold."""
    totals_by_name = aggregate_totals(
        product_totals(open_warehouse(spark, warehouse_dir)), "product_name"
    )
    top_n = totals_by_name.orderBy(desc("units_sold"), "product_name").limit(size)
    return top_n.selectExpr(
        f"row_number() OVER ({_ORDER_BY_UNITS_DESC}) AS position",
        "product_name",
        "units_sold",
        "net_sales",
    )


def top_products_by_category(
    spark: SparkSession, warehouse_dir: str, size: int = 10
) -> DataFrame:
    """Return each category's top ``size`` product names by units sold, with their share of category units."""
    totals_by_name = _totals_by_product_name(spark, warehouse_dir)
    # Spark pushes the rank limit below the shuffle only if the window has no aggregates, so join the totals instead.
    category_totals = totals_by_name.groupBy("category").agg(
        F.sum("units_sold").alias("category_units")
    )
    return (
        totals_by_name.withColumn(
            "position",
            expr(f"row_number() OVER (PARTITION BY category {_ORDER_BY_UNITS_DESC})"),
        )
        .filter(col("position") <= size)
        .join(category_totals, "category")
        .withColumn("unit_share", safe_divide("units_sold", "category_units"))
        .select("category", "position", "product_name", "units_sold", "unit_share")
    )


def low_margin_sellers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return product names with above-average units sold and a margin rate below the overall rate."""
    totals_by_name = _totals_by_product_name(spark, warehouse_dir)
    grand_totals = totals_by_name.selectExpr(
        "struct(count(*) AS names, sum(units_sold) AS units, sum(net_sales) AS net, sum(gross_margin) AS margin)"
    )
    # Cross-multiply both comparisons so that division rounding cannot affect ties.
    return (
        totals_by_name.withColumn("overall", grand_totals.scalar())
        .filter("CAST(units_sold AS decimal(19)) * overall.names > overall.units")
        .filter(
            "net_sales > 0 AND overall.net > 0 AND gross_margin * overall.net < overall.margin * net_sales"
        )
        .select(
            *totals_by_name.columns,
            safe_divide("gross_margin", "net_sales").alias("margin_rate"),
        )
    )


def category_pricing(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return category totals with margin rate, discount rate and the count of negative-margin sales."""
    warehouse = open_warehouse(spark, warehouse_dir)
    money_cols = ("net_sales", "gross_margin", "discount_amount", "gross_sales")
    money_aggs = [money_sum(name).alias(name) for name in money_cols]
    return (
        warehouse.sales.groupBy("product_key")
        .agg(
            expr("sum(quantity) AS units"),
            expr("count_if(gross_margin < 0) AS losses"),
            *money_aggs,
        )
        .join(warehouse.products, "product_key")
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            F.sum("units").alias("units_sold"),
            F.sum("losses").alias("loss_sales"),
            *money_aggs,
        )
        .select(
            "category",
            "products",
            "units_sold",
            "net_sales",
            "gross_margin",
            safe_divide("gross_margin", "net_sales").alias("margin_rate"),
            safe_divide("discount_amount", "gross_sales").alias("discount_rate"),
            "loss_sales",
        )
    )


def stalled_products(
    spark: SparkSession, warehouse_dir: str, idle_days: int = 28
) -> DataFrame:
    """Return products with no sales in the latest ``idle_days`` days, including those that never sold."""
    warehouse = open_warehouse(spark, warehouse_dir)
    sales_by_product = (
        join_sales_dimensions(warehouse, day=["full_date"])
        .filter("quantity > 0")
        .groupBy("product_key")
        .agg(F.max("full_date").alias("last_sold"), F.sum("quantity").alias("units"))
    )
    return (
        warehouse.products.join(sales_by_product, "product_key", "left")
        .withColumn("idle_days", datediff(get_latest_date(warehouse), "last_sold"))
        .filter(f"idle_days IS NULL OR idle_days >= {idle_days}")
        .selectExpr(
            "product_id",
            "category",
            "last_sold",
            "idle_days",
            "coalesce(units, 0) AS units_sold",
        )
    )
