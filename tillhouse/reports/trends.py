"""Sales trend reports by date and region, all built on the small store-day rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr

from tillhouse.functions.money import money_sum, safe_divide
from tillhouse.plans import marts
from tillhouse.plans.marts import SALES_TRENDS
from tillhouse.plans.rollups import (
    BY_STORE_DAY,
    aggregate_totals,
    read_rollup,
    store_day_totals,
)
from tillhouse.reports.star import get_latest_date
from tillhouse.sources.warehouse import open_warehouse


def _read_store_day_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return store_day_totals(open_warehouse(spark, warehouse_dir))


def sales_trends(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return units, net sales and margin, grouped and sorted by date and region."""
    return SALES_TRENDS.sort(marts.sales_trends(open_warehouse(spark, warehouse_dir)))


def daily_net_and_margin(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return net sales, margin and margin rate for each day with sales."""
    daily_totals = aggregate_totals(
        _read_store_day_totals(spark, warehouse_dir), "full_date"
    )
    margin_rate = safe_divide("gross_margin", "net_sales").alias("margin_rate")
    return daily_totals.select("full_date", "net_sales", "gross_margin", margin_rate)


def region_units(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each region's count of stores with sales, units sold and share of total units."""
    return (
        _read_store_day_totals(spark, warehouse_dir)
        .groupBy("region")
        .agg(
            count_distinct("store_key").alias("stores"),
            F.sum("units_sold").alias("units_sold"),
        )
        .withColumn("unit_share", safe_divide("units_sold", "sum(units_sold) OVER ()"))
    )


def total_cards(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return one row of grand totals for the trends report: transactions, net sales and margin."""
    return aggregate_totals(_read_store_day_totals(spark, warehouse_dir)).drop(
        "units_sold"
    )


def region_contributions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each region's share of daily net sales and its rank for that day."""
    return aggregate_totals(
        _read_store_day_totals(spark, warehouse_dir), "full_date", "region"
    ).select(
        "full_date",
        "region",
        "net_sales",
        safe_divide("net_sales", "sum(net_sales) OVER (PARTITION BY full_date)").alias(
            "day_share"
        ),
        expr(
            "rank() OVER (PARTITION BY full_date ORDER BY net_sales DESC) AS day_rank"
        ),
    )


def margin_against_revenue(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the correlation and regression slope of daily margin on daily net sales for each region."""
    both_have_variance = (
        "min(net_sales) < max(net_sales) AND min(gross_margin) < max(gross_margin)"
    )
    covariance = (
        f"CASE WHEN {both_have_variance} THEN covar_pop(net_sales, gross_margin) END"
    )
    return (
        aggregate_totals(
            _read_store_day_totals(spark, warehouse_dir), "full_date", "region"
        )
        .groupBy("region")
        .agg(
            count("*").alias("days"),
            safe_divide(
                covariance, "stddev_pop(net_sales) * stddev_pop(gross_margin)"
            ).alias("correlation"),
            safe_divide(covariance, "var_pop(net_sales)").alias("margin_per_net"),
        )
    )


def region_review(
    spark: SparkSession, warehouse_dir: str, period_days: int = 28
) -> DataFrame:
    """Compare each region's latest period with the previous one, and flag regions whose net sales fell."""
    warehouse = open_warehouse(spark, warehouse_dir)
    is_recent = f"days_ago < {period_days}"
    days_ago = datediff(get_latest_date(warehouse), "full_date")
    # This lower bound is pushed down to the fact scan, which can then skip row groups for earlier dates.
    min_date_key = (
        warehouse.dates.filter(days_ago < 2 * period_days)
        .agg(F.min("date_key"))
        .scalar()
    )
    return (
        store_day_totals(warehouse)
        .filter(col("date_key") >= min_date_key)
        .withColumn("days_ago", days_ago)
        .filter(f"days_ago < {2 * period_days}")
        .groupBy("region")
        .agg(
            money_sum("net_sales", is_recent).alias("net_recent"),
            money_sum("net_sales", f"NOT {is_recent}").alias("net_earlier"),
            money_sum("gross_margin", is_recent).alias("margin_recent"),
        )
        .select(
            "region",
            "net_recent",
            "net_earlier",
            safe_divide("net_recent - net_earlier", "greatest(net_earlier, 0)").alias(
                "growth"
            ),
            safe_divide("margin_recent", "net_recent").alias("margin_rate_recent"),
            expr("net_recent < net_earlier AS needs_review"),
        )
    )


def calendar_drilldown(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return totals and trading days by year, quarter and month. Finer-grained columns are null in subtotal rows."""
    warehouse = open_warehouse(spark, warehouse_dir)
    levels = ["year", "quarter", "month"]
    return (
        read_rollup(warehouse, BY_STORE_DAY)
        .join(warehouse.dates, "date_key")
        .groupingSets([levels[:1], levels[:2], levels], *levels)
        .agg(
            count_distinct("full_date").alias("trading_days"),
            F.sum("units_sold").alias("units_sold"),
            money_sum("net_sales").alias("net_sales"),
            money_sum("gross_margin").alias("gross_margin"),
        )
    )
