"""Demand models: store baselines, demand forecasting, price elasticity and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    sequence,
    when,
)

from tillhouse.functions.money import safe_divide
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.lookup import lookup
from tillhouse.plans.rollups import aggregate_totals, store_day_totals
from tillhouse.reports.star import get_latest_date, join_sales_dimensions
from tillhouse.scratch import Scratch
from tillhouse.sources.warehouse import open_warehouse

# The placeholder customer ID that tills record for anonymous sales.
WALK_IN_ACCOUNT = "CU000000000"

MIN_PRICE_OBSERVATIONS = 30

# Half-lives, in days, of the forecast's exponential weights. The chain-wide level can change quickly;
# the mix across regions, categories and weekdays is more stable but noisier, so it uses a longer half-life.
_LEVEL_HALF_LIFE = 42
_MIX_HALF_LIFE = 182


def store_day_baseline(
    spark: SparkSession, warehouse_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate the expected transactions per store and day from store totals and daily totals.

    Uses iterative proportional fitting over the store-days that have sales. A ``lift`` far from 1 indicates
    an anomaly. Window partitions hold the daily aggregates of one store or one date, never raw fact rows.
    """
    store_days = aggregate_totals(
        store_day_totals(open_warehouse(spark, warehouse_dir)), "store_id", "full_date"
    )
    base_columns = ["store_id", "full_date", "transactions"]
    store_days = store_days.selectExpr(*base_columns, "1D AS expected")
    for partition_key in ["store_id", "full_date"] * iterations:
        window = f"OVER (PARTITION BY {partition_key})"
        store_days = store_days.selectExpr(
            *base_columns,
            f"expected * sum(transactions) {window} / sum(expected) {window} AS expected",
        )
    return store_days.withColumn("lift", safe_divide("transactions", "expected"))


def demand_forecast(
    spark: SparkSession, warehouse_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily units per region and category for the last ``horizon_days`` days, using earlier sales.

    The forecast is the product of the chain-wide daily level, the weekday factor and the series' share of
    chain sales. All three are exponentially weighted averages. Actual units are included for backtesting.
    """
    star = open_warehouse(spark, warehouse_dir)
    scratch = Scratch(spark)
    series_keys = ["region", "category"]
    age = (datediff(get_latest_date(star), "full_date") - horizon_days).alias("age")
    daily_units = scratch.keep(
        join_sales_dimensions(
            star, day=["full_date"], store=["region"], product=["category"]
        )
        .groupBy(*series_keys, "full_date")
        .agg(F.sum("quantity").alias("units"))
        .select("*", age)
    )
    history = daily_units.filter("age >= 0").selectExpr(
        *series_keys,
        "age",
        "date_add(full_date, age) AS cutoff",
        "dayofweek(full_date) AS weekday",
        "greatest(units, 0) AS units",
        f"pow(0.5, age / {_MIX_HALF_LIFE}) AS weight",
    )
    shares = history.groupBy(*series_keys, "cutoff").agg(
        expr("sum(weight * units) AS own")
    )
    shares = shares.withColumn(
        "chain", history.agg(expr("sum(weight * units)")).scalar()
    )
    forecast_dates = sequence(date_add("cutoff", 1), date_add("cutoff", horizon_days))
    return (
        shares.withColumn("full_date", explode(forecast_dates))
        .join(star.dates, "full_date", "left_semi")
        .withColumn("by_weekday", _forecast_chain_units(history).scalar())
        .join(daily_units, [*series_keys, "full_date"], "left")
        .selectExpr(
            *series_keys,
            "full_date",
            "coalesce(units, 0) AS actual_units",
            """coalesce(by_weekday.level * coalesce(by_weekday.factors[dayofweek(full_date)], 1)
                        * try_divide(own, chain), 0D) AS forecast_units""",
        )
    )


def _forecast_chain_units(history: DataFrame) -> DataFrame:
    """Return one row with the chain's average units per trading day and a seasonal factor for each weekday."""
    daily_totals = history.groupBy("age", "weekday", "weight").agg(
        F.sum("units").alias("units")
    )
    weekday_averages = (
        daily_totals.withColumn("recent", expr(f"pow(0.5, age / {_LEVEL_HALF_LIFE})"))
        .groupBy("weekday")
        .agg(
            safe_divide("sum(weight * units)", "sum(weight)").alias("usual"),
            safe_divide("sum(recent * units)", "sum(recent)").alias("lately"),
        )
    )
    return weekday_averages.selectExpr(
        "avg(lately) AS level",
        "avg(usual) AS mean",
        "map_from_entries(collect_list(struct(weekday, usual))) AS usual",
    ).selectExpr(
        "struct(level, transform_values(usual, (weekday, units) -> try_divide(units, mean)) AS factors)"
    )


def price_elasticity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Fit a least-squares regression of log quantity on log(price / list price) for each category.

    The list price only shifts a product's log prices by a constant, so facts are pre-aggregated to means and
    central moments per product before the join, then pooled by category.
    """
    star = open_warehouse(spark, warehouse_dir)
    product_stats = (
        star.sales.filter("quantity > 0 AND unit_price > 0")
        .selectExpr(
            "product_key", "double(unit_price * 100) AS cents", "ln(quantity) AS y"
        )
        .groupBy("product_key")
        .agg(
            expr("count(*) AS n"),
            expr("avg(ln(cents)) AS log_cents"),
            expr("avg(y) AS y"),
            expr("var_pop(ln(cents)) AS xx"),
            expr("covar_pop(ln(cents), y) AS xy"),
            *(
                expr(f"{agg_func}({name}) AS {agg_func}_{name}")
                for name in ("cents", "y")
                for agg_func in ("min", "max")
            ),
        )
        .join(star.products.filter("current_price > 0"), "product_key")
        .withColumn("list_cents", expr("double(current_price * 100)"))
        .withColumn("x", expr("log_cents - ln(list_cents)"))
    )
    can_fit = f"""sum(n) >= {MIN_PRICE_OBSERVATIONS} AND min(min_y) < max(max_y)
                  AND min(min_cents / list_cents) < max(max_cents / list_cents)"""
    moment_terms = {"x": "x", "y": "y", "xx": "xx + x * x", "xy": "xy + x * y"}
    return (
        product_stats.groupBy("category")
        .agg(
            F.sum("n").alias("observations"),
            expr(can_fit).alias("can_fit"),
            *(
                expr(f"sum(n * ({term})) / sum(n) AS {name}")
                for name, term in moment_terms.items()
            ),
        )
        .withColumn(
            "elasticity", when(col("can_fit"), safe_divide("xy - x * y", "xx - x * x"))
        )
        .selectExpr(
            "category", "observations", "elasticity", "y - elasticity * x AS intercept"
        )
    )


def bought_together(
    spark: SparkSession,
    warehouse_dir: str,
    min_visits: int = 3,
    support_denominator: int = 10_000,
) -> DataFrame:
    """Find product itemsets with at least ``min_visits`` visits and support of at least ``1 / support_denominator``.

    A visit is the basket of one identified customer at one store on one day.
    """
    scratch = Scratch(spark)
    visit_keys = ["customer_id", "store_key", "date_key"]
    sales = join_sales_dimensions(
        open_warehouse(spark, warehouse_dir),
        product=["product_id"],
        version=["customer_id"],
    )
    sales = sales.filter(f"quantity > 0 AND customer_id != '{WALK_IN_ACCOUNT}'")
    purchases = scratch.keep(sales.select(*visit_keys, "product_id").distinct())
    visit_count = purchases.select(*visit_keys).distinct().count()
    min_support_count = max(min_visits, -(-visit_count // support_denominator))
    # An itemset is no more frequent than its rarest product. Pruning infrequent products bounds the basket size.
    frequent_products = (
        purchases.groupBy("product_id").count().filter(f"count >= {min_support_count}")
    )
    pruned_purchases = lookup(
        purchases, frequent_products, "product_id", "left_semi", spread_by=visit_keys
    )
    baskets = scratch.keep(
        pruned_purchases.groupBy(*visit_keys)
        .agg(collect_list("product_id").alias("items"))
        .select("items")
    )
    return frequent_itemsets(baskets, min_support_count, scratch).selectExpr(
        "items AS product_ids",
        "size(items) AS set_size",
        "freq AS visits",
        f"try_divide(freq, {visit_count}D) AS support",
    )
