"""Customer reports covering attribute changes, customer counts and customer value over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    trunc,
)

from tillhouse.functions.money import money_sum, safe_divide
from tillhouse.functions.parsing import is_missing, normalize_text
from tillhouse.operators.components import connected_components
from tillhouse.operators.dimension_rows import CUSTOMERS
from tillhouse.operators.history import (
    attribute_changes,
    build_history,
    current_versions,
)
from tillhouse.operators.lookup import HotKeys, lookup
from tillhouse.operators.scores import with_quantile_scores
from tillhouse.operators.timeline import resolve_overlapping_ranges
from tillhouse.reports.star import get_latest_date, join_sales_dimensions
from tillhouse.scratch import Scratch
from tillhouse.sources.archive import DropArchive
from tillhouse.sources.warehouse import open_warehouse

# Point-of-sale systems enter an email address in this domain when the customer does not provide one.
PLACEHOLDER_DOMAIN = ".invalid"


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every change to a tracked attribute in the drop's snapshots, with the old and new values."""
    return attribute_changes(
        build_history(
            CUSTOMERS.usable(DropArchive(spark, tables_dir).rows("customers"))
        )
    )


def current_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each customer's current version, version count and first-seen date."""
    return current_versions(open_warehouse(spark, warehouse_dir).customers)


def tier_migration(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count loyalty tier transitions and the distinct customers who made them, by month."""
    customer_window = (
        "OVER (PARTITION BY customer_id ORDER BY effective_start_date, customer_key)"
    )
    return (
        open_warehouse(spark, warehouse_dir)
        .customers.selectExpr(
            "customer_id",
            "trunc(effective_start_date, 'month') AS month_start",
            f"lag(loyalty_tier) {customer_window} AS from_tier",
            "loyalty_tier AS to_tier",
        )
        .filter("from_tier != to_tier")
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(
            count("*").alias("moves"), count_distinct("customer_id").alias("customers")
        )
    )


def base_by_month(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count customers by segment and tier on the last trading day of each month.

    To avoid one row per customer per month, each validity range emits +1 when it starts and -1 after it
    ends. The running sum of these daily deltas is then evaluated at each month end.
    """
    snapshot = open_warehouse(spark, warehouse_dir)
    group_cols = ["segment", "loyalty_tier"]
    daily_window = "OVER (PARTITION BY segment, loyalty_tier ORDER BY day)"
    month_ends = snapshot.dates.groupBy(trunc("full_date", "month")).agg(
        F.max("full_date").alias("as_of")
    )
    return (
        resolve_overlapping_ranges(snapshot.customers, *group_cols)
        .selectExpr(
            *group_cols,
            "stack(2, valid_from, 1, date_add(valid_to, 1), -1) AS (day, change)",
        )
        .groupBy(*group_cols, "day")
        .agg(F.sum("change").alias("change"))
        .selectExpr(
            *group_cols,
            "day",
            f"lead(day) {daily_window} AS next_day",
            f"sum(change) {daily_window} AS customers",
        )
        .filter("customers > 0")
        .withColumn("month_ends", month_ends.agg(collect_list("as_of")).scalar())
        .selectExpr(
            "explode(filter(month_ends, end -> end >= day AND end < next_day)) AS as_of",
            *group_cols,
            "customers",
        )
    )


def value_scores(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    snapshot = open_warehouse(spark, warehouse_dir)
    buyers = (
        join_sales_dimensions(snapshot, day=["full_date"], version=["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_bought"),
            count_distinct("full_date").alias("buying_days"),
            money_sum("net_sales").alias("net_sales"),
        )
        .withColumn("recency_days", datediff(get_latest_date(snapshot), "last_bought"))
        .select("customer_id", "recency_days", "buying_days", "net_sales")
    )
    measures = {
        "recency_score": "-recency_days",
        "frequency_score": "buying_days",
        "spend_score": "net_sales",
    }
    return with_quantile_scores(Scratch(spark).keep(buyers), measures)


def cohort_retention(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return monthly active buyers, net sales and retention rate for each cohort, by month of first purchase."""
    snapshot = open_warehouse(spark, warehouse_dir)
    return (
        join_sales_dimensions(
            snapshot,
            day=["trunc(full_date, 'month') AS month"],
            version=["customer_id"],
        )
        .groupBy("customer_id", "month")
        .agg(money_sum("net_sales").alias("net_sales"))
        .withColumn("cohort_month", expr("min(month) OVER (PARTITION BY customer_id)"))
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("customers"), money_sum("net_sales").alias("net_sales"))
        .withColumn(
            "retention",
            safe_divide("customers", "max(customers) OVER (PARTITION BY cohort_month)"),
        )
    )


def identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group customer IDs from the warehouse and the drop that are transitively linked by shared email addresses."""
    stored_customers = open_warehouse(spark, tables_dir).customers.select(
        "customer_id", "email"
    )
    incoming_customers = (
        DropArchive(spark, tables_dir).rows("customers").select("customer_id", "email")
    )
    return group_by_shared_email(
        stored_customers.union(incoming_customers).filter(~is_missing("customer_id")),
        Scratch(spark),
    )


def group_by_shared_email(customers: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``customer_id`` with the minimum ID and size of its connected component of shared emails."""
    email = normalize_text("email").alias("email")
    customer_emails = customers.select("customer_id", email).filter(
        f"email != '' AND NOT endswith(email, '{PLACEHOLDER_DOMAIN}')"
    )
    # Link customers that share an email to their minimum ID instead of creating an edge for every pair.
    id_bounds = customer_emails.groupBy("email").agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("last")
    )
    shared_emails = id_bounds.filter("a != last").drop("last")
    matches = lookup(
        customer_emails.distinct(),
        shared_emails,
        "email",
        spread_by=["customer_id"],
        hot_keys=HotKeys(customer_emails, ["email"]),
    )
    edges = matches.selectExpr("a", "customer_id AS b").filter("a != b")

    components = connected_components(edges, scratch).withColumnRenamed(
        "node", "customer_id"
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("size")
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(
            lookup(components, groups, "component", spread_by=["customer_id"]),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
