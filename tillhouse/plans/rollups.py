"""Fact table rollups that feed the marts and most reports.

A rollup aggregates facts by surrogate key. Facts and keys are immutable, so a stored rollup can be
refreshed incrementally. Names and regions are joined afterwards and always have their current values.
Aggregating before joining also avoids skew from high-volume stores or customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit

from tillhouse.functions.money import money_sum
from tillhouse.schema import FACT_SALES, MONEY_TOTAL, Table, columns_of_type
from tillhouse.scratch import Scratch
from tillhouse.sources.warehouse import Snapshot, Transaction

SALES_TOTALS = {
    "units_sold": "bigint",
    "net_sales": MONEY_TOTAL,
    "gross_margin": MONEY_TOTAL,
}
_ROLLUP_TOTALS = {"transactions": "bigint", **SALES_TOTALS}

BY_STORE_DAY = Table(
    "rollup_store_day",
    {**columns_of_type("bigint", "date_key", "store_key"), **_ROLLUP_TOTALS},
)
BY_VERSION = Table(
    "rollup_customer_version", {"customer_key": "bigint", **_ROLLUP_TOTALS}
)
BY_PRODUCT = Table("rollup_product", {"product_key": "bigint", **_ROLLUP_TOTALS})


def facts_to_totals(facts: DataFrame) -> DataFrame:
    """Add the per-row ``transactions`` and ``units_sold`` measures required by ``aggregate_totals``."""
    return facts.selectExpr("*", "1L AS transactions", "bigint(quantity) AS units_sold")


def aggregate_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum ``transactions``, ``units_sold``, ``net_sales`` and ``gross_margin`` by the given keys."""
    return totals.groupBy(*keys).agg(
        *(
            expr(f"CAST(coalesce(sum({name}), 0) AS {dtype}) AS {name}")
            for name, dtype in _ROLLUP_TOTALS.items()
        )
    )


def read_rollup(star: Snapshot, rollup: Table) -> DataFrame:
    """Return an up-to-date rollup by combining any stored totals with facts appended since the last refresh."""
    if star.is_up_to_date(rollup):
        return star.read(rollup)
    watermark = star.covered_by(rollup)
    totals = facts_to_totals(star.read(FACT_SALES, after=watermark))
    if watermark:
        totals = totals.select(*rollup.columns).union(star.read(rollup))
    return aggregate_totals(totals, *_grouping_keys(rollup))


def materialize_if_needed(
    totals: DataFrame, star: Snapshot, rollup: Table
) -> DataFrame:
    """Materialize totals derived from a stale rollup so that reusing them does not rescan the fact table."""
    return totals if star.is_up_to_date(rollup) else Scratch(star.spark).keep(totals)


def refresh_rollups(transaction: Transaction, *rollups: Table) -> None:
    """Incrementally refresh stale rollups. Rollups with the same watermark share one scan of the new facts."""
    stale = [rollup for rollup in rollups if not transaction.is_up_to_date(rollup)]
    for watermark in {transaction.covered_by(rollup) for rollup in stale}:
        rollup_group = [
            rollup for rollup in stale if transaction.covered_by(rollup) == watermark
        ]
        keys = list(
            dict.fromkeys(
                key for rollup in rollup_group for key in _grouping_keys(rollup)
            )
        )
        stack_args = ", ".join(
            ", ".join(
                [
                    f"'{rollup.name}'",
                    *(key if key in rollup.columns else "NULL" for key in keys),
                ]
            )
            for rollup in rollup_group
        )
        totals = facts_to_totals(
            transaction.read(FACT_SALES, after=watermark)
        ).selectExpr(
            f"stack({len(rollup_group)}, {stack_args}) AS (table_name, {', '.join(keys)})",
            *_ROLLUP_TOTALS,
        )
        for rollup in rollup_group:
            existing = transaction.read(rollup).withColumn(
                "table_name", lit(rollup.name)
            )
            totals = totals.unionByName(existing, allowMissingColumns=True)
        transaction.replace_summaries(
            rollup_group, aggregate_totals(totals, "table_name", *keys)
        )


def _grouping_keys(rollup: Table) -> list[str]:
    return [column for column in rollup.columns if column not in _ROLLUP_TOTALS]


def store_day_totals(star: Snapshot) -> DataFrame:
    """Return totals per store and day, with ``full_date``, ``store_id`` and ``region``."""
    with_date = read_rollup(star, BY_STORE_DAY).join(
        star.dates.select("date_key", "full_date"), "date_key"
    )
    return with_date.join(
        star.stores.select("store_key", "store_id", "region"), "store_key"
    )


def version_totals(star: Snapshot) -> DataFrame:
    """Return totals per customer version, with its attributes."""
    return read_rollup(star, BY_VERSION).join(star.customers, "customer_key")


def product_totals(star: Snapshot) -> DataFrame:
    """Return totals per product, with its attributes."""
    return read_rollup(star, BY_PRODUCT).join(star.products, "product_key")


def buyer_totals(star: Snapshot, *attributes: str) -> DataFrame:
    """Aggregate distinct ``customers``, ``transactions`` and ``net_sales`` by attributes at the time of sale."""
    return (
        version_totals(star)
        .groupBy(*attributes)
        .agg(
            count_distinct("customer_id").alias("customers"),
            F.sum("transactions").alias("transactions"),
            money_sum("net_sales").alias("net_sales"),
        )
    )
