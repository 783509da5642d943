"""Data quality checks that validate a drop against the constraints a relational warehouse would enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.operators.dimension_rows import CUSTOMERS
from tillhouse.schema import LOAD_ORDER, SOURCE_FIELDS
from tillhouse.sources.archive import DropArchive
from tillhouse.sources.warehouse import open_warehouse

# Maximum length, in characters, of each string column when the warehouse is hosted in a relational database.
COLUMN_WIDTHS = {
    "store_id": 20,
    "store_name": 100,
    "city": 80,
    "state": 20,
    "region": 40,
    "product_id": 20,
    "product_name": 120,
    "category": 80,
    "brand": 80,
    "customer_id": 20,
    "first_name": 80,
    "last_name": 80,
    "email": 160,
    "segment": 60,
    "loyalty_tier": 40,
    "transaction_id": 40,
    "payment_method": 40,
}


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return key values that violate a uniqueness constraint, counting transactions already in the warehouse."""
    archive = DropArchive(spark, tables_dir)
    snapshots = CUSTOMERS.usable(archive.rows("customers"))
    checks = [
        ("store_id", archive.rows("stores"), "store_id"),
        ("product_id", archive.rows("products"), "product_id"),
        ("transaction_id", archive.rows("sales"), "transaction_id"),
        ("transaction_id", open_warehouse(spark, tables_dir).sales, "transaction_id"),
        (
            "customer_date",
            snapshots,
            "concat(customer_id, '|', string(effective_date))",
        ),
    ]
    key_dfs = (
        df.selectExpr(f"'{rule}' AS rule", f"{key_expr} AS key_value")
        for rule, df, key_expr in checks
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .filter("key_value != ''")
        .groupBy("rule", "key_value")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the null, empty and space-only values in each source column, scanning each table once."""
    archive = DropArchive(spark, tables_dir)

    def profile_table(kind: str, fields: tuple[str, ...]) -> DataFrame:
        count_exprs = ", ".join(
            f"""struct('{name}' AS column_name, count(*) AS total_rows, count_if({name} IS NULL) AS null_rows,
                       count_if({name} = '') AS empty_rows,
                       count_if({name} != '' AND trim({name}) = '') AS blank_rows)"""
            for name in fields
        )
        totals = archive.rows(kind).selectExpr(f"array({count_exprs}) AS counts")
        return totals.selectExpr(f"'raw_{kind}' AS table_name", "inline(counts)")

    return reduce(
        DataFrame.union,
        (profile_table(kind, fields) for kind, fields in SOURCE_FIELDS.items()),
    )


def overlong_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find source values that exceed the maximum length of their database column."""
    archive = DropArchive(spark, tables_dir)

    def find_length_violations(kind: str, fields: tuple[str, ...]) -> DataFrame:
        widths = {name: COLUMN_WIDTHS[name] for name in fields if name in COLUMN_WIDTHS}
        stack_args = ", ".join(
            f"'{name}', length({name}), {width}" for name, width in widths.items()
        )
        return (
            archive.rows(kind)
            .filter(
                " OR ".join(
                    f"octet_length({name}) > {width}" for name, width in widths.items()
                )
            )
            .selectExpr(
                f"'raw_{kind}' AS table_name",
                *LOAD_ORDER,
                f"stack({len(widths)}, {stack_args}) AS (column_name, text_length, max_length)",
            )
            .filter("text_length > max_length")
        )

    return reduce(
        DataFrame.union,
        (
            find_length_violations(kind, fields)
            for kind, fields in SOURCE_FIELDS.items()
        ),
    )
