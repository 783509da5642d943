"""Reports on data that a load silently skips or overwrites, for manual review."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.parsing import is_missing, normalize_text
from tillhouse.operators.dedup import first_per
from tillhouse.operators.dimension_rows import (
    CUSTOMERS,
    PRODUCTS,
    STORES,
    DimensionSource,
)
from tillhouse.operators.lookup import lookup
from tillhouse.operators.upsert import get_latest_records
from tillhouse.plans.seen import find_candidate_duplicate_ids
from tillhouse.schema import FACT_SALES, LOAD_ORDER
from tillhouse.scratch import Scratch
from tillhouse.sources.archive import DropArchive
from tillhouse.sources.warehouse import open_warehouse


def skipped_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return transactions that will never load because their file name is already in the ledger.

    Transactions already in the warehouse or in a pending file are excluded. The rest are deduplicated
    to their first occurrence. To load them, resend the file under a new name.
    """
    archive = DropArchive(spark, tables_dir)
    warehouse = open_warehouse(spark, tables_dir)
    sales = (
        archive.rows("sales")
        .filter(~is_missing("transaction_id"))
        .select(*LOAD_ORDER, "transaction_id")
    )
    skipped = lookup(
        sales,
        warehouse.ledger.select("file_name"),
        "file_name",
        "left_semi",
        spread_by=LOAD_ORDER,
    )
    pending_ids = archive.rows("sales", warehouse.ledger).select("transaction_id")
    excluded_ids = find_candidate_duplicate_ids(
        warehouse, FACT_SALES, skipped, Scratch(spark)
    ).union(pending_ids)
    return first_per(skipped, "transaction_id", unless_in=excluded_ids)


def misspelled_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return unknown IDs in pending sales that match exactly one known ID, ignoring case and surrounding spaces.

    These sales are permanently rejected. The report shows which IDs to fix upstream and how many rows are affected.
    """
    archive = DropArchive(spark, tables_dir)
    warehouse = open_warehouse(spark, tables_dir)
    sales = archive.rows("sales", warehouse.ledger)

    def find_normalized_matches(source: DimensionSource) -> DataFrame:
        key_col = source.natural_key
        incoming = source.usable(archive.rows(source.kind, warehouse.ledger))
        # Keep normalized IDs with exactly one known spelling, so any other spelling must be an unknown ID.
        known_ids = (
            incoming.select(key_col)
            .union(warehouse.read(source.table).select(key_col))
            .groupBy(normalize_text(key_col).alias("loose_id"))
            .agg(
                F.min(key_col).alias("known_id"), F.max(key_col).alias("last_spelling")
            )
            .filter("known_id = last_spelling")
        )
        return (
            sales.filter(~is_missing(key_col))
            .groupBy(col(key_col).alias("written_id"))
            .count()
            .join(known_ids, normalize_text("written_id") == col("loose_id"))
            .filter("written_id != known_id")
            .selectExpr(
                f"'{key_col}' AS field", "written_id", "known_id", "count AS sale_rows"
            )
        )

    return reduce(
        DataFrame.union, map(find_normalized_matches, (STORES, PRODUCTS, CUSTOMERS))
    )


def overwritten_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the store and product attributes that the next load will overwrite (SCD Type 1, no history)."""
    archive = DropArchive(spark, tables_dir)
    warehouse = open_warehouse(spark, tables_dir)

    def find_changed_attributes(source: DimensionSource) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', string(old.{name}), string(new.{name})"
            for name in source.attributes
        )
        return (
            warehouse.read(source.table)
            .alias("old")
            .join(
                get_latest_records(source, archive.rows(source.kind)).alias("new"),
                source.natural_key,
            )
            .selectExpr(
                f"'{source.table.name}' AS table_name",
                f"{source.natural_key} AS id",
                f"stack({len(source.attributes)}, {stack_args}) AS (attribute, old_value, new_value)",
            )
            .filter("old_value != new_value")
        )

    return find_changed_attributes(STORES).union(find_changed_attributes(PRODUCTS))
