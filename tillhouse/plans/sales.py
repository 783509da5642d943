"""Sales ingestion steps shared by drop files, store uploads and streams."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.facts import (
    deduplicate_new_sales,
    find_missing_dates,
    with_measures,
)
from tillhouse.operators.keys import LoadOrderKeyGenerator
from tillhouse.operators.validation import (
    Dimensions,
    validate_sales,
    rejected,
    filter_valid_sales,
)
from tillhouse.plans.seen import find_candidate_duplicate_ids
from tillhouse.schema import DIM_DATE, FACT_SALES, REJECTIONS, Table, columns_of_type
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Snapshot, Transaction

# Fact table schema plus the lineage columns written by loads. These columns are null for imported facts.
LOADED_FACTS = Table(
    FACT_SALES.name,
    {
        **FACT_SALES.columns,
        **columns_of_type(
            "string", "store_id", "product_id", "customer_id", "file_name"
        ),
        "customer_start": "date",
        "line_no": "bigint",
    },
)


class LoadedSales(NamedTuple):
    """Result of a sales load: all input rows and the facts and rejections written, with source file and line."""

    judged: DataFrame
    facts: DataFrame
    rejections: DataFrame

    @property
    def tallies(self) -> list[DataFrame]:
        """Increments for the ledger's loaded and rejected counts. Dropped duplicates count toward neither."""
        return [
            self.facts.selectExpr("file_name", "1L AS rows_loaded"),
            self.rejections.selectExpr("file_name", "1L AS rows_rejected"),
        ]


def read_dimensions(snapshot: Snapshot) -> Dimensions:
    """Read the store, product and customer dimensions used to validate sales."""
    return Dimensions.of_tables(snapshot.stores, snapshot.products, snapshot.customers)


def validate_and_materialize(
    sales: DataFrame, dimensions: Dimensions, scratch: Scratch
) -> DataFrame:
    """Validate sales and materialize the result so that downstream steps do not repeat the lookups."""
    return scratch.keep(validate_sales(sales, dimensions, scratch))


def append_facts(
    transaction: Transaction,
    validated: DataFrame,
    key_generator: LoadOrderKeyGenerator,
    scratch: Scratch,
) -> DataFrame:
    """Append the first valid record for each transaction id not already in the fact table.

    Each part file is sorted in load order. This clusters rows by date, reducing file size and enabling data skipping.
    """
    sales = filter_valid_sales(validated).drop("reason")
    new_sales = deduplicate_new_sales(
        sales,
        find_candidate_duplicate_ids(transaction, FACT_SALES, sales, scratch),
        scratch,
    )
    with_keys = key_generator.number(
        new_sales, FACT_SALES.key, transaction.last_key(FACT_SALES)
    )
    facts = with_measures(with_keys.sortWithinPartitions(FACT_SALES.key)).withColumn(
        "loaded_at", transaction.stamp
    )
    return transaction.append(FACT_SALES, facts.select(*LOADED_FACTS.columns))


def append_rejections(
    transaction: Transaction, validated: DataFrame, key_generator: LoadOrderKeyGenerator
) -> DataFrame:
    """Append invalid sales to the rejections table, assigning increasing ids in load order."""
    with_keys = key_generator.number(
        rejected(validated), REJECTIONS.key, transaction.last_key(REJECTIONS)
    )
    return transaction.append(
        REJECTIONS, with_keys.withColumn("rejected_at", transaction.stamp)
    )


def extend_dates(transaction: Transaction, validated: DataFrame) -> DataFrame:
    """Add missing dates to the date dimension for all valid sales, including duplicates that produce no fact."""
    return transaction.append(
        DIM_DATE, find_missing_dates(filter_valid_sales(validated), transaction.dates)
    )


def load_sales(
    transaction: Transaction, sales: DataFrame, dimensions: Dimensions, scratch: Scratch
) -> LoadedSales:
    """Validate source rows and append the resulting facts, rejections and dates."""
    validated = validate_and_materialize(sales, dimensions, scratch)
    key_generator = LoadOrderKeyGenerator.of(validated, scratch)
    facts, rejections, _ = run_concurrently(
        transaction.spark,
        lambda: append_facts(transaction, validated, key_generator, scratch),
        lambda: append_rejections(transaction, validated, key_generator),
        lambda: extend_dates(transaction, validated),
    )
    return LoadedSales(validated, facts, rejections)
