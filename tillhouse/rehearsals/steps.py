"""Dry runs of individual load steps. Each uses only the stored tables that the step needs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.dimension_rows import (
    CUSTOMERS,
    PRODUCTS,
    STORES,
    DimensionSource,
)
from tillhouse.operators.facts import NATURAL_FACT_COLUMNS
from tillhouse.operators.keys import LoadOrderKeyGenerator
from tillhouse.operators.validation import validate_sales
from tillhouse.plans.dimensions import (
    merge_customers,
    log_quarantined_rows,
    upsert_dimension,
)
from tillhouse.plans.sales import (
    append_facts,
    append_rejections,
    extend_dates,
    validate_and_materialize,
    read_dimensions,
)
from tillhouse.rehearsals.sandbox import Sandbox, rehearsal
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    LEDGER,
    LOAD_ORDER,
    REJECTIONS,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Transaction

_VALIDATION_TABLES = (DIM_STORE, DIM_PRODUCT, DIM_CUSTOMER, LEDGER)


def store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the store file and return the dimension with each store's existing key and outcome."""
    with rehearsal(spark, tables_dir) as sandbox:
        return _run_upsert(sandbox.adopt(DIM_STORE), STORES)


def product_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the product file and return the dimension with each product's existing key and outcome."""
    with rehearsal(spark, tables_dir) as sandbox:
        return _run_upsert(sandbox.adopt(DIM_PRODUCT), PRODUCTS)


def history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from the drop's snapshots alone."""
    with rehearsal(spark, tables_dir) as sandbox:
        return _run_dimension_step(sandbox, CUSTOMERS, merge_customers).drop(
            "stored_key"
        )


def history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge pending snapshots into the existing customer history. New versions have a null ``stored_key``."""
    with rehearsal(spark, tables_dir) as sandbox:
        return _run_dimension_step(
            sandbox.adopt(DIM_CUSTOMER, LEDGER), CUSTOMERS, merge_customers
        )


def fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the drop into an empty warehouse and return the facts with their natural keys."""
    with rehearsal(spark, tables_dir) as sandbox:
        facts = _run_fact_append(sandbox)
    return facts.select(*NATURAL_FACT_COLUMNS)


def fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the facts that pending files append to the existing fact table, with their natural keys."""
    with rehearsal(spark, tables_dir) as sandbox:
        facts = _run_fact_append(sandbox.adopt(*_VALIDATION_TABLES, FACT_SALES))
    return facts.select(*NATURAL_FACT_COLUMNS)


def fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each appended fact's surrogate key, source file and line number."""
    with rehearsal(spark, tables_dir) as sandbox:
        facts = _run_fact_append(sandbox.adopt(*_VALIDATION_TABLES, FACT_SALES))
    return facts.select("transaction_id", *LOAD_ORDER, "sales_key")


def rejections_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rejected rows from pending sales files, with their rejection reasons."""
    with rehearsal(spark, tables_dir) as sandbox:
        transaction, sales, key_generator = _prepare_sales_load(
            sandbox.adopt(*_VALIDATION_TABLES)
        )
        rejections = append_rejections(
            transaction,
            validate_sales(sales, read_dimensions(transaction)),
            key_generator,
        )
        transaction.commit()
    return rejections.drop(REJECTIONS.key, "rejected_at")


def dates_extend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the date dimension rows added for valid sales in pending files."""
    with rehearsal(spark, tables_dir) as sandbox:
        transaction = sandbox.adopt(*_VALIDATION_TABLES, DIM_DATE).apply_dimensions()
        validated_sales = validate_sales(
            sandbox.archive.rows("sales", transaction.ledger),
            read_dimensions(transaction),
        )
        dates = extend_dates(transaction, validated_sales)
        transaction.commit()
    return dates


def _run_upsert(sandbox: Sandbox, source: DimensionSource) -> DataFrame:
    return _run_dimension_step(
        sandbox,
        source,
        lambda transaction, rows: upsert_dimension(transaction, source, rows),
    )


def _run_dimension_step(
    sandbox: Sandbox,
    source: DimensionSource,
    step: Callable[[Transaction, DataFrame], DataFrame],
) -> DataFrame:
    transaction = sandbox.warehouse.begin()
    rows = sandbox.archive.rows(source.kind, transaction.ledger)
    dimension, _ = run_concurrently(
        sandbox.spark,
        lambda: step(transaction, rows),
        lambda: log_quarantined_rows(transaction, {source: rows}),
    )
    transaction.commit()
    return dimension.drop(source.table.key)


def _prepare_sales_load(
    sandbox: Sandbox,
) -> tuple[Transaction, DataFrame, LoadOrderKeyGenerator]:
    sales = sandbox.archive.rows("sales", sandbox.warehouse.snapshot().ledger)
    transaction, key_generator = run_concurrently(
        sandbox.spark,
        sandbox.apply_dimensions,
        lambda: LoadOrderKeyGenerator.of(sales, sandbox.scratch),
    )
    return transaction, sales, key_generator


def _run_fact_append(sandbox: Sandbox) -> DataFrame:
    transaction, sales, key_generator = _prepare_sales_load(sandbox)
    validated_sales = validate_and_materialize(
        sales, read_dimensions(transaction), sandbox.scratch
    )
    facts = append_facts(transaction, validated_sales, key_generator, sandbox.scratch)
    transaction.commit()
    return facts
