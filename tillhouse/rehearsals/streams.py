"""Dry runs of the streaming jobs. Archived rows are replayed in micro-batches, with restarts in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.operators.dimension_rows import PRODUCTS
from tillhouse.operators.facts import NATURAL_FACT_COLUMNS
from tillhouse.operators.validation import Dimensions
from tillhouse.plans.sales import LOADED_FACTS, read_dimensions
from tillhouse.rehearsals.sandbox import Sandbox, rehearsal
from tillhouse.reports.intake import first_load_dimensions
from tillhouse.schema import DIM_PRODUCT
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.dimensions import (
    maintain_customer_history,
    upsert_dimension_stream,
)
from tillhouse.streaming.live_sales import LiveSalesProcessor
from tillhouse.streaming.replay import (
    StreamReplayer,
    assign_shuffled_batches,
    assign_batches_by_file,
)
from tillhouse.streaming.sales import (
    RUNNING_TRENDS,
    ingest_sales,
    monitor_rejects,
    compute_reject_rates,
    track_trends,
)


def _replay_in_file_order(sandbox: Sandbox, kind: str) -> StreamReplayer:
    rows = sandbox.archive.rows(kind)
    return StreamReplayer(
        rows, assign_batches_by_file(rows), sandbox.scratch.path(f"{kind}_replay")
    )


def _replay_out_of_order(sandbox: Sandbox, kind: str) -> StreamReplayer:
    return StreamReplayer(
        sandbox.archive.rows(kind),
        assign_shuffled_batches(),
        sandbox.scratch.path(f"{kind}_replay"),
    )


def _build_static_dimensions(sandbox: Sandbox) -> Dimensions:
    return first_load_dimensions(sandbox.archive).kept(sandbox.scratch)


def sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge dimensions into the existing warehouse, stream the sales files and return the appended facts."""
    with rehearsal(spark, tables_dir) as sandbox:
        transaction, sales_replayer = run_concurrently(
            spark,
            lambda: sandbox.adopt().apply_dimensions(),
            lambda: _replay_in_file_order(sandbox, "sales"),
        )
        transaction.commit()
        dimensions = read_dimensions(transaction).kept(sandbox.scratch)
        sales_replayer.play(
            lambda stream: ingest_sales(stream, sandbox.warehouse, dimensions)
        )
    return (
        sandbox.warehouse.snapshot()
        .rows_not_in(transaction, LOADED_FACTS)
        .select(*NATURAL_FACT_COLUMNS)
    )


def sales_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all sales files and return the running totals by day and region."""
    with rehearsal(spark, tables_dir) as sandbox:
        dimensions, sales_replayer = run_concurrently(
            spark,
            lambda: _build_static_dimensions(sandbox),
            lambda: _replay_in_file_order(sandbox, "sales"),
        )
        sales_replayer.play(
            lambda stream: track_trends(stream, sandbox.warehouse, dimensions)
        )
    return sandbox.warehouse.snapshot().read(RUNNING_TRENDS).drop("transactions")


def reject_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream sales rows out of order and return each file's reject rate and most common rejection reason."""
    with rehearsal(spark, tables_dir) as sandbox:
        dimensions, sales_replayer = run_concurrently(
            spark,
            lambda: _build_static_dimensions(sandbox),
            lambda: _replay_out_of_order(sandbox, "sales"),
        )
        sales_replayer.play(
            lambda stream: monitor_rejects(stream, sandbox.warehouse, dimensions)
        )
    return compute_reject_rates(sandbox.warehouse.snapshot())


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all customer snapshot files and return the resulting history."""
    with rehearsal(spark, tables_dir) as sandbox:
        _replay_in_file_order(sandbox, "customers").play(
            lambda stream: maintain_customer_history(stream, sandbox.warehouse)
        )
    return sandbox.warehouse.snapshot().customers.drop("customer_key")


def product_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the product file's rows out of order and return the upserted product dimension."""
    with rehearsal(spark, tables_dir) as sandbox:
        max_stored_key = (
            sandbox.adopt(DIM_PRODUCT).warehouse.begin().last_key(DIM_PRODUCT)
        )
        _replay_out_of_order(sandbox, "products").play(
            lambda stream: upsert_dimension_stream(stream, sandbox.warehouse, PRODUCTS)
        )
    stored_key = when(col("product_key") <= max_stored_key, col("product_key")).alias(
        "stored_key"
    )
    return sandbox.warehouse.snapshot().products.select(
        "product_id", stored_key, *PRODUCTS.attributes
    )


def sales_with_live_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sales and customer snapshot streams concurrently, without synchronization, and return the facts."""
    with rehearsal(spark, tables_dir) as sandbox:
        static_dimensions = first_load_dimensions(sandbox.archive)
        stores, products, customer_replayer, sales_replayer = run_concurrently(
            spark,
            lambda: sandbox.scratch.keep(static_dimensions.stores),
            lambda: sandbox.scratch.keep(static_dimensions.products),
            lambda: _replay_in_file_order(sandbox, "customers"),
            lambda: _replay_in_file_order(sandbox, "sales"),
        )
        history_warehouse = Warehouse(spark, sandbox.results.path("history"))
        processor = LiveSalesProcessor(
            sandbox.warehouse, history_warehouse, stores, products
        )
        run_concurrently(
            spark,
            lambda: customer_replayer.play(
                lambda stream: maintain_customer_history(stream, history_warehouse)
            ),
            lambda: sales_replayer.play(processor.writer),
        )
        processor.settle()
    return processor.facts(sandbox.results)
