"""Streaming jobs that validate source sales rows against static dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import safe_divide
from tillhouse.operators.facts import deduplicate_new_sales, with_measures
from tillhouse.operators.keys import LoadOrderKeyGenerator
from tillhouse.operators.validation import (
    Dimensions,
    validate_sales,
    filter_valid_sales,
)
from tillhouse.plans.ledger import record_files
from tillhouse.plans.rollups import SALES_TOTALS, aggregate_totals, facts_to_totals
from tillhouse.plans.sales import append_rejections, load_sales
from tillhouse.plans.seen import find_candidate_duplicate_ids
from tillhouse.schema import LOAD_ORDER, Table
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.drop import filter_pending_rows
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tillhouse.streaming.sink import create_transactional_writer

RUNNING_TRENDS = Table(
    "running_sales_trends",
    {"full_date": "date", "region": "string", "transactions": "bigint", **SALES_TOTALS},
)
COUNTED_SALES = Table(
    "counted_transactions", {"transaction_id": "string", **RUNNING_TRENDS.columns}
)
VALIDATION_COUNTS = Table(
    "verdict_counts", {"file_name": "string", "reason": "string", "rows": "bigint"}
)


def ingest_sales(
    sales: DataFrame, warehouse: Warehouse, dimensions: Dimensions
) -> DataStreamWriter:
    """Load a stream of whole sales files, writing facts, dates, rejections and ledger entries for each batch."""

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        load_result = load_sales(
            transaction,
            filter_pending_rows(batch_df, transaction.ledger),
            dimensions,
            scratch,
        )
        record_files(transaction, load_result.judged, *load_result.tallies)

    return create_transactional_writer(sales, warehouse, "sales_ingest", process_batch)


def track_trends(
    sales: DataFrame, warehouse: Warehouse, dimensions: Dimensions
) -> DataStreamWriter:
    """Maintain running totals by day and region, counting the first valid occurrence of each transaction.

    Counted transaction IDs never expire, so they are stored in a table rather than in streaming state.
    """

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        valid_df = filter_valid_sales(validate_sales(batch_df, dimensions))
        deduped_df = deduplicate_new_sales(
            valid_df,
            find_candidate_duplicate_ids(transaction, COUNTED_SALES, batch_df, scratch),
        )
        totals_df = facts_to_totals(with_measures(deduped_df)).withColumnRenamed(
            "sale_date", "full_date"
        )
        counted_df = transaction.append(
            COUNTED_SALES, totals_df.select(*COUNTED_SALES.columns)
        )
        all_totals_df = transaction.read(RUNNING_TRENDS).unionByName(
            counted_df.drop("transaction_id")
        )
        transaction.replace(
            RUNNING_TRENDS, aggregate_totals(all_totals_df, "full_date", "region")
        )

    return create_transactional_writer(
        sales, warehouse, "sales_trends", process_batch, COUNTED_SALES
    )


def monitor_rejects(
    sales: DataFrame, warehouse: Warehouse, dimensions: Dimensions
) -> DataStreamWriter:
    """Write rejections as they arrive and count rows per file and reason. Files may span batches."""

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        validated_df = scratch.keep(
            validate_sales(batch_df, dimensions).select(
                *LOAD_ORDER, "transaction_id", "reason"
            )
        )
        counts_df = transaction.read(VALIDATION_COUNTS).union(
            validated_df.selectExpr("file_name", "reason", "1L")
        )
        counts_df = counts_df.groupBy("file_name", "reason").agg(
            F.sum("rows").alias("rows")
        )
        run_concurrently(
            warehouse.spark,
            lambda: append_rejections(
                transaction,
                validated_df,
                LoadOrderKeyGenerator.of(validated_df, scratch),
            ),
            lambda: transaction.replace(VALIDATION_COUNTS, counts_df),
        )

    return create_transactional_writer(
        sales, warehouse, "reject_monitor", process_batch
    )


def compute_reject_rates(snapshot: Snapshot) -> DataFrame:
    """Return each file's reject rate so far and its most frequent reason, breaking ties lexicographically."""
    return (
        snapshot.read(VALIDATION_COUNTS)
        .groupBy("file_name")
        .agg(
            expr("sum(rows) AS rows_read"),
            expr("sum(if(reason IS NULL, 0, rows)) AS rows_rejected"),
            expr(
                "min_by(reason, struct(-rows, reason)) FILTER (WHERE reason IS NOT NULL) AS top_reason"
            ),
        )
        .withColumn("reject_rate", safe_divide("rows_rejected", "rows_read"))
        .select("file_name", "rows_read", "rows_rejected", "reject_rate", "top_reason")
    )
