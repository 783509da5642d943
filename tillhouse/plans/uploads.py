"""Load sales files uploaded directly by stores, using the existing warehouse dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.money import money_sum
from tillhouse.plans.ledger import record_files
from tillhouse.plans.sales import LoadedSales, load_sales, read_dimensions
from tillhouse.schema import MONEY_TOTAL, Table, columns_of_type
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.drop import daily_kind
from tillhouse.sources.uploads import parse_upload_records
from tillhouse.sources.warehouse import Warehouse

UPLOAD_RECEIPTS = Table(
    "etl_upload_receipts",
    {
        **columns_of_type("string", "file_name", "file_path"),
        **columns_of_type("bigint", "rows_loaded", "rows_rejected", "rows_ignored"),
        "net_sales": MONEY_TOTAL,
    },
)


def pending_uploads(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return sales files not yet in the ledger, deduplicated by base name to the path that sorts first."""
    return (
        uploads.selectExpr(
            "substring_index(file_path, '/', -1) AS file_name", "file_path"
        )
        .filter(daily_kind("file_name") == "sales")
        .groupBy("file_name")
        .agg(F.min("file_path").alias("file_path"))
        .join(ledger, "file_name", "left_anti")
    )


def load_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load pending uploads once per base name and return a receipt for every file read.

    File names are never collected to the driver, so this scales to any number of files.
    """
    transaction = warehouse.begin(must_exist=True)
    with Scratch(warehouse.spark) as scratch:
        pending_files = scratch.keep(pending_uploads(uploads, transaction.ledger))
        records = parse_upload_records(
            uploads.join(pending_files, "file_path").drop("file_path")
        )
        sales = records.withColumnRenamed("record_no", "line_no")
        loaded_sales = load_sales(
            transaction, sales, read_dimensions(transaction), scratch
        )
        receipts, _ = run_concurrently(
            warehouse.spark,
            lambda: transaction.append(
                UPLOAD_RECEIPTS, _build_receipts(pending_files, loaded_sales)
            ),
            lambda: record_files(transaction, pending_files, *loaded_sales.tallies),
        )
    transaction.commit()
    return receipts


def _build_receipts(files: DataFrame, loaded_sales: LoadedSales) -> DataFrame:
    validation_counts = loaded_sales.judged.groupBy("file_name").agg(
        count("*").alias("rows_read"), count("reason").alias("rows_rejected")
    )
    fact_totals = loaded_sales.facts.groupBy("file_name").agg(
        count("*").alias("rows_loaded"), money_sum("net_sales").alias("net_sales")
    )
    return (
        files.join(validation_counts, "file_name", "left")
        .join(fact_totals, "file_name", "left")
        .fillna(0)
        .withColumn("rows_ignored", expr("rows_read - rows_loaded - rows_rejected"))
        .select(*UPLOAD_RECEIPTS.columns)
    )
