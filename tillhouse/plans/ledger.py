"""Ledger of loaded files. A recorded file name is never reprocessed, even if the file's contents change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import LEDGER
from tillhouse.sources.warehouse import Transaction

_COUNTS = ("rows_loaded", "rows_rejected")


def record_files(
    transaction: Transaction, files: DataFrame, *row_counts: DataFrame
) -> DataFrame:
    """Record files in the ledger, including empty ones, and return the new entries.

    Each DataFrame in ``row_counts`` has ``file_name`` and ``rows_loaded`` or ``rows_rejected``, summed per file.
    """
    counts = files.selectExpr("file_name", *(f"0L AS {column}" for column in _COUNTS))
    for partial_counts in row_counts:
        counts = counts.unionByName(partial_counts, allowMissingColumns=True)
    entries = counts.groupBy("file_name").agg(
        transaction.stamp.alias("loaded_at"),
        *(F.sum(column).alias(column) for column in _COUNTS),
    )
    return transaction.append(LEDGER, entries)
