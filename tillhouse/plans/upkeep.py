"""Small-file compaction and retention checks that keep a warehouse fast to open after many small loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse import files
from tillhouse.schema import DIM_DATE, FACT_SALES, LEDGER, REJECTIONS, QUARANTINE, Table
from tillhouse.session import small_frame
from tillhouse.sources.warehouse import Transaction, Warehouse, get_watermark_prefix

APPENDED_TABLES = (DIM_DATE, FACT_SALES, LEDGER, REJECTIONS, QUARANTINE)


def compact(
    warehouse: Warehouse, *extra_tables: Table, small_bytes: int = 2**30
) -> None:
    """Compact each table's latest small appends into one write, without changing rows or reading large writes.

    The old folders are left in place because readers and warehouses that adopted them may still be using them.
    """
    transaction = warehouse.begin(must_exist=True)
    for table in (*APPENDED_TABLES, *extra_tables):
        _merge_small_writes(transaction, table, small_bytes)
    transaction.commit()


def find_obsolete_folders(
    warehouse: Warehouse, retained_versions: int = 30
) -> DataFrame:
    """Return each warehouse-owned ``folder`` referenced only by commits older than the last ``retained_versions``.

    Nothing is deleted. A storage administrator can remove the folders once no capture that old is in use.
    """
    latest_version = warehouse.snapshot().version
    last_version_by_folder = {
        folder: version
        for version in range(1, latest_version + 1)
        for folders in warehouse.as_of(version).folders.values()
        for folder in folders
        if ":" not in folder
    }
    expired_paths = (
        f"{warehouse.root}/{folder}"
        for folder, version in last_version_by_folder.items()
        if version <= latest_version - retained_versions
    )
    existing_paths = [
        (path,) for path in expired_paths if files.exists(warehouse.spark, path)
    ]
    return small_frame(warehouse.spark, existing_paths, "folder string")


def _merge_small_writes(
    transaction: Transaction, table: Table, small_bytes: int
) -> None:
    paths = transaction.paths(table)
    # Rollup and ID summary watermarks are write counts, so compaction must not merge across a watermark.
    watermarks = {
        key: write_count
        for key, write_count in transaction.marks.items()
        if key.startswith(get_watermark_prefix(table))
    }
    min_start = max(
        (
            write_count
            for write_count in watermarks.values()
            if write_count < len(paths)
        ),
        default=0,
    )
    merge_start = len(paths)
    while (
        merge_start > min_start
        and files.size(transaction.spark, paths[merge_start - 1]) < small_bytes
    ):
        merge_start -= 1
    if len(paths) - merge_start > 1:
        transaction.replace(
            table,
            transaction.read(table, after=merge_start).hint("rebalance"),
            after=merge_start,
        )
        transaction.marks.update(
            {
                key: merge_start + 1
                for key, write_count in watermarks.items()
                if write_count == len(paths)
            }
        )
