"""Load CSV files as they arrive in a folder. A file must be fully written before it gets its final name.

The ledger gives these streams exactly-once semantics: a replayed batch skips files that are already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.load import load_drop
from tillhouse.plans.uploads import UPLOAD_RECEIPTS, load_uploads
from tillhouse.sources.drop import DropFolder
from tillhouse.sources.uploads import (
    UNLIMITED_FILE_AGE,
    read_skipped_uploads,
    read_upload_stream,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sink import create_batch_writer

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_drop_folder(
    drop_dir: str, warehouse: Warehouse, mart_dir: str | None = None
) -> DataStreamWriter:
    """Run the warehouse load whenever new CSV files arrive.

    The stream contains only file paths. The load reads the files itself in splits, so they can be any size.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_drop(DropFolder(warehouse.spark, drop_dir), warehouse, mart_dir)

    reader = warehouse.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        drop_dir,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return create_batch_writer(
        files_df.select("path"), warehouse, "drop_folder", load_batch
    )


def watch_upload_folder(upload_dir: str, warehouse: Warehouse) -> DataStreamWriter:
    """Load store uploads as they arrive, deduplicating files by base name and keeping the first to arrive.

    Empty files and files in hidden folders do not trigger a batch. They are loaded with the next one.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_uploads(
            batch_df.union(read_skipped_uploads(batch_df.sparkSession, upload_dir)),
            warehouse,
        )

    uploads_df = read_upload_stream(warehouse.spark, upload_dir)
    return create_batch_writer(
        uploads_df, warehouse, "upload_folder", load_batch, UPLOAD_RECEIPTS
    )
