"""A drop archived as Parquet tables, for analysis and for replaying loads.

An archive directory contains ``raw_stores``, ``raw_products``, ``raw_customers`` and ``raw_sales`` with
every CSV field as a string, ``drop_listing`` with the names and arrival times of all files, and
``store_uploads`` with the unparsed files that stores sent directly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse import files
from tillhouse.operators.lookup import bucket_by_keys, estimated_bytes
from tillhouse.schema import DAILY_KINDS, SOURCE_FIELDS, STATIC_KINDS, Table
from tillhouse.scratch import Scratch
from tillhouse.session import empty_frame, run_concurrently, small_frame
from tillhouse.sources.csv_export import csv_writer
from tillhouse.sources.drop import (
    PARTITION_PREFIX,
    Drop,
    DropFolder,
    daily_kind,
    filter_pending_rows,
    source_columns,
)

LISTING = Table("drop_listing", {"file_name": "string", "arrived_at": "timestamp"})
UPLOADS = Table("store_uploads", {"file_path": "string", "file_text": "string"})
SOURCE_TABLES = {
    kind: Table(f"raw_{kind}", source_columns(kind)) for kind in SOURCE_FIELDS
}

# Filters a DataFrame with a file_name column to a subset of the files of the given kind.
FileSelection = Callable[[DataFrame, str], DataFrame]

_ROW_GROUP_BYTES = 128 * 2**20
# Gzip is not splittable, so each part file spans only about 250,000 line numbers.
_LINE_CHUNK = "shiftright(line_no, 18)"
# The first line number of a part, encoded so that lexicographic order matches numeric order.
_PART_NAME = "lpad(hex(first_line ^ shiftleft(1L, 63)), 16, '0')"


def _all_files(rows: DataFrame, kind: str) -> DataFrame:
    return rows


@dataclass(frozen=True)
class DropArchive:
    """An archive directory. A load can read it directly, or restore it as CSV files first."""

    spark: SparkSession
    path: str

    @classmethod
    def create(
        cls, drop_folder: DropFolder, path: str, uploads: DataFrame | None = None
    ) -> DropArchive:
        """Archive a drop folder's source files and any store uploads to a new directory."""
        spark = drop_folder.spark
        archive = cls(drop_folder.spark, path)
        arrival_times = {
            file.name: files.get_modification_time(spark, file.path)
            for file in drop_folder.source_files()
        }
        with Scratch(spark) as scratch:
            drop = drop_folder.read(scratch)
            tables = {
                **{
                    table: getattr(drop, kind).select(*table.columns)
                    for kind, table in SOURCE_TABLES.items()
                },
                LISTING: small_frame(spark, list(arrival_times.items()), LISTING.ddl),
                UPLOADS: (
                    empty_frame(spark, UPLOADS.columns) if uploads is None else uploads
                ),
            }
            write_jobs = (
                partial(df.write.parquet, archive._location(table))
                for table, df in tables.items()
            )
            run_concurrently(spark, *write_jobs)
        return archive

    def _location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def _table(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self._location(table))

    def rows(self, kind: str, ledger: DataFrame | None = None) -> DataFrame:
        """Return the source rows of one kind, excluding already loaded daily files if a ledger is given."""
        df = self._table(SOURCE_TABLES[kind])
        if kind in STATIC_KINDS:
            return df.withColumn("file_name", lit(f"{kind}.csv"))
        return df if ledger is None else filter_pending_rows(df, ledger)

    @property
    def listing(self) -> DataFrame:
        """The drop folder's file listing, with ``kind`` set for customer and sales files."""
        return self._table(LISTING).withColumn("kind", daily_kind("file_name"))

    @property
    def uploads(self) -> DataFrame:
        """The store uploads. Rows are large, so the table is repartitioned if it has fewer row groups than cores."""
        uploads = self._table(UPLOADS)
        parallelism = self.spark.sparkContext.defaultParallelism
        needs_repartition = estimated_bytes(uploads) < parallelism * _ROW_GROUP_BYTES
        return (
            uploads.repartition(parallelism, "file_path")
            if needs_repartition
            else uploads
        )

    def read(self, scratch: Scratch, ledger: DataFrame | None = None) -> Drop:
        """Read the drop directly from the archive, preserving the original line numbers."""
        file_names = self.listing.filter("kind IS NOT NULL").select("file_name")
        for kind in DAILY_KINDS:
            file_names = file_names.union(self.rows(kind).select("file_name"))
        loaded_files = (file_names.limit(0) if ledger is None else ledger).selectExpr(
            "file_name", "true AS skipped"
        )
        listing = (
            file_names.distinct()
            .join(loaded_files, "file_name", "left")
            .fillna({"skipped": False})
        )
        return Drop(
            listing, **{kind: self.rows(kind, ledger) for kind in SOURCE_FIELDS}
        )

    def restore(
        self,
        drop_dir: str,
        *,
        only: FileSelection = _all_files,
        empty_files: bool = True,
    ) -> None:
        """Restore the archived files as CSV, appending them to a drop folder.

        Each file becomes a directory with one gzipped part per range of line numbers. This avoids writing
        a whole file in a single task and sampling the rows for a global sort.
        """
        existing_names = files.list_names(self.spark, drop_dir)
        write_jobs = [
            partial(
                _write_parts,
                only(self.rows(kind), kind),
                kind,
                f"{drop_dir}/{kind}",
                "file_name",
            )
            for kind in DAILY_KINDS
        ] + [
            partial(_write_parts, self.rows(kind), kind, f"{drop_dir}/{kind}.csv")
            for kind in STATIC_KINDS
            if f"{kind}.csv" not in existing_names
        ]
        listed_files, *_ = run_concurrently(
            self.spark,
            lambda: self._listed(only) if empty_files else set(),
            *write_jobs,
        )
        drop_folder = DropFolder(self.spark, drop_dir)
        written_files = {
            (kind, file.name)
            for kind in DAILY_KINDS
            for file in drop_folder.partitions(kind)
        }
        for kind, name in listed_files - written_files:
            part_path = f"{drop_dir}/{kind}/{PARTITION_PREFIX}{quote(name, safe='')}/part-00000.csv"
            files.write_text(
                self.spark, part_path, ",".join(SOURCE_FIELDS[kind]) + "\n"
            )

    def _listed(self, file_filter: FileSelection) -> set[tuple[str, str]]:
        """Return the kind and name of each selected customer or sales file."""
        listings = (
            file_filter(self.listing.filter(col("kind") == kind), kind)
            for kind in DAILY_KINDS
        )
        return set(
            map(
                tuple,
                reduce(DataFrame.unionByName, listings)
                .select("kind", "file_name")
                .collect(),
            )
        )


def _write_parts(rows: DataFrame, kind: str, path: str, *folders: str) -> None:
    chunk_keys = ["stretch", *folders]
    partition_columns = [*folders, "lines"]
    with Scratch(rows.sparkSession) as scratch:
        chunked_df = (
            bucket_by_keys(
                rows.withColumn("stretch", expr(_LINE_CHUNK)),
                chunk_keys,
                scratch,
                reread=True,
            )
            .withColumn(
                "first_line", F.min("line_no").over(Window.partitionBy(*chunk_keys))
            )
            .withColumn("lines", expr(_PART_NAME))
            .sortWithinPartitions(*partition_columns, "line_no")
            .select(*SOURCE_FIELDS[kind], *partition_columns)
        )
        csv_writer(chunked_df).partitionBy(*partition_columns).mode("append").save(
            path, compression="gzip"
        )
