"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A numbered commit file then lists the folders that make up each
table, and readers use the latest commit file. Output from an interrupted run is never listed, so it
is never visible, and committed data is never modified or deleted.
"""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, timestamp_seconds, xxhash64

from tillhouse import files
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    LEDGER,
    MONEY,
    WAREHOUSE_TABLES,
    Table,
)
from tillhouse.session import empty_frame

logger = logging.getLogger(__name__)

# An extract is a warehouse exported from a database: one Parquet table per name, with lower-precision money columns.
EXTRACT_NAMES = {
    DIM_STORE: "wh_stores",
    DIM_PRODUCT: "wh_products",
    DIM_CUSTOMER: "wh_customers",
    DIM_DATE: "wh_dates",
    FACT_SALES: "wh_sales",
    LEDGER: "wh_ledger",
}
EXTRACT_MONEY_TYPE = "decimal(12,2)"

# Number of buckets for tables that are updated a few rows at a time. Rows are bucketed by a hash of their ID.
NUM_BUCKETS = 16

_COMMITS_DIR = "_commits"
# Parquet v2 uses delta encoding for increasing keys and dictionary encoding for wide decimals.
_PARQUET_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. None of this transaction's writes are visible; retry it."""


@dataclass
class Snapshot:
    """A view of the tables as of one commit, isolated from later commits.

    ``folders`` lists the writes that make up each table. ``marks`` holds watermarks that jobs commit
    with their data, such as a stream's last batch ID or the number of fact writes a rollup covers.
    """

    spark: SparkSession
    root: str
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    money: str = MONEY

    def paths(self, table: Table) -> list[str]:
        """Return the table's folders, oldest first. Adopted folders have a URI scheme; the rest are under the root."""
        return [
            path if ":" in path else f"{self.root}/{path}"
            for path in self.folders.get(table.name, [])
        ]

    def read(
        self, table: Table, *, after: int = 0, upto: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to writes ``after + 1`` through ``upto``."""
        paths = self.paths(table)[after:upto]
        if not paths:
            return empty_frame(self.spark, table.columns)
        return self.spark.read.schema(table.ddl.replace(MONEY, self.money)).parquet(
            *paths
        )

    def read_parts(self, table: Table, bucket_ids: Collection[int]) -> DataFrame:
        """Read the given buckets. A table that is not yet bucketed is read in full."""
        folders = [
            folder
            for folder in self.folders.get(table.name, [])
            if _may_contain_buckets(folder, bucket_ids)
        ]
        return Snapshot(
            self.spark, self.root, folders={table.name: folders}, money=self.money
        ).read(table)

    def create_views(self) -> None:
        """Register each warehouse table as a temporary view for ``spark.sql``."""
        for table in WAREHOUSE_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def covered_by(self, summary: Table, source_table: Table = FACT_SALES) -> int:
        """Return the number of writes to ``source_table`` that ``summary`` includes."""
        return self.marks.get(get_watermark_prefix(source_table) + summary.name, 0)

    def is_up_to_date(self, summary: Table) -> bool:
        return self.covered_by(summary) == len(self.paths(FACT_SALES))

    def rows_not_in(self, previous: Snapshot, table: Table) -> DataFrame:
        """Return rows absent from a previous snapshot. If there were only appends, shared folders are not read."""
        previous_paths = previous.paths(table)
        if self.paths(table)[: len(previous_paths)] == previous_paths:
            return self.read(table, after=len(previous_paths))
        return self.read(table).exceptAll(previous.read(table))

    @property
    def sales(self) -> DataFrame:
        return self.read(FACT_SALES)

    @property
    def customers(self) -> DataFrame:
        return self.read(DIM_CUSTOMER)

    @property
    def products(self) -> DataFrame:
        return self.read(DIM_PRODUCT)

    @property
    def stores(self) -> DataFrame:
        return self.read(DIM_STORE)

    @property
    def dates(self) -> DataFrame:
        return self.read(DIM_DATE)

    @property
    def ledger(self) -> DataFrame:
        return self.read(LEDGER)


@dataclass
class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them only after ``commit``."""

    began: int = field(default_factory=lambda: int(time.time()))

    @property
    def stamp(self) -> Column:
        """The transaction start time in whole seconds, shared by all of its rows."""
        return timestamp_seconds(lit(self.began))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as written. Columns outside the table schema appear only in the result."""
        return self._write(table, df, self.folders.get(table.name, []))

    def replace(self, table: Table, df: DataFrame, *, after: int = 0) -> DataFrame:
        """Like ``append``, but overwrite the table, retaining only its first ``after`` writes."""
        return self._write(table, df, self.folders.get(table.name, [])[:after])

    def replace_parts(
        self, table: Table, df: DataFrame, id_column: str, bucket_ids: Collection[int]
    ) -> None:
        """Overwrite the rows that ``read_parts`` returns for these buckets. Other buckets are unchanged."""
        retained_folders = [
            path
            for path in self.folders.get(table.name, [])
            if not _may_contain_buckets(path, bucket_ids)
        ]
        self._write_parts(table, df, id_column, retained_folders)

    def append_parts(self, table: Table, df: DataFrame, id_column: str) -> None:
        """Append rows to their buckets without rewriting existing data."""
        self._write_parts(table, df, id_column, self.folders.get(table.name, []))

    def _write_parts(
        self, table: Table, df: DataFrame, id_column: str, retained_folders: list[str]
    ) -> None:
        folder = self._new_folder(table.name)
        bucketed_df = df.withColumn("part", compute_bucket_id(id_column)).hint(
            "rebalance", "part"
        )
        bucketed_df.write.options(**_PARQUET_OPTIONS).partitionBy("part").parquet(
            f"{self.root}/{folder}"
        )
        partitions = [
            name
            for name in files.list_names(self.spark, f"{self.root}/{folder}")
            if name.startswith("part=")
        ]
        if table.key:
            keys = self.spark.read.schema(f"{table.key} bigint").parquet(
                f"{self.root}/{folder}"
            )
            self.marks[f"reserved:{table.key}"] = max(
                self.last_key(table), keys.agg(F.max(table.key)).first()[0] or 0
            )
        self.folders[table.name] = [
            *retained_folders,
            *(f"{folder}/{name}" for name in partitions),
        ]

    def replace_summary(
        self, table: Table, df: DataFrame, source_table: Table = FACT_SALES
    ) -> None:
        """Overwrite a summary derived from all current rows of ``source_table`` and update its watermark."""
        self.replace(table, df)
        self.marks[get_watermark_prefix(source_table) + table.name] = len(
            self.paths(source_table)
        )

    def replace_summaries(self, tables: Collection[Table], df: DataFrame) -> None:
        """Overwrite several fact summaries in one write, routing each row by its ``table_name`` column."""
        folder = self._new_folder("summaries")
        df.write.options(**_PARQUET_OPTIONS).partitionBy("table_name").parquet(
            f"{self.root}/{folder}"
        )
        partitions = files.list_names(self.spark, f"{self.root}/{folder}")
        for table in tables:
            self.folders[table.name] = [
                f"{folder}/{name}"
                for name in partitions
                if name == f"table_name={table.name}"
            ]
            self.marks[get_watermark_prefix(FACT_SALES) + table.name] = len(
                self.paths(FACT_SALES)
            )

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex}"

    def _write(
        self, table: Table, df: DataFrame, retained_folders: list[str]
    ) -> DataFrame:
        folder = self._new_folder(table.name)
        df.write.options(**_PARQUET_OPTIONS).parquet(f"{self.root}/{folder}")
        logger.info("wrote %s/%s", self.root, folder)
        self.folders[table.name] = [*retained_folders, folder]
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")

    def last_key(self, table: Table) -> int:
        """Return the maximum surrogate key in use, or 0. Keys only increase, so it is in the latest rows.

        Adopted folders may hold years of data, so their maximum is recorded on adoption and they are not rescanned.
        """
        adopted_max = self.marks.get(f"adopted:{table.key}")
        reserved_max = max(self.marks.get(f"reserved:{table.key}", 0), adopted_max or 0)
        adopted_paths = (
            []
            if adopted_max is None
            else [path for path in self.folders.get(table.name, []) if ":" in path]
        )
        for path in reversed(self.paths(table)[len(adopted_paths) :]):
            keys = self.spark.read.schema(f"{table.key} bigint").parquet(path)
            if max_key_row := keys.orderBy(desc(table.key)).first():
                return max(max_key_row[0], reserved_max)
        return reserved_max

    def commit(self) -> None:
        state = json.dumps(
            {"folders": self.folders, "marks": self.marks}, indent=1, sort_keys=True
        )
        try:
            files.publish_text(
                self.spark, _get_commit_path(self.root, self.version + 1), state
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.root} has moved on from version {self.version}"
            ) from exc
        logger.info("committed version %d of %s", self.version + 1, self.root)


class Warehouse:
    """A folder of tables with one writer at a time and any number of readers. It starts out empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        commits = (
            name
            for name in files.list_names(spark, f"{root}/{_COMMITS_DIR}")
            if name.endswith(".json")
        )
        self._last_seen = max(
            (int(name.removesuffix(".json")) for name in commits), default=0
        )

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Only unseen versions are checked, so long-running streams do not slow down."""
        version = self._last_seen
        while files.exists(self.spark, _get_commit_path(self.root, version + 1)):
            version += 1
        self._last_seen = version
        return self.as_of(version)

    def as_of(self, version: int) -> Snapshot:
        state = (
            json.loads(
                files.read_text(self.spark, _get_commit_path(self.root, version))
            )
            if version
            else {}
        )
        return Snapshot(self.spark, self.root, version, **state)

    def begin(self, *, must_exist: bool = False) -> Transaction:
        """Begin a transaction. Jobs that need existing data set ``must_exist`` to fail fast on a mistyped path."""
        latest = self.snapshot()
        if must_exist and not latest.version:
            raise FileNotFoundError(f"{self.root} holds no warehouse")
        return Transaction(**vars(latest))

    def adopt(self, source: Snapshot, *tables: Table) -> None:
        """Initialize an empty warehouse as a shallow clone of some or all tables of another, copying no data.

        The source is never modified. Keys referenced by its facts are reserved even if the dimension
        row is missing, so that a new store, product or customer version never inherits orphaned facts.
        """
        folders = {
            table.name: [
                files.qualify_path(self.spark, path) for path in source.paths(table)
            ]
            for table in tables or WAREHOUSE_TABLES
        }
        transaction = Transaction(self.spark, self.root, folders=folders)
        keyed_tables = [table for table in WAREHOUSE_TABLES if table.key]
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(transaction.read, keyed_tables),
        )
        max_keys = union_df.selectExpr(
            *(f"greatest(max({table.key}), 0)" for table in keyed_tables)
        ).first()
        transaction.marks.update(
            {
                f"adopted:{table.key}": max_key
                for table, max_key in zip(keyed_tables, max_keys)
            }
        )
        transaction.commit()


def open_warehouse(spark: SparkSession, path: str) -> Snapshot:
    """Open a warehouse or extract folder for reading."""
    snapshot = Warehouse(spark, path).snapshot()
    if snapshot.version:
        return snapshot
    if not any(
        files.exists(spark, f"{path}/{name}.parquet") for name in EXTRACT_NAMES.values()
    ):
        raise FileNotFoundError(f"{path} holds neither a warehouse nor an extract")
    folders = {table.name: [f"{name}.parquet"] for table, name in EXTRACT_NAMES.items()}
    return Snapshot(spark, path, folders=folders, money=EXTRACT_MONEY_TYPE)


def get_watermark_prefix(table: Table) -> str:
    """Return the key prefix of the watermarks that track how many writes to ``table`` each derived table includes."""
    return "covered:" if table is FACT_SALES else f"{table.name}:covered:"


def compute_bucket_id(id_column: str) -> Column:
    return pmod(xxhash64(id_column), lit(NUM_BUCKETS))


def collect_bucket_ids(df: DataFrame, id_column: str) -> set[int]:
    return {
        bucket_id
        for [bucket_id] in df.select(compute_bucket_id(id_column)).distinct().collect()
    }


def _may_contain_buckets(folder: str, bucket_ids: Collection[int]) -> bool:
    bucket_match = re.search(r"/part=(\d+)$", folder)
    return not bucket_match or int(bucket_match[1]) in bucket_ids


def _get_commit_path(root: str, version: int) -> str:
    return f"{root}/{_COMMITS_DIR}/{version:012d}.json"
