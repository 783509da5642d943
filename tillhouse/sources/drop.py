"""Read the drop folder, the landing zone for CSV files from source systems.

A source file is one of::

    stores.csv  products.csv  customers_*.csv  sales_*.csv     a file, or a directory of part files
    customers/file_name=NAME/  sales/file_name=NAME/           part files in Hive-style partitions

Anything else in the folder is ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial
from typing import NamedTuple, Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
    when,
)

from tillhouse import files
from tillhouse.operators.lookup import lookup
from tillhouse.schema import (
    DAILY_KINDS,
    LOAD_ORDER,
    SOURCE_FIELDS,
    STATIC_KINDS,
    columns_of_type,
)
from tillhouse.scratch import Scratch
from tillhouse.session import empty_frame, run_concurrently, small_frame
from tillhouse.sources.csv_files import CsvFiles

PARTITION_PREFIX = "file_name="
# The partition value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Drop:
    """The rows to load: all fields as strings, plus ``file_name`` and ``line_no``.

    ``files`` lists every customer and sales file with a ``skipped`` flag. Rows from skipped
    files are excluded, and ``settled`` holds the kinds known to have no pending rows.
    Rows read from CSV files also have an ``unclosed_quote`` flag.
    """

    files: DataFrame
    stores: DataFrame
    products: DataFrame
    customers: DataFrame
    sales: DataFrame
    settled: frozenset[str] = frozenset()


class DropSource(Protocol):
    """Interface for the input source of a load."""

    def read(self, scratch: Scratch, ledger: DataFrame | None = None) -> Drop:
        """Read the drop, skipping customer and sales files already recorded in the ledger."""


class SourceFile(NamedTuple):
    kind: str
    name: str
    path: str


def source_columns(kind: str) -> dict[str, str]:
    """Return the raw schema (column name to type) for one kind of source file."""
    return {
        **columns_of_type("string", *SOURCE_FIELDS[kind], "file_name"),
        "line_no": "bigint",
    }


def daily_kind(file_name_column: str) -> Column:
    """Classify a file name as 'customers' or 'sales', or null if neither. Matching is case-sensitive."""
    when_clauses = " ".join(
        f"WHEN startswith({file_name_column}, '{kind}_') THEN '{kind}'"
        for kind in DAILY_KINDS
    )
    return expr(
        f"CASE WHEN NOT endswith({file_name_column}, '.csv') THEN NULL {when_clauses} END"
    )


def filter_pending_rows(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows from files not yet recorded in the ledger."""
    load_order_columns = [column for column in LOAD_ORDER if column in df.columns]
    return lookup(
        df,
        ledger.select("file_name"),
        "file_name",
        "left_anti",
        spread_by=load_order_columns,
    )


@dataclass(frozen=True)
class DropFolder:
    """A directory of source CSV files. Files already recorded in the ledger are never opened."""

    spark: SparkSession
    path: str

    def source_files(self) -> list[SourceFile]:
        names = files.list_names(self.spark, self.path)
        source_files = [
            SourceFile(kind, f"{kind}.csv", f"{self.path}/{kind}.csv")
            for kind in STATIC_KINDS
        ]
        for static_file in source_files:
            if static_file.name not in names:
                raise FileNotFoundError(f"{self.path} holds no {static_file.name}")
        for kind in DAILY_KINDS:
            matching_names = [
                name for name in names if fnmatchcase(name, f"{kind}_*.csv")
            ]
            source_files += [
                SourceFile(kind, name, f"{self.path}/{name}") for name in matching_names
            ]
            source_files += self.partitions(kind) if kind in names else []
        return source_files

    def partitions(self, kind: str) -> list[SourceFile]:
        """List the customer or sales files stored as partition directories."""
        source_files = []
        for entry in files.list_names(self.spark, f"{self.path}/{kind}"):
            if entry.startswith(PARTITION_PREFIX):
                name = unquote(entry.removeprefix(PARTITION_PREFIX))
                source_files.append(
                    SourceFile(
                        kind,
                        "" if name == _HIVE_DEFAULT_PARTITION else name,
                        f"{self.path}/{kind}/{entry}",
                    )
                )
        return source_files

    def read(self, scratch: Scratch, ledger: DataFrame | None = None) -> Drop:
        source_files = self.source_files()
        daily_names = sorted(
            {file.name for file in source_files if file.kind in DAILY_KINDS}
        )
        skipped_names = (
            set() if ledger is None else self._in_ledger(daily_names, ledger)
        )
        pending_files = [
            file
            for file in source_files
            if file.kind in STATIC_KINDS or file.name not in skipped_names
        ]
        paths = {
            kind: [file.path for file in pending_files if file.kind == kind]
            for kind in SOURCE_FIELDS
        }
        staged_files = CsvFiles.land(paths, self._file_name(), scratch)

        def parse_source(kind: str) -> DataFrame:
            if not paths[kind]:
                return empty_frame(self.spark, source_columns(kind))
            parsed_df = staged_files.rows(kind, SOURCE_FIELDS[kind])
            # Sales are the bulk of a drop, and a load materializes them right after validation anyway.
            return parsed_df if kind == "sales" else scratch.keep(parsed_df)

        dfs_by_kind = dict(
            zip(
                paths,
                run_concurrently(
                    self.spark, *(partial(parse_source, kind) for kind in paths)
                ),
            )
        )
        listing = [(name, name in skipped_names) for name in daily_names]
        up_to_date_kinds = frozenset(kind for kind in DAILY_KINDS if not paths[kind])
        return Drop(
            small_frame(self.spark, listing, "file_name string, skipped boolean"),
            **dfs_by_kind,
            settled=up_to_date_kinds,
        )

    def _in_ledger(self, file_names: list[str], ledger: DataFrame) -> set[str]:
        """Return the given names found in the ledger. Only those are collected, regardless of the ledger's size."""
        names_df = small_frame(
            self.spark, [(name,) for name in file_names], "file_name string"
        )
        return {
            row.file_name
            for row in ledger.join(names_df, "file_name", "left_semi")
            .select("file_name")
            .collect()
        }

    def _file_name(self) -> Column:
        """Return an expression that derives the source file name from the URI in ``path``."""
        root_pattern = (
            rf"^[^/]*(?://[^/]*)?+(?:/[^/]*){{{files.depth(self.spark, self.path)}}}/"
        )
        segments = split(_unescape(regexp_replace("path", root_pattern, "")), "/")
        partition_value = _unescape(
            substr(get(segments, 1), lit(len(PARTITION_PREFIX) + 1))
        )
        return (
            when(~segments[0].isin(*DAILY_KINDS), segments[0])
            .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
            .otherwise(partition_value)
        )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
