"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schema import SOURCE_FIELDS, Table
from tillhouse.session import small_frame
from tillhouse.sources.drop import source_columns

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# One valid row for each kind of source file. All names and locations are synthetic.
VALID_ROWS = {
    "stores": ("S1", "Mill Lane", "Ashby", "OH", "North", "2020-05-01"),
    "products": ("P1", "Oat Flakes", "Pantry", "Fieldfare", "1.00", "2.50"),
    "customers": (
        "C1",
        "Robin",
        "Vale",
        "robin@example.org",
        "Ashby",
        "OH",
        "Value",
        "Bronze",
        "2024-01-01",
    ),
    "sales": ("T1", "2024-03-01", "S1", "C1", "P1", "2", "2.50", "0.25", "Cash"),
}


def row(kind: str, **overrides: object) -> dict[str, object]:
    """Build a source row from valid defaults and the given field overrides."""
    return {**dict(zip(SOURCE_FIELDS[kind], VALID_ROWS[kind])), **overrides}


def source_rows(
    spark: SparkSession, kind: str, *row_overrides: Mapping[str, object]
) -> DataFrame:
    """Build a DataFrame with one source row per override mapping. Rows default to consecutive lines of one file."""
    table = Table(kind, source_columns(kind))
    rows = [
        {"file_name": f"{kind}.csv", "line_no": n, **row(kind, **overrides)}
        for n, overrides in enumerate(row_overrides, 1)
    ]
    return small_frame(
        spark,
        [tuple(fields[name] for name in table.columns) for fields in rows],
        table.ddl,
    )


def write_source_file(
    path: Path, kind: str, *row_overrides: Mapping[str, object]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, SOURCE_FIELDS[kind])
        writer.writeheader()
        writer.writerows(row(kind, **overrides) for overrides in row_overrides)


def write_table(folder: Path, name: str, ddl: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, values)) for values in rows], schema
    )
    pq.write_table(table, folder / f"{name}.parquet")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda values: [(value is not None, value) for value in values],
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def fetch_sql_rows(sql: str, tables_dir: str) -> list[tuple]:
    """Run a DuckDB query against a directory of Parquet tables and return the sorted rows."""
    return _run_sql(sql, tables_dir)[1]


def _run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        return list(result.columns), sort_rows(result.fetchall())


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> None:
    columns, expected = _run_sql(sql, tables_dir)
    actual = collect_sorted(result_df)
    assert result_df.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(value, abs=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    def apply_conf(conf: Mapping[str, str | None]) -> None:
        for name, value in conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_conf = {name: spark.conf.get(name) for name in values}
    apply_conf(values)
    try:
        yield
    finally:
        apply_conf(original_conf)
