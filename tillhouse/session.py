"""Helpers for creating a Spark session and sharing it between jobs."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Generated classes are reused only if the codegen cache fits a whole load and streams share its class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # A load runs many short jobs, so avoid the per-job overhead of rendering full plans and capturing call sites.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_parser_warmed_up = threading.Event()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on its settings, so an existing session also works."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def small_frame(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so Catalyst knows its size and no Python worker is started."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Waits for every job to finish, so no write is still in progress when an error is raised.
    """
    if not _parser_warmed_up.is_set():
        _warm_up_sql_parser(spark)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _warm_up_sql_parser(spark: SparkSession) -> None:
    """Parse a one-character token at each of the first thousand offsets, from a single thread.

    This avoids a race condition: ANTLR caches the positions of such tokens without a lock. Two threads that hit
    an uncached offset at once can read a partially written entry and fail with a StringIndexOutOfBoundsException.
    """
    array_sql = f"array({','.join('1' * 500)})"
    spark.range(0).selectExpr(
        *(" " * offset + "1" for offset in range(6)), array_sql, " " + array_sql
    )
    _parser_warmed_up.set()
