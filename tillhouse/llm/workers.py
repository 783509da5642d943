"""Run vectorised text functions on Spark's Python workers, in chunks of bounded size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import tillhouse
from tillhouse import files
from tillhouse.llm.corpus import sanitize_text
from tillhouse.scratch import Scratch

# Intermediate arrays use tens of bytes of memory per byte of text in a chunk.
_CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 256

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Return slices that divide ``texts`` into chunks of about 1 MB, without splitting any text."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // _CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It must return one value per input text."""
    broadcast_func = _share(spark, func)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(texts[chunk_slice]) for chunk_slice in pieces(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(column))


def map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Broadcast a function from this library and run it with ``mapInArrow``."""
    broadcast_func = _share(df.sparkSession, func)
    return df.mapInArrow(lambda batches: broadcast_func.value(batches), schema)


def apply_in_arrow(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Broadcast a function from this library and run it with ``applyInArrow``. The caller must keep groups small."""
    broadcast_func = _share(df.sparkSession, func)
    return df.groupBy(key).applyInArrow(
        lambda group: broadcast_func.value(group), schema
    )


def _share(spark: SparkSession, func: Callable) -> Broadcast:
    """Broadcast a function and any model bound to it, so they are sent once per worker instead of per task."""
    if spark.sparkContext not in _contexts_with_library:
        _ship_library_to_workers(spark)
        _contexts_with_library.add(spark.sparkContext)
    return spark.sparkContext.broadcast(func)


def _ship_library_to_workers(spark: SparkSession) -> None:
    """Zip and distribute this library so workers can import it without installing it.

    Skipped if the library was imported from a zip, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(tillhouse.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = files.qualify_path(
        spark, Scratch(spark).path(f"tillhouse-{uuid.uuid4().hex}.zip")
    )
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
