"""Intermediate tables materialized on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse import files
from tillhouse.session import is_single_process

SCRATCH_WRITE_OPTIONS = {
    # Tasks read whole row groups, so small ones balance the work across downstream tasks.
    "parquet.block.row.count.limit": 100_000,
    # Spark packs partitions by size plus a per-file open cost, so small files bound the rows each task sorts.
    "maxRecordsPerFile": 200_000,
    # Parquet v2 delta-encodes increasing values such as line numbers.
    "parquet.writer.version": "v2",
    "compression": "zstd",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-process session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return get_checkpoint_dir(spark)


class Scratch:
    """A unique scratch directory for one job.

    When used as a context manager, the directory is deleted on exit. A job that returns a DataFrame
    backed by its scratch tables must skip the ``with`` block and leave the directory in place.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = f"{get_checkpoint_dir(spark)}/tillhouse-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet to truncate its lineage and give Catalyst accurate size statistics."""
        path = self.path(uuid.uuid4().hex)
        df.write.options(**SCRATCH_WRITE_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_in_buckets(self, df: DataFrame, num_buckets: int, *keys: str) -> DataFrame:
        """Materialize a DataFrame bucketed by ``keys``, so joins and windows on them need not shuffle it.

        Bucketing metadata requires the catalog, so the table is registered and then dropped once it is resolved.
        """
        table_name = f"tillhouse_{uuid.uuid4().hex}"
        writer = df.write.format("parquet").options(
            **SCRATCH_WRITE_OPTIONS, path=self.path(table_name)
        )
        writer.bucketBy(num_buckets, *keys).saveAsTable(table_name)
        try:
            return self.spark.table(table_name).select(*df.columns)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, root_path = files.resolve_hadoop_path(self.spark, self._root)
        file_system.delete(root_path, True)
