"""Replay archived rows as a stream in a small number of batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ntile, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillhouse import files
from tillhouse.schema import LOAD_ORDER
from tillhouse.scratch import SCRATCH_WRITE_OPTIONS
from tillhouse.session import run_concurrently
from tillhouse.streaming.sink import run_available_now

NUM_BATCHES = 3


def assign_batches_by_file(rows: DataFrame, num_batches: int = NUM_BATCHES) -> Column:
    """Return a batch ID column that assigns whole files to batches in file name order."""
    file_names = rows.select("file_name").distinct()
    file_batches = file_names.withColumn(
        "delivery", ntile(num_batches).over(Window.orderBy("file_name"))
    )
    lower_bounds = (
        file_batches.groupBy("delivery").agg(F.min("file_name").alias("name")).collect()
    )
    return sum(
        ((col("file_name") >= bound.name).cast("int") for bound in lower_bounds), lit(0)
    )


def assign_shuffled_batches(num_batches: int = NUM_BATCHES) -> Column:
    """Return a batch ID column that distributes each file's rows across all batches by hash."""
    return pmod(xxhash64(*LOAD_ORDER), lit(num_batches))


class StreamReplayer:
    """Stages rows in numbered batches and publishes each one atomically to a stream's input folder."""

    def __init__(self, rows: DataFrame, batch_id_col: Column, folder: str):
        self._spark = rows.sparkSession
        self._folder = folder
        self._due = sorted(
            int(batch_id)
            for [batch_id] in rows.select(batch_id_col).distinct().collect()
        )
        # Write each batch separately. A partitioned write would sort all rows and spill on large splits.
        run_concurrently(
            self._spark,
            *(
                partial(self._hold, rows.filter(batch_id_col == batch_id), batch_id)
                for batch_id in self._due
            ),
        )
        self.stream = self._spark.readStream.schema(rows.schema).parquet(
            f"{folder}/inbox/*"
        )

    def _hold(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.options(**SCRATCH_WRITE_OPTIONS).parquet(
            f"{self._folder}/held/delivery={batch_id}"
        )

    def deliver(self) -> bool:
        """Publish the next batch to ``stream``. Return False if no batches remain."""
        if not self._due:
            return False
        batch_id = self._due.pop(0)
        files.publish(
            self._spark,
            f"{self._folder}/held/delivery={batch_id}",
            f"{self._folder}/inbox/{batch_id}",
        )
        return True

    def play(self, job: Callable[[DataFrame], DataStreamWriter]) -> None:
        """Run ``job`` on all remaining batches, stopping after each and restarting from its checkpoint."""
        while self.deliver():
            run_available_now(job(self.stream))
