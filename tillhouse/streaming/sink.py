"""Write a stream to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.upkeep import compact
from tillhouse.schema import Table
from tillhouse.scratch import Scratch
from tillhouse.sources.warehouse import Transaction, Warehouse

BATCHES_PER_COMPACTION = 25

BatchStep = Callable[[Transaction, DataFrame, Scratch], object]


def commit_batch(
    warehouse: Warehouse,
    step: BatchStep,
    batch_df: DataFrame,
    stream_id: str,
    batch_id: int,
) -> None:
    """Process a batch and commit its ID in the same transaction, so that replays are idempotent."""
    transaction = warehouse.begin()
    last_batch_key = f"batch:{stream_id}"
    if batch_id <= transaction.marks.get(last_batch_key, -1):
        # Upstream stateful operators commit their state only when the batch is consumed.
        batch_df.write.format("noop").mode("append").save()
        return
    with Scratch(warehouse.spark) as scratch:
        step(transaction, batch_df, scratch)
    transaction.marks[last_batch_key] = batch_id
    transaction.commit()


def create_transactional_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    *extra_tables: Table,
) -> DataStreamWriter:
    """Create a writer that applies ``step`` to each batch in its own transaction. See ``create_batch_writer``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = (
            warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or name
        )
        commit_batch(warehouse, step, batch_df, stream_id, batch_id)

    return create_batch_writer(stream, warehouse, name, process_batch, *extra_tables)


def create_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, int], None],
    *extra_tables: Table,
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer checkpointed in the warehouse. The caller sets a trigger and calls ``start``.

    The writer periodically compacts small appends to the default tables and to the stream's ``extra_tables``.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact(warehouse, *extra_tables)

    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    return stream.writeStream.foreachBatch(process_and_compact).option(
        "checkpointLocation", checkpoint_dir
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
