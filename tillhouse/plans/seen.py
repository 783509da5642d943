"""Detect previously loaded transactions without shuffling the fact table.

Stored IDs far outnumber those in a single load, so each large transaction table has a Bloom filter of its IDs
(the summary) and a copy of the IDs sorted by hash shard (the index). Batch and streaming loads maintain both in
their own commits. The Bloom filter rules out nearly all incoming IDs, and only index shards that could contain
the rest are read. Stored IDs are filtered map-side, so only possible matches are shuffled for the exact join.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.operators.bloom import WORDS, BloomFilter, required_blocks
from tillhouse.operators.lookup import estimated_bytes, fits_broadcast
from tillhouse.schema import FACT_SALES, Table, columns_of_type
from tillhouse.scratch import Scratch
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse

ID_SUMMARY = Table("transaction_id_summary", columns_of_type("bigint", "block", *WORDS))
ID_INDEX = Table("transaction_id_index", {"shard": "int", "transaction_id": "string"})

_ID = "transaction_id"
_SHARD = f"int(pmod(xxhash64({_ID}), 16384)) AS shard"
# Index new rows once they exceed this fraction of the table, so Bloom filter rewrites get rarer as it grows.
_MAX_UNINDEXED_FRACTION = 1 / 16


def read_id_summary(snapshot: Snapshot, table: Table = FACT_SALES) -> BloomFilter:
    """Return the Bloom filter of the table's transaction IDs as of its last refresh."""
    summary_table = _auxiliary_table(ID_SUMMARY, table)
    return BloomFilter(
        snapshot.read(summary_table),
        snapshot.marks.get(f"blocks:{summary_table.name}", 1),
    )


def refresh_id_summary(warehouse: Warehouse) -> BloomFilter:
    """Refresh the fact table's Bloom filter and ID index between loads."""
    transaction = warehouse.begin(must_exist=True)
    _index_recent_rows(transaction, FACT_SALES)
    transaction.commit()
    return read_id_summary(transaction)


def find_candidate_duplicate_ids(
    snapshot: Snapshot, table: Table, incoming: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return stored transaction IDs, including at least all those that also occur in ``incoming``.

    Filtering is skipped if the stored IDs can be broadcast or are no larger than the incoming rows, as joining
    them directly is cheaper. A ``Transaction`` refreshes the index when needed; a read-only snapshot uses it as is.
    """
    stored_ids = snapshot.read(table).select(_ID)
    if fits_broadcast(stored_ids) or estimated_bytes(stored_ids) <= estimated_bytes(
        incoming
    ):
        return stored_ids
    incoming_ids = scratch.keep(incoming.select(_ID).distinct())
    needs_refresh = estimated_bytes(
        _read_unindexed_ids(snapshot, table)
    ) > _MAX_UNINDEXED_FRACTION * estimated_bytes(stored_ids)
    if needs_refresh and isinstance(snapshot, Transaction):
        _index_recent_rows(snapshot, table)
    candidate_ids = scratch.keep(
        read_id_summary(snapshot, table).screen(incoming_ids, _ID)
    )
    shards = ", ".join(
        str(row.shard) for row in candidate_ids.selectExpr(_SHARD).distinct().collect()
    )
    indexed_ids = (
        snapshot.read(_auxiliary_table(ID_INDEX, table))
        .filter(f"shard IN ({shards or 'NULL'})")
        .select(_ID)
    )
    return scratch.keep(
        intersect_ids(indexed_ids, candidate_ids).union(
            intersect_ids(_read_unindexed_ids(snapshot, table), incoming_ids)
        )
    )


def intersect_ids(stored_ids: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Return the stored IDs that occur in ``candidate_ids``, which must be distinct.

    Uses an inner join because the optimizer would push a semi join below the Bloom filter.
    """
    if not fits_broadcast(candidate_ids):
        stored_ids = BloomFilter.broadcast(candidate_ids, _ID).screen(stored_ids, _ID)
    return stored_ids.join(candidate_ids, _ID)


def _auxiliary_table(template: Table, table: Table) -> Table:
    """Return the summary or index table for ``table``. Only the fact table uses unprefixed names."""
    return (
        template
        if table is FACT_SALES
        else replace(template, name=f"{table.name}_{template.name}")
    )


def _read_unindexed_ids(snapshot: Snapshot, table: Table) -> DataFrame:
    watermark = (
        snapshot.covered_by(_auxiliary_table(ID_SUMMARY, table), table)
        if snapshot.paths(_auxiliary_table(ID_INDEX, table))
        else 0
    )
    return snapshot.read(table, after=watermark).select(_ID)


def _index_recent_rows(transaction: Transaction, table: Table) -> None:
    """Add unindexed IDs to the index and Bloom filter, rebuilding the filter with 50% headroom if it is full."""
    index_table = _auxiliary_table(ID_INDEX, table)
    summary_table = _auxiliary_table(ID_SUMMARY, table)
    new_ids = transaction.append(
        index_table,
        _read_unindexed_ids(transaction, table)
        .selectExpr(_SHARD, _ID)
        .orderBy("shard"),
    )
    id_count = transaction.marks.get(f"ids:{index_table.name}", 0) + new_ids.count()
    bloom_filter = read_id_summary(transaction, table)
    if required_blocks(id_count) <= bloom_filter.blocks:
        bloom_filter = bloom_filter.extended(new_ids, _ID)
    else:
        bloom_filter = BloomFilter.of(
            transaction.read(index_table), _ID, required_blocks(id_count * 3 // 2)
        )
    transaction.replace_summary(summary_table, bloom_filter.table, table)
    transaction.marks.update(
        {
            f"blocks:{summary_table.name}": bloom_filter.blocks,
            f"ids:{index_table.name}": id_count,
        }
    )
