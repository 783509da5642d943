"""Deduplicate rows by key.

Each task keeps only its top-ranked row per key before the shuffle (Spark's window group limit), so even
a heavily duplicated key shuffles at most one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftrightunsigned, xxhash64

from tillhouse.operators.bloom import BloomFilter
from tillhouse.schema import LOAD_ORDER
from tillhouse.scratch import Scratch

KEY_HASH = "_key_hash"

_FINGERPRINT = "_fingerprint"
# With a billion keys, about 0.1% have a fingerprint collision, which only costs an extra full key comparison.
_FINGERPRINT_BITS = 40


def first_per(
    rows: DataFrame, *keys: str, unless_in: DataFrame | None = None
) -> DataFrame:
    """Return the first row per key in load order, excluding keys in ``unless_in``. Both steps share a shuffle."""
    first_rows = _top_row_per_key(rows, keys, LOAD_ORDER)
    if unless_in is not None:
        excluded_keys = (
            with_key_hash(unless_in, keys).select(KEY_HASH, *keys).distinct()
        )
        # The rows are already partitioned and sorted for this join, so a broadcast would save nothing.
        first_rows = first_rows.join(
            excluded_keys.hint("merge"), excluded_keys.columns, "left_anti"
        )
    return first_rows.select(*rows.columns)


def first_per_with_bloom_filter(
    rows: DataFrame, key: str, unless_in: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the same result as ``first_per``, optimized for materialized rows with mostly unique keys.

    Only key fingerprints are shuffled for counting. A row whose fingerprint occurs once across both
    inputs is unique and skips the shuffle. All other rows are deduplicated on the full key.
    """
    fingerprinted, excluded = (_with_fingerprint(df, [key]) for df in (rows, unless_in))
    duplicate_filter = _build_duplicate_filter(
        fingerprinted.select(_FINGERPRINT).union(excluded.select(_FINGERPRINT)), scratch
    )
    deduplicated = first_per(
        duplicate_filter.screen(fingerprinted, _FINGERPRINT),
        key,
        unless_in=duplicate_filter.screen(excluded, _FINGERPRINT),
    )
    return (
        duplicate_filter.clear(fingerprinted, _FINGERPRINT)
        .union(deduplicated)
        .drop(_FINGERPRINT)
    )


def last_per(
    rows: DataFrame, *keys: str, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the last row per key, as sorted by ``order``."""
    return _top_row_per_key(rows, keys, [f"{column} DESC" for column in order]).drop(
        KEY_HASH
    )


def deduplicate_with_bloom_filter(
    dedup_fn: Callable[..., DataFrame],
    rows: DataFrame,
    keys: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Deduplicate materialized rows with ``first_per`` or ``last_per``, shuffling only potential duplicates."""
    fingerprinted = _with_fingerprint(rows, keys)
    duplicate_filter = _build_duplicate_filter(fingerprinted, scratch)
    return (
        duplicate_filter.clear(fingerprinted, _FINGERPRINT)
        .union(dedup_fn(duplicate_filter.screen(fingerprinted, _FINGERPRINT), *keys))
        .drop(_FINGERPRINT)
    )


def _with_fingerprint(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        _FINGERPRINT, shiftrightunsigned(xxhash64(*keys), 64 - _FINGERPRINT_BITS)
    )


def _build_duplicate_filter(rows: DataFrame, scratch: Scratch) -> BloomFilter:
    duplicate_fingerprints = (
        rows.groupBy(_FINGERPRINT).count().filter("count > 1").drop("count")
    )
    return BloomFilter.broadcast(scratch.keep(duplicate_fingerprints), _FINGERPRINT)


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a key hash to speed up sorting. Spark's 8-byte sort prefix rarely differs for IDs, but does for hashes."""
    return rows.withColumn(KEY_HASH, expr(f"xxhash64({', '.join(keys)})"))


def _top_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    rank_sql = f"row_number() OVER (PARTITION BY {KEY_HASH}, {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        with_key_hash(rows, keys)
        .withColumn("_rank", expr(rank_sql))
        .filter("_rank = 1")
        .drop("_rank")
    )
