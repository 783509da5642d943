"""Lookup joins that handle skewed join keys.

A lookup table within Spark's broadcast threshold is broadcast to avoid a shuffle. Otherwise both
sides are shuffled, and every key too large for one task is salted across several. Jobs with a
scratch directory repartition the rows through a bucketed table instead, which uses far less disk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tillhouse.scratch import Scratch
from tillhouse.session import small_frame

SALT = "_salt"

# Keep each salted shard of a hot key well below partition size, since several may hash to the same partition.
_SHARES_PER_PARTITION = 16
# This sample fraction is enough to detect any key large enough to cause a straggler task.
_PROBE_FRACTION = 0.01
# Allows for Parquet expanding about 15x in memory, a task sorting its rows twice, and 3x bucket skew.
_BUCKET_BYTES = 8 << 20
# Maximum Parquet input size that one task can sort once in memory.
_SORTED_BYTES = 32 << 20
# Every task writes one file per bucket. Above this bucket count, the files cost more than a shuffle.
_MAX_BUCKETS = 512


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimated_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    return estimated_bytes(table) <= broadcast_limit(table.sparkSession)


def text_column_fits_broadcast(rows: DataFrame, column: str) -> bool:
    """Scan a string column to check whether it fits the broadcast threshold. Use when size estimates are unreliable."""
    [size_bytes] = rows.selectExpr(
        f"coalesce(sum(octet_length({column}) + 8), 0)"
    ).first()
    return size_bytes <= broadcast_limit(rows.sparkSession)


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the tables a DataFrame reads. Unlike ``estimated_bytes``, joins do not inflate it."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def bucket_by_keys(
    rows: DataFrame, keys: Sequence[str], scratch: Scratch, *, reread: bool = False
) -> DataFrame:
    """Bucket the rows so that a join or window on ``keys`` does not need to shuffle them.

    In columnar storage, wide rows take about a third of the disk space of a shuffle. Very small
    and very large inputs are returned unchanged, and Spark shuffles them as usual.

    Each task sorts its rows by bucket and spills them all if they exceed memory. With ``reread``, for inputs
    that are cheap to scan, several tasks read each large split and each keeps a subset of the buckets.
    """
    spark = rows.sparkSession
    input_bytes = scanned_bytes(rows)
    if not broadcast_limit(spark) < input_bytes <= _MAX_BUCKETS * _SORTED_BYTES:
        return rows
    num_buckets = min(
        max(input_bytes // _BUCKET_BYTES + 1, spark.sparkContext.defaultParallelism),
        _MAX_BUCKETS,
    )
    split_bytes = min(
        input_bytes // spark.sparkContext.defaultParallelism,
        spark._jconf.filesMaxPartitionBytes(),
    )
    if reread and split_bytes > _SORTED_BYTES:
        num_readers = math.ceil(split_bytes / _SORTED_BYTES)
        reader_id = pmod(F.hash(*keys), lit(num_buckets)) % num_readers
        rows = reduce(
            DataFrame.union, [rows.filter(reader_id == i) for i in range(num_readers)]
        )
    return scratch.keep_in_buckets(rows, num_buckets, *keys)


@dataclass(frozen=True)
class HotKeys:
    """Lazily detects key values too frequent for one task, in a single pass over all key columns.

    Each column has fewer hot values than the total shard count, which bounds the result size. Frequencies
    are estimated from a sample: they affect only partitioning, never the join result.
    """

    rows: DataFrame
    keys: Sequence[str]

    def of(self, key: str) -> DataFrame:
        """Return the hash of each hot value of ``key`` and the number of shards it needs (``_shares``)."""
        hot_values = [
            (value_hash, num_shards)
            for key_index, value_hash, num_shards in self._found
            if self.keys[key_index] == key
        ]
        return small_frame(
            self.rows.sparkSession, hot_values, "_hash long, _shares long"
        )

    @cached_property
    def _found(self) -> list[Row]:
        total_shards = (
            int(self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            * _SHARES_PER_PARTITION
        )
        hashes = posexplode(array(*map(xxhash64, self.keys))).alias("place", "hash")
        counts = (
            self.rows.sample(_PROBE_FRACTION, seed=0)
            .select(hashes)
            .groupBy("place", "hash")
            .count()
        )
        sample_size = counts.agg(F.sum("count") / len(self.keys)).scalar()
        num_shards = ceil(col("count") / sample_size * total_shards).alias("shares")
        return counts.select("place", "hash", num_shards).filter("shares > 1").collect()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot_keys: HotKeys | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Perform an inner, left, left semi or left anti join that tolerates key skew in ``rows``.

    ``spread_by`` names columns that distinguish rows with the same key. Chained joins should share one
    ``hot_keys``, built from the first join's input. With ``scratch``, rows are bucketed instead of shuffled.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    rows, table = salt_hot_keys(rows, table, key, spread_by, hot_keys)
    if scratch is None:
        return rows.join(table, [SALT, key], how).drop(SALT)
    rows = bucket_by_keys(strip_key_hash_from_salt(rows, key), [key, SALT], scratch)
    return rows.join(strip_key_hash_from_salt(table, key), [key, SALT], how).drop(SALT)


def strip_key_hash_from_salt(salted_df: DataFrame, key: str) -> DataFrame:
    """Remove the key hash from the salt. The result is 0 for all but hot keys, so it takes almost no storage."""
    return salted_df.withColumn(SALT, expr(f"{SALT} ^ xxhash64({key})"))


def salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt both join sides: hot-key rows get one of several salts, and matching lookup rows are replicated for each.

    The salt is a row hash rather than a random number, so partitioning is deterministic across task
    retries. It also includes the key hash, which makes it faster to sort by than the key itself.
    """
    hot_keys_df = broadcast((hot_keys or HotKeys(rows, [key])).of(key))

    def add_salt(df: DataFrame, shard_sql: str) -> DataFrame:
        return (
            df.join(hot_keys_df, expr(f"xxhash64({key}) = _hash"), "left")
            .fillna({"_shares": 1})
            .withColumn("_share", expr(shard_sql))
            .selectExpr(*df.columns, f"xxhash64({key}) ^ _share AS {SALT}")
        )

    return (
        add_salt(rows, f"pmod(xxhash64({', '.join(spread_by)}), _shares)"),
        add_salt(table, "explode(sequence(0, _shares - 1))"),
    )
