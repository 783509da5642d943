"""A Bloom filter backed by a DataFrame, so it can scale beyond a single machine.

This is a split block Bloom filter: each value hashes to one row of eight 64-bit words and sets one bit
in each. It is built with an aggregation and probed with an equi-join. At capacity it uses two bytes per
value and has a false positive rate of about 0.1%.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr

VALUES_PER_BLOCK = 32
WORDS = tuple(f"word_{i}" for i in range(8))
BLOCK_BYTES = 8 * (1 + len(WORDS))
# Size cap for broadcast filters. Exceeding its capacity only raises the false positive rate.
_BROADCAST_BLOCKS = (64 << 20) // BLOCK_BYTES


def required_blocks(capacity: int) -> int:
    """Return the number of blocks needed to hold ``capacity`` values."""
    return capacity // VALUES_PER_BLOCK + 1


def _hash_columns(column: str, num_blocks: int) -> dict[str, Column]:
    return {
        "block": expr(f"pmod(xxhash64({column}), {num_blocks}L)"),
        "_bits": expr(f"xxhash64(1, {column})"),
    }


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftrightunsigned(_bits, {6 * word_index}) & 63))"


_ALL_BITS_SET = " AND ".join(
    f"({word} & {_bit_mask_sql(i)}) != 0" for i, word in enumerate(WORDS)
)


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter. ``blocks`` is the total block count and ``table`` has one row per non-empty block."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, column: str, num_blocks: int) -> BloomFilter:
        word_aggs = [
            expr(f"bit_or({_bit_mask_sql(i)}) AS {word}")
            for i, word in enumerate(WORDS)
        ]
        return cls(
            df.withColumns(_hash_columns(column, num_blocks))
            .groupBy("block")
            .agg(*word_aggs),
            num_blocks,
        )

    @classmethod
    def broadcast(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a broadcast filter of at most 64 MB that can be probed without a shuffle."""
        num_blocks = min(required_blocks(df.count()), _BROADCAST_BLOCKS)
        return cls(F.broadcast(cls.of(df, column, num_blocks).table), num_blocks)

    def extended(self, df: DataFrame, column: str) -> BloomFilter:
        """Return a new filter that also contains the values of ``column``."""
        combined = self.table.unionByName(BloomFilter.of(df, column, self.blocks).table)
        return BloomFilter(
            combined.groupBy("block").agg(
                *(bit_or(word).alias(word) for word in WORDS)
            ),
            self.blocks,
        )

    def screen(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose value might be in the filter. There are no false negatives."""
        probes = df.withColumns(_hash_columns(column, self.blocks))
        return (
            probes.join(self.table, "block").filter(_ALL_BITS_SET).select(*df.columns)
        )

    def clear(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose value is definitely not in the filter (the complement of ``screen``)."""
        probes = df.withColumns(_hash_columns(column, self.blocks))
        return (
            probes.join(self.table, "block", "left")
            .filter(f"({_ALL_BITS_SET}) IS NOT TRUE")
            .select(*df.columns)
        )
