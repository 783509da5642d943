"""Distributed surrogate key generation. Keys are unique and increasing, but not consecutive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from tillhouse.scratch import Scratch

# Split each file into chunks of about a million line numbers, so gaps between chunks consume no keys.
_LINE_CHUNK = "shiftright(line_no, 20) AS stretch"


def generate_surrogate_key(high_water_mark: int) -> Column:
    """Generate a unique key greater than ``high_water_mark``.

    Each partition numbers its rows within its own range of 2**33 keys. The keys are nondeterministic
    until the DataFrame is written, so they must be read back from the output.
    """
    return expr(f"{high_water_mark}L + 1 + monotonically_increasing_id()")


def assign_surrogate_keys(df: DataFrame, key: str, high_water_mark: int) -> DataFrame:
    """Set ``key`` to each row's ``stored_key``, or to a new surrogate key where that is null."""
    return df.withColumn(
        key, coalesce("stored_key", generate_surrogate_key(high_water_mark))
    )


@dataclass(frozen=True)
class LoadOrderKeyGenerator:
    """Generates surrogate keys for one load, ordered by file name and line number.

    Each file chunk gets a key range as long as its line range, so a key is an offset plus a line number.
    This avoids sorting the rows and is deterministic across task retries.
    """

    offsets: DataFrame

    @classmethod
    def of(cls, df: DataFrame, scratch: Scratch) -> LoadOrderKeyGenerator:
        line_ranges = df.groupBy("file_name", expr(_LINE_CHUNK)).agg(
            expr("min(line_no) AS first_line"),
            expr("max(line_no) - min(line_no) + 1 AS lines"),
        )
        offset_sql = (
            "sum(lines) OVER (ORDER BY file_name, stretch) - lines AS lines_before"
        )
        return cls(
            scratch.keep(
                line_ranges.selectExpr("file_name", "stretch", "first_line", offset_sql)
            )
        )

    def number(self, df: DataFrame, key: str, high_water_mark: int) -> DataFrame:
        """Prepend a key column with values above ``high_water_mark``. ``df`` may be any subset of the load."""
        with_offsets = df.selectExpr("*", _LINE_CHUNK).join(
            self.offsets, ["file_name", "stretch"], "left"
        )
        return with_offsets.selectExpr(
            f"{high_water_mark}L + 1 + lines_before + (line_no - first_line) AS {key}",
            *df.columns,
        )
