"""As-of join that looks up the customer attributes in effect on a given date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tillhouse.operators.lookup import (
    SALT,
    HotKeys,
    bucket_by_keys,
    fits_broadcast,
    salt_hot_keys,
    strip_key_hash_from_salt,
)
from tillhouse.schema import OPEN_END_DATE
from tillhouse.scratch import Scratch

# A broadcast join probes a customer's ranges linearly. Longer histories use a window function instead.
MAX_PROBED_VERSIONS = 256

_BOUNDS = ("customer_id", "valid_from", "valid_to")


@dataclass(frozen=True)
class Timeline:
    """Non-overlapping date ranges per customer, with the values in effect during each range.

    ``ranges`` has ``customer_id``, ``valid_from`` and ``valid_to`` (both inclusive) and the value columns.
    ``broadcastable`` is true if the ranges are known to be within the broadcast size and version limits.
    """

    ranges: DataFrame
    broadcastable: bool = False

    @classmethod
    def of_history(cls, history: DataFrame, *value_columns: str) -> Timeline:
        """Build a timeline of ``customer_start`` and the given columns from an SCD Type 2 history."""
        # A range begins only where a version starts or ends, so the versions bound the size of the ranges.
        versions = history.select(
            "customer_id", "effective_start_date", "effective_end_date", *value_columns
        )
        return cls(
            resolve_overlapping_ranges(history, *value_columns),
            is_broadcastable(versions),
        )

    @classmethod
    def of_first_days(cls, snapshots: DataFrame) -> Timeline:
        """Build a timeline for existence checks, with one open-ended range from each customer's first snapshot."""
        ranges = snapshots.groupBy("customer_id").agg(
            F.min("effective_date").alias("valid_from"),
            expr(OPEN_END_DATE).alias("valid_to"),
        )
        return cls(ranges, fits_broadcast(ranges))

    def as_of(
        self,
        rows: DataFrame,
        day: str,
        *,
        spread_by: Sequence[str],
        hot_keys: HotKeys | None = None,
        scratch: Scratch | None = None,
    ) -> DataFrame:
        """Add ``valid_from`` and the values in effect on each row's ``day``, or nulls if no range matches.

        See ``lookup`` for ``spread_by``, ``hot_keys`` and ``scratch``.
        """
        value_columns = [
            "valid_from",
            *(column for column in self.ranges.columns if column not in _BOUNDS),
        ]
        if self.broadcastable:
            ranges = broadcast(
                self.ranges.withColumnRenamed("customer_id", "_customer")
            )
            join_condition = expr(
                f"customer_id = _customer AND {day} >= valid_from AND {day} <= valid_to"
            )
            return rows.join(ranges, join_condition, "left").drop(
                "_customer", "valid_to"
            )

        # Sort rows and ranges together, then forward-fill the latest range starting on or before each row's date.
        salted_rows, ranges = salt_hot_keys(
            rows, self.ranges, "customer_id", spread_by, hot_keys
        )
        range_starts = ranges.selectExpr(
            "customer_id",
            SALT,
            f"valid_from AS {day}",
            f"struct(valid_to, {', '.join(value_columns)}) AS _range",
        )
        combined = salted_rows.unionByName(range_starts, allowMissingColumns=True)
        partition_keys = f"{SALT}, customer_id"
        if scratch is not None:
            combined = bucket_by_keys(
                strip_key_hash_from_salt(combined, "customer_id"),
                ["customer_id", SALT],
                scratch,
            )
            partition_keys = f"xxhash64(customer_id), {partition_keys}"
        latest_range_sql = f"""last(_range, true) OVER (
            PARTITION BY {partition_keys} ORDER BY {day}, _range IS NULL ROWS UNBOUNDED PRECEDING)"""
        return (
            combined.withColumn("_last", expr(latest_range_sql))
            .filter("_range IS NULL")
            .selectExpr(
                *rows.columns,
                *(
                    f"CASE WHEN {day} <= _last.valid_to THEN _last.{name} END AS {name}"
                    for name in value_columns
                ),
            )
        )


def is_broadcastable(versions: DataFrame) -> bool:
    """Return whether the versions fit in a broadcast and no customer exceeds ``MAX_PROBED_VERSIONS``."""
    customers_over_limit = (
        versions.groupBy("customer_id").count().filter(f"count > {MAX_PROBED_VERSIONS}")
    )
    return fits_broadcast(versions) and customers_over_limit.isEmpty()


def resolve_overlapping_ranges(history: DataFrame, *columns: str) -> DataFrame:
    """Split versions into non-overlapping ranges, giving precedence to the latest start date.

    A version applies until it ends or the next one starts. In an inconsistent history it may also extend
    past later versions and apply again in the gaps they leave. A valid history has neither gaps nor
    overlaps, so both sides of the gap-filling join are empty.
    """
    value_columns = ["customer_start", *columns]
    versions = history.selectExpr(
        "customer_id",
        "effective_start_date AS customer_start",
        "effective_end_date AS version_end",
        *columns,
    ).filter("customer_start <= version_end")
    window_sql = f"OVER (PARTITION BY customer_id ORDER BY {', '.join(['customer_start', 'version_end', *columns])})"
    sequenced = versions.selectExpr(
        "*",
        f"coalesce(date_sub(lead(customer_start) {window_sql}, 1), {OPEN_END_DATE}) AS before_next",
        f"lead(version_end) {window_sql} AS next_end",
    )
    initial_ranges = sequenced.selectExpr(
        "customer_id",
        "customer_start AS valid_from",
        "least(version_end, before_next) AS valid_to",
        *value_columns,
    )
    gaps = sequenced.filter("version_end < before_next").selectExpr(
        "customer_id",
        "date_add(version_end, 1) AS pause_from",
        "before_next AS pause_to",
    )
    covered_until_sql = f"""max(version_end) OVER (
        PARTITION BY customer_id, pause_from ORDER BY {', '.join(f'{name} DESC' for name in value_columns)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    gap_fill_ranges = (
        sequenced.filter("version_end > next_end")
        .join(gaps.hint("merge"), "customer_id")
        .filter("customer_start < pause_from AND version_end >= pause_from")
        .selectExpr(
            "customer_id",
            f"greatest(pause_from, date_add({covered_until_sql}, 1)) AS valid_from",
            "least(version_end, pause_to) AS valid_to",
            *value_columns,
        )
    )
    return initial_ranges.unionByName(gap_fill_ranges).filter("valid_from <= valid_to")
