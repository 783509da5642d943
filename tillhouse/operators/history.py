"""SCD Type 2 customer history: one version for each period with unchanged tracked attributes.

Snapshots are first deduplicated to one row per customer and date. However skewed the input is, the
subsequent windows see at most one snapshot per customer per day, and they all share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.dedup import (
    KEY_HASH,
    first_per,
    last_per,
    deduplicate_with_bloom_filter,
    with_key_hash,
)
from tillhouse.operators.lookup import bucket_by_keys, fits_broadcast, lookup
from tillhouse.schema import DIM_CUSTOMER, LOAD_ORDER, OPEN_END_DATE, TRACKED_ATTRIBUTES
from tillhouse.scratch import Scratch
from tillhouse.session import empty_frame

_ATTRIBUTES = f"struct({', '.join(TRACKED_ATTRIBUTES)})"
_CUSTOMER_DAY_KEYS = ["customer_id", "day"]
_CUSTOMER_WINDOW = "OVER (PARTITION BY customer_id ORDER BY day, stored_key NULLS LAST)"


def _to_history_entries(snapshots: DataFrame, *extra_exprs: str) -> DataFrame:
    return snapshots.selectExpr(
        "customer_id",
        "effective_date AS day",
        f"{_ATTRIBUTES} AS attributes",
        *extra_exprs,
    )


def _starts(history: DataFrame, *extra_exprs: str) -> DataFrame:
    return history.selectExpr(
        "customer_id",
        "effective_start_date AS day",
        f"{_ATTRIBUTES} AS attributes",
        *extra_exprs,
    )


def build_history(snapshots: DataFrame) -> DataFrame:
    """Build the version history from valid snapshots, regardless of their arrival order."""
    empty_history = empty_frame(snapshots.sparkSession, DIM_CUSTOMER.columns)
    return merge_history(empty_history, snapshots).drop("stored_key")


def merge_history(
    history: DataFrame, snapshots: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Merge valid snapshots, new or late-arriving, into ``history``. ``stored_key`` is null for new versions.

    Facts reference existing versions, so those keep their key, attributes and start date, and a snapshot
    with the same date is ignored. Any other snapshot creates a version if it differs from the previous
    entry. End dates and current flags are recomputed only for customers with a new version.
    With ``scratch``, large snapshot inputs are deduplicated using a Bloom filter and bucketed with the versions.
    """
    versions = _starts(
        history, "customer_key AS stored_key", "effective_end_date", "is_current"
    )
    snapshot_entries = _to_history_entries(snapshots, *LOAD_ORDER)
    if scratch is None or fits_broadcast(snapshot_entries):
        daily_entries = last_per(snapshot_entries, *_CUSTOMER_DAY_KEYS)
    else:
        daily_entries = deduplicate_with_bloom_filter(
            last_per, snapshot_entries, _CUSTOMER_DAY_KEYS, scratch
        )
    entries = versions.unionByName(
        daily_entries.drop(*LOAD_ORDER), allowMissingColumns=True
    )
    if scratch is not None:
        entries = bucket_by_keys(entries, ["customer_id"], scratch)
    return (
        entries.transform(_drop_redundant_snapshots, "day")
        .transform(_drop_redundant_snapshots, "attributes")
        .selectExpr(
            "*",
            f"lead(day) {_CUSTOMER_WINDOW} AS next_start",
            "bool_or(stored_key IS NULL) OVER (PARTITION BY customer_id) AS gained",
        )
        .selectExpr(
            "customer_id",
            "stored_key",
            "attributes.*",
            "day AS effective_start_date",
            f"if(gained, coalesce(date_sub(next_start, 1), {OPEN_END_DATE}), effective_end_date) AS effective_end_date",
            "if(gained, next_start IS NULL, is_current) AS is_current",
        )
    )


def _drop_redundant_snapshots(entries: DataFrame, column: str) -> DataFrame:
    is_redundant = expr(
        f"stored_key IS NULL AND {column} <=> lag({column}) {_CUSTOMER_WINDOW}"
    )
    return (
        entries.withColumn("repeats", is_redundant)
        .filter("NOT repeats")
        .drop("repeats")
    )


def find_version_source_files(
    versions: DataFrame, snapshots: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Return the ``file_name`` of the first snapshot that matches each version.

    With ``scratch``, large inputs are matched through a bucketed table.
    """
    join_keys = [KEY_HASH, *_CUSTOMER_DAY_KEYS, *TRACKED_ATTRIBUTES]
    hashed_snapshots = with_key_hash(
        snapshots.withColumnRenamed("effective_date", "day"), _CUSTOMER_DAY_KEYS
    )
    hashed_versions = with_key_hash(
        versions.withColumnRenamed("effective_start_date", "day"), _CUSTOMER_DAY_KEYS
    )
    if not fits_broadcast(snapshots):
        # Most snapshots do not create a version, so filter them out before shuffling their attributes.
        hashed_snapshots = BloomFilter.broadcast(hashed_versions, KEY_HASH).screen(
            hashed_snapshots, KEY_HASH
        )
        if scratch is not None:
            return _find_source_files_bucketed(
                hashed_versions, hashed_snapshots.drop(KEY_HASH), scratch
            )
    first_files = hashed_snapshots.groupBy(*join_keys).agg(
        F.min("file_name").alias("file_name")
    )
    return first_files.join(hashed_versions, join_keys, "left_semi").select("file_name")


def _find_source_files_bucketed(
    versions: DataFrame, snapshots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find source files through a bucketed table, deduplicating snapshots first to avoid bucket skew."""
    match_keys = [*_CUSTOMER_DAY_KEYS, *TRACKED_ATTRIBUTES]
    first_snapshots = deduplicate_with_bloom_filter(
        first_per, snapshots, match_keys, scratch
    ).selectExpr(*match_keys, "file_name", "false AS is_version")
    entries = first_snapshots.union(
        versions.dropna(subset=match_keys).selectExpr(*match_keys, "NULL", "true")
    )
    return (
        bucket_by_keys(entries, match_keys, scratch)
        .groupBy(*match_keys)
        .agg(
            F.min("file_name").alias("file_name"),
            expr("min(is_version) != max(is_version) AS met"),
        )
        .filter("met")
        .select("file_name")
    )


def find_conflicting_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the source locations of snapshots that conflict with a snapshot or existing version of the same date."""
    customer_day = struct(*_CUSTOMER_DAY_KEYS).alias("customer_day")
    conflicting_keys = (
        _to_history_entries(snapshots)
        .unionByName(_starts(history))
        .groupBy(*_CUSTOMER_DAY_KEYS)
        .agg(expr("min(attributes) != max(attributes) AS disputed"))
        .filter("disputed")
        .select(customer_day)
    )
    locations = _to_history_entries(snapshots, *LOAD_ORDER).select(
        customer_day, *LOAD_ORDER
    )
    return lookup(
        locations, conflicting_keys, "customer_day", "left_semi", spread_by=LOAD_ORDER
    ).select(*LOAD_ORDER)


def attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row for each tracked attribute that changed between consecutive versions."""
    previous_sql = f"lag({_ATTRIBUTES}) OVER (PARTITION BY customer_id ORDER BY effective_start_date) AS before"
    stack_args = ", ".join(
        f"'{name}', before.{name}, {name}" for name in TRACKED_ATTRIBUTES
    )
    return (
        history.selectExpr("*", previous_sql)
        .filter("before IS NOT NULL")
        .selectExpr(
            "customer_id",
            "effective_start_date AS change_date",
            f"stack({len(TRACKED_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("old_value != new_value")
    )


def current_versions(history: DataFrame, *attributes: str) -> DataFrame:
    """Return each customer's latest version flagged as current, with their version count and first-seen date."""
    version_columns = ", ".join(
        ["customer_key", *(attributes or TRACKED_ATTRIBUTES), "effective_start_date"]
    )
    latest_sql = (
        f"max_by(struct({version_columns}), struct(effective_start_date, customer_key))"
    )
    return (
        history.groupBy("customer_id")
        .agg(
            expr(f"{latest_sql} FILTER (WHERE is_current) AS version"),
            expr("count(*) AS versions"),
            expr("min(effective_start_date) AS first_seen"),
        )
        .filter("version IS NOT NULL")
        .select("customer_id", "version.*", "versions", "first_seen")
    )
