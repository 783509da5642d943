"""SCD Type 1 upserts: attributes are overwritten and surrogate keys are preserved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline_outer, max_by, struct

from tillhouse.operators.dedup import last_per
from tillhouse.operators.dimension_rows import DimensionSource
from tillhouse.schema import LOAD_ORDER


def get_latest_records(source: DimensionSource, rows: DataFrame) -> DataFrame:
    """Return the latest valid record for each natural key."""
    return last_per(source.usable(rows), source.natural_key)


def upsert(
    source: DimensionSource, existing: DataFrame, valid_rows: DataFrame
) -> DataFrame:
    """Upsert the latest valid record for each natural key, leaving unmatched existing rows unchanged.

    ``stored_key`` is null for a new id, and ``outcome`` is 'inserted', 'updated' or 'unchanged'.
    Existing and incoming rows are merged in one aggregation, so each task shuffles at most one row per id.
    Input that is already deduplicated by id can omit the file name and line number.
    """
    key = source.natural_key
    attributes = ", ".join(source.attributes)
    before = existing.selectExpr(
        key,
        f"struct({source.table.key} AS stored_key, struct({attributes}) AS before) AS old",
    )
    position = struct(
        key, *(column for column in LOAD_ORDER if column in valid_rows.columns)
    ).alias("position")
    after = valid_rows.select(key, struct(*source.attributes).alias("after"), position)
    merged = (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            collect_list("old").alias("old"), max_by("after", "position").alias("after")
        )
        .select(key, inline_outer("old"), "after")
    )
    return merged.selectExpr(
        key,
        "stored_key",
        *(
            f"coalesce(after.{name}, before.{name}) AS {name}"
            for name in source.attributes
        ),
        """CASE WHEN stored_key IS NULL THEN 'inserted'
                WHEN after != before THEN 'updated'
                ELSE 'unchanged' END AS outcome""",
    )
