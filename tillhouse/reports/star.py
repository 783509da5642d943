"""Fact-to-dimension joins for reports that need row-level facts rather than a rollup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import HotKeys, lookup
from tillhouse.schema import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_STORE
from tillhouse.sources.warehouse import Snapshot


def join_sales_dimensions(
    warehouse: Snapshot,
    facts: DataFrame | None = None,
    *,
    day: Sequence[str] = (),
    store: Sequence[str] = (),
    product: Sequence[str] = (),
    version: Sequence[str] = (),
) -> DataFrame:
    """Join the requested dimension columns onto ``facts``, which defaults to all sales facts.

    These are inner joins, so facts with no match in a requested dimension are dropped.
    """
    joined = facts = warehouse.sales if facts is None else facts
    join_specs = [
        (DIM_DATE, "date_key", day),
        (DIM_STORE, "store_key", store),
        (DIM_PRODUCT, "product_key", product),
        (DIM_CUSTOMER, "customer_key", version),
    ]
    hot_keys = HotKeys(
        facts, [join_key for _, join_key, columns in join_specs if columns]
    )
    for table, join_key, columns in join_specs:
        if columns:
            dimension = warehouse.read(table).selectExpr(join_key, *columns)
            joined = lookup(
                joined, dimension, join_key, spread_by=["sales_key"], hot_keys=hot_keys
            )
    return joined


def get_latest_date(warehouse: Snapshot) -> Column:
    """Return the latest date in the date dimension, which reports use as their reference date instead of today."""
    return warehouse.dates.agg(F.max("full_date")).scalar()
