"""Update a published copy of the sales trends mart with a change set instead of a full export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.plans.marts import SALES_TRENDS
from tillhouse.plans.rollups import SALES_TOTALS
from tillhouse.schema import MONEY_TOTAL, Table
from tillhouse.sources.warehouse import Warehouse

TREND_CHANGES = Table(
    "sales_trends_changes",
    {
        "full_date": "date",
        "region": "string",
        "action": "string",
        **SALES_TOTALS,
        "net_change": MONEY_TOTAL,
    },
)

_KEYS = list(SALES_TRENDS.keys)


def trend_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of the mart and return the rows to 'insert', 'update' or 'delete'."""
    totals_struct = f"struct({', '.join(SALES_TOTALS)})"
    return (
        before.selectExpr(*_KEYS, f"{totals_struct} AS old")
        .join(after.selectExpr(*_KEYS, f"{totals_struct} AS new"), _KEYS, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *_KEYS,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action",
            "new.*",
            f"CAST(coalesce(new.net_sales, 0) - coalesce(old.net_sales, 0) AS {MONEY_TOTAL}) AS net_change",
        )
    )


def apply_changes(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from ``trend_changes`` to the mart."""
    unchanged = mart.join(changes, _KEYS, "left_anti")
    return unchanged.unionByName(
        changes.filter("action != 'delete'").select(*mart.columns)
    )


def restate_trends(target: Warehouse, current: DataFrame) -> DataFrame:
    """Sync the published mart to ``current``, log the changes in the same commit and return them."""
    transaction = target.begin()
    before = transaction.read(SALES_TRENDS.table)
    changes = transaction.append(TREND_CHANGES, trend_changes(before, current))
    transaction.replace(SALES_TRENDS.table, apply_changes(before, changes))
    transaction.commit()
    return changes
