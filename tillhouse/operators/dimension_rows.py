"""Parse dimension file rows and split them into valid and rejected records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, to_json, when

from tillhouse.functions.csv_text import has_unclosed_quote
from tillhouse.functions.parsing import as_amount, as_date, as_text, is_missing
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    LOAD_ORDER,
    MONEY,
    SOURCE_FIELDS,
    Table,
)


@dataclass(frozen=True, eq=False)
class DimensionSource:
    """A source file type, its target table, and the parsers for its non-string fields."""

    kind: str
    table: Table
    parsers: dict[str, Callable[[str], Column]]

    @property
    def fields(self) -> tuple[str, ...]:
        return SOURCE_FIELDS[self.kind]

    @property
    def natural_key(self) -> str:
        return self.fields[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.fields[1:]

    def _problem(self) -> Column:
        reject_reason = when(is_missing(self.natural_key), "missing id")
        for name, parse in self.parsers.items():
            reject_reason = reject_reason.when(parse(name).isNull(), "unreadable value")
        return reject_reason

    def usable(self, df: DataFrame) -> DataFrame:
        """Return typed rows that have an ID and parseable values. Null strings become empty strings."""
        parsed_columns = [
            self.parsers.get(name, as_text)(name).alias(name)
            for name in self.attributes
        ]
        return df.filter(self._problem().isNull()).select(
            self.natural_key, *parsed_columns, *LOAD_ORDER
        )

    def set_aside(self, df: DataFrame) -> DataFrame:
        """Return rejected rows with their source location, reason (``problem``) and fields as a JSON ``record``."""
        record = to_json(
            struct(*(expr(f"nullif({name}, '') AS {name}") for name in self.fields))
        )
        reject_reason = when(has_unclosed_quote(df), "unclosed quote").otherwise(
            self._problem()
        )
        annotated = df.select(
            *LOAD_ORDER, reject_reason.alias("problem"), record.alias("record")
        )
        return annotated.filter("problem IS NOT NULL")


def _as_money(column: str) -> Column:
    return as_amount(column).cast(MONEY)


STORES = DimensionSource("stores", DIM_STORE, {"opened_date": as_date})
PRODUCTS = DimensionSource(
    "products", DIM_PRODUCT, {"unit_cost": _as_money, "current_price": _as_money}
)
CUSTOMERS = DimensionSource("customers", DIM_CUSTOMER, {"effective_date": as_date})
