"""Generate a small drop archive and warehouse extract covering a wide range of edge cases.

All names, addresses and malformed values are synthetic. The data is skewed: the store, product, customer and
transaction IDs each have one hot key that accounts for about a third of the rows.
"""

from __future__ import annotations

import calendar
import csv
import io
import random
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from tests.support import write_table
from tillhouse import schema
from tillhouse.sources.warehouse import EXTRACT_MONEY_TYPE, EXTRACT_NAMES

LAST_DAY = date(2024, 2, 18)
OPEN_END_DATE = date(9999, 12, 31)
LOADED_AT = datetime(2024, 2, 19, 2, tzinfo=timezone.utc)

EDGE_CASE_STRINGS = [None, "", " ", " padded ", "a,b", 'say "hi"', '"', "back\\", '\\"']
EDGE_CASE_STRINGS += ["two\nlines", "cr\r\nlf", "Zoë😀", "NULL"]
EDGE_CASE_DATES = [
    None,
    "",
    "2024",
    "2024-3-7",
    "2024-02-30",
    " 2024-03-07",
    "2024-03-07\n",
    "0001-01-01",
    "9999-12-31",
]
EDGE_CASE_INTEGERS = [
    None,
    "",
    "0",
    "-1",
    " +3 ",
    "3.0",
    "1_000",
    "2147483647",
    "2147483648",
    "٣",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "-0.01",
    ".25",
    "7.",
    "1e1",
    " 2.675 ",
    "0.0000004",
    "nan",
    "4,98",
    "999999999999.999999",
]

STORE_IDS = [f"S{n}" for n in range(7)]
PRODUCT_IDS = [f"P{n}" for n in range(16)]
CUSTOMER_IDS = [f"CU{n:09d}" for n in range(30)]
FILE_DATE_SUFFIXES = [
    "2024_02_17",
    "2024_02_20",
    "2024_03_01",
    "2024_03_01 b+%[1]",
    "2024_03_11",
    "2024_03_20",
]


class EdgeCaseGenerator(random.Random):
    """Random test data generator. Each public method returns the rows for one table."""

    def _hot(self, values: list[str]) -> str:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def _mostly(
        self, valid_value: object, edge_cases: list, edge_case_rate: float = 0.06
    ) -> str | None:
        return (
            self.choice(edge_cases)
            if self.random() < edge_case_rate
            else str(valid_value)
        )

    def _text(self, *valid_values: str) -> str | None:
        return self._mostly(self.choice(valid_values), [*EDGE_CASE_STRINGS, "x" * 200])

    def _day(self, min_offset: int, max_offset: int) -> date:
        return LAST_DAY + timedelta(self.randint(min_offset, max_offset))

    def _money(self, max_amount: int) -> Decimal:
        return Decimal(self.randint(0, max_amount * 100)).scaleb(-2)

    def _person(self, customer_id: str) -> tuple:
        email = self._mostly(
            f"{customer_id}@example.org",
            [" Shared@example.org", "shared@example.org", "no@x.invalid"],
        )
        segment_and_tier = self._text("Value", "Family"), self._text(
            "Gold", "Gold", "Silver"
        )
        return self._text("Kit"), "Vale", email, "Ashby", "OH", *segment_and_tier

    def _one_of(self, ids: list[str]) -> str | None:
        valid_id = self._hot(ids)
        return self._mostly(
            valid_id,
            [*EDGE_CASE_STRINGS, *[valid_id.lower(), f" {valid_id}"] * 3],
            0.05,
        )

    def _sale(self) -> tuple:
        return (
            self._mostly(
                self._hot([f"T{n}" for n in range(2000, 800, -1)]), EDGE_CASE_STRINGS
            ),
            self._mostly(self._day(-20, 40), EDGE_CASE_DATES),
            *map(self._one_of, (STORE_IDS, CUSTOMER_IDS, PRODUCT_IDS)),
            self._mostly(self.randint(1, 6), EDGE_CASE_INTEGERS),
            self._mostly(self._money(20), EDGE_CASE_AMOUNTS, 0.15),
            self._mostly(self._money(1), EDGE_CASE_AMOUNTS),
            self._text("Cash", "Card"),
        )

    def _lines(self, kind: str, rows: list[tuple]) -> list[tuple]:
        return [
            (*fields, f"{kind}_{self.choice(FILE_DATE_SUFFIXES)}.csv", 3 * n)
            for n, fields in enumerate(rows)
        ]

    def raw_sales(self) -> list[tuple]:
        return self._lines("sales", [self._sale() for _ in range(900)])

    def raw_customers(self) -> list[tuple]:
        rows = [
            (
                self._mostly(customer_id, EDGE_CASE_STRINGS),
                *self._person(customer_id),
                self._mostly(self._day(-40, 30), EDGE_CASE_DATES),
            )
            for customer_id in (self._hot(CUSTOMER_IDS[:24]) for _ in range(220))
        ]
        return self._lines("customers", rows)

    def _product(self) -> tuple:
        return (
            self._text(*"ABCDEFGHIJ"),
            self._text("Dairy", "Bakery", "DAIRY"),
            self._text("Fieldfare"),
        )

    def raw_products(self) -> list[tuple]:
        ids = PRODUCT_IDS[:3] + self.choices(PRODUCT_IDS[5:], k=20) + [None, "", " "]
        amounts = [
            [self._mostly(self._money(9), EDGE_CASE_AMOUNTS, 0.2) for _ in range(2)]
            for _ in ids
        ]
        return [
            (product_id, *self._product(), *amounts[n], n)
            for n, product_id in enumerate(ids)
        ]

    def _store(self) -> tuple:
        return (
            self._text("Mill Lane"),
            "Ashby",
            "OH",
            self.choice(["North", "north", "South", "", 'Far, "far"\nout']),
        )

    def raw_stores(self) -> list[tuple]:
        ids = STORE_IDS[2:] + STORE_IDS[4:] + [None, ""]
        return [
            (
                store_id,
                *self._store(),
                self._mostly("2020-5-1", EDGE_CASE_DATES, 0.3),
                n,
            )
            for n, store_id in enumerate(ids)
        ]

    def drop_listing(self) -> list[tuple]:
        names = [
            f"{kind}_{suffix}.csv"
            for kind in schema.DAILY_KINDS
            for suffix in [*FILE_DATE_SUFFIXES[:-1], "empty", ""]
        ]
        names += ["stores.csv", "products.csv", "SALES_1.csv", "sales_1.csv.tmp"]
        return [
            (name, datetime.combine(self._day(0, 40), time(23, 59), timezone.utc))
            for name in names
        ]

    def _upload(self) -> str:
        columns = list(schema.SALES_FIELDS)
        header = self.choice(
            [
                columns,
                columns,
                columns[::-1],
                columns[1:],
                [*columns, "note"],
                [*columns, "quantity"],
            ]
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(self.randint(0, 12)):
            sale = dict(zip(columns, self._sale()))
            fields = [sale.get(name, "n/a") for name in header]
            writer.writerow(
                self.choices(
                    [fields, fields[:4], [*fields, "more"], []], [12, 1, 1, 1]
                )[0]
            )
        return (
            buffer.getvalue().rstrip("\r\n")
            if self.random() < 0.3
            else buffer.getvalue()
        )

    def store_uploads(self) -> list[tuple]:
        names = [f"sales_{n}.csv" for n in range(8)] + [
            "sales_2024_02_17.csv",
            "sales_9.tmp",
        ]
        uploads = [
            (folder + name, self._upload())
            for folder in ("east/", "west/a/", "")
            for name in names
        ]
        return [*self.sample(uploads, 22), ("east/sales_nothing.csv", "")]

    def wh_stores(self) -> list[tuple]:
        return [
            (n + 1, store_id, *_fill_nulls(self._store()), self._day(-200, -60))
            for n, store_id in enumerate(STORE_IDS[:5])
        ]

    def wh_products(self) -> list[tuple]:
        return [
            (
                2**33 + n,
                product_id,
                *_fill_nulls(self._product()),
                self._money(9),
                self._money(12),
            )
            for n, product_id in enumerate(PRODUCT_IDS[:13])
        ]

    def wh_customers(self) -> list[tuple]:
        versions = []
        for customer_id in CUSTOMER_IDS[:1] + CUSTOMER_IDS[8:]:
            start_dates = sorted(
                {self._day(-200, 0) for _ in range(self.randint(1, 5))}
            )
            for start, end in zip(
                start_dates,
                [next_start - timedelta(1) for next_start in start_dates[1:]]
                + [OPEN_END_DATE],
            ):
                end = self.choices(
                    [end, OPEN_END_DATE, self._day(-200, 20)], [8, 1, 2]
                )[0]
                is_current = (start == start_dates[-1]) != (self.random() < 0.1)
                versions.append(
                    (
                        len(versions),
                        customer_id,
                        *_fill_nulls(self._person(customer_id)),
                        start,
                        end,
                        is_current,
                    )
                )
        return versions

    def wh_dates(self) -> list[tuple]:
        return [
            make_dim_date_row(LAST_DAY - timedelta(days_ago))
            for days_ago in range(150)
            if days_ago % 13 != 5
        ]

    def wh_sales(self) -> list[tuple]:
        facts = []
        for n in range(900):
            quantity = self.choice([-1, 0, 1, 1, 1, 2, 3, 7])
            price = self._money(12)
            discount = self._money(1)
            gross = quantity * price + (self.random() < 0.02)
            basket_rng = EdgeCaseGenerator(n // 3)
            date_key = make_dim_date_row(basket_rng._day(-150, 0))[0]
            customer_key = basket_rng._hot(list(range(80)))
            store_key = basket_rng._hot([1, 2, 3, 5, 6])
            keys = (
                date_key,
                customer_key,
                self._hot([2**33 + k for k in (*range(11), 13)]),
                store_key,
            )
            measures = (
                quantity,
                price,
                discount,
                gross,
                gross - discount,
                gross - discount - self._money(9),
            )
            facts.append((7 * n, f"T{n}", *keys, *measures, "Cash", LOADED_AT))
        return facts

    def wh_ledger(self) -> list[tuple]:
        return [
            (f"{kind}_{suffix}.csv", LOADED_AT, 5, 1)
            for kind in schema.DAILY_KINDS
            for suffix in ("old", FILE_DATE_SUFFIXES[0])
        ]


def _fill_nulls(values: tuple) -> tuple:
    return tuple(value or "" for value in values)


def make_dim_date_row(day: date) -> tuple:
    """Build the date dimension row for the given date."""
    month_fields = day.month, calendar.month_name[day.month], (day.month + 2) // 3
    return (
        int(f"{day:%Y%m%d}"),
        day,
        day.day,
        *month_fields,
        day.year,
        calendar.day_name[day.weekday()],
    )


def get_table_schemas() -> dict[str, str]:
    """Return the DDL schema of each archive and extract table, keyed by table name."""
    schemas = {
        name: table.ddl.replace(schema.MONEY, EXTRACT_MONEY_TYPE)
        for table, name in EXTRACT_NAMES.items()
    }
    for kind, fields in schema.SOURCE_FIELDS.items():
        string_columns = (
            [*fields, "file_name"] if kind in schema.DAILY_KINDS else fields
        )
        schemas[f"raw_{kind}"] = (
            "".join(f"{name} string, " for name in string_columns) + "line_no bigint"
        )
    schemas["drop_listing"] = "file_name string, arrived_at timestamp"
    schemas["store_uploads"] = "file_path string, file_text string"
    return schemas


def make_edge_case_rows(table_name: str) -> list[tuple]:
    return getattr(EdgeCaseGenerator(table_name), table_name)()


def write_edge_case_tables(folder: Path, **overrides: list[tuple]) -> str:
    """Write all tables with their rows in random order. Keyword arguments override the rows of individual tables."""
    for name, ddl in get_table_schemas().items():
        rows = overrides[name] if name in overrides else make_edge_case_rows(name)
        write_table(folder, name, ddl, random.Random(name).sample(rows, len(rows)))
    return str(folder)
