"""Check reports against hand-calculated results for five synthetic sales that include ties and zero divisors."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.support import VALID_ROWS, row, collect_sorted, write_table
from tillhouse.reports import impact, inventory, losses, segments, trends
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    LEDGER,
    MONEY,
)
from tillhouse.sources.archive import SOURCE_TABLES
from tillhouse.sources.warehouse import EXTRACT_MONEY_TYPE, EXTRACT_NAMES

EVE = date(2023, 12, 31)
FIRST = date(2024, 2, 1)
SECOND = date(2024, 2, 2)
START, OPEN = date(2023, 1, 1), date(9999, 12, 31)
LOADED_AT = datetime(2024, 2, 3, tzinfo=UTC)

REGIONS = {1: "North", 2: "South", 3: "East"}
PRODUCTS = {
    1: ("Oats", "Pantry"),
    2: ("Rice", "Pantry"),
    3: ("Soap", "Home"),
    4: ("Twine", "Home"),
}
CUSTOMER_VERSIONS = {
    1: ("C1", "Value", START, date(2024, 1, 31)),
    2: ("C1", "Family", FIRST, OPEN),
    3: ("C2", "Value", START, OPEN),
}
# Sale date, customer key, product key, store key, units, net sales and margin. The East region has zero net sales.
SALES = [
    (EVE, 1, 1, 1, 4, 40, 10),
    (EVE, 3, 3, 2, 1, 40, 30),
    (FIRST, 2, 2, 1, 4, 20, 15),
    (SECOND, 3, 1, 3, 1, 0, -1),
    (SECOND, 3, 2, 3, 1, 0, -4),
]
# The file name sales_01.csv is already recorded in the ledger.
DROP = {
    "stores": [{"region": "West"}, {"store_id": ""}],
    "products": [
        {"product_name": "Oats", "unit_cost": "2"},
        {"product_id": "P2", "unit_cost": "$1"},
    ],
    "customers": [
        {"customer_id": "C2", "segment": "Family", "effective_date": "2024-02-02"}
    ],
    "sales": [
        *(
            {"file_name": "sales_01.csv", "transaction_id": txn_id}
            for txn_id in ("T1", "T8", "T8", "T9")
        ),
        *(
            {"file_name": "sales_02.csv", "transaction_id": txn_id, "store_id": " s1"}
            for txn_id in ("T9", "T10")
        ),
        {"file_name": "sales_02.csv", "transaction_id": "T11", "product_id": "P99"},
    ],
}

EXPECTED_RESULTS = {
    trends.total_cards: [(5, 100, 50)],
    trends.daily_net_and_margin: [
        (EVE, 80, 40, 0.5),
        (FIRST, 20, 15, 0.75),
        (SECOND, 0, -5, None),
    ],
    trends.region_units: [
        ("East", 1, 2, 2 / 11),
        ("North", 1, 8, 8 / 11),
        ("South", 1, 1, 1 / 11),
    ],
    trends.region_contributions: [
        (EVE, "North", 40, 0.5, 1),
        (EVE, "South", 40, 0.5, 1),
        (FIRST, "North", 20, 1.0, 1),
        (SECOND, "East", 0, None, 1),
    ],
    trends.margin_against_revenue: [
        ("East", 1, None, None),
        ("North", 2, -1.0, -0.25),
        ("South", 1, None, None),
    ],
    trends.region_review: [
        ("East", 0, 0, None, None, False),
        ("North", 20, 40, -0.5, 0.75, True),
        ("South", 0, 40, -1.0, None, True),
    ],
    trends.calendar_drilldown: [
        *(
            (2023, *quarter_month, 1, 5, 80, 40)
            for quarter_month in [(None, None), (4, None), (4, 12)]
        ),
        *(
            (2024, *quarter_month, 2, 6, 20, 10)
            for quarter_month in [(None, None), (1, None), (1, 2)]
        ),
    ],
    segments.segment_ranking: [("Family", 20, 0.2, 2), ("Value", 80, 0.8, 1)],
    segments.tier_customers: [("Bronze", 2, 5, 20)],
    segments.segment_attribution: [("Family", 20, 60, 40, 0), ("Value", 80, 40, 0, 40)],
    inventory.slicer_totals: [
        (None, None, 11, 100, 50),
        (None, "Home", 1, 40, 30),
        (None, "Pantry", 10, 60, 20),
        *(("East", category, 2, 0, -5) for category in (None, "Pantry")),
        *(("North", category, 8, 60, 25) for category in (None, "Pantry")),
        *(("South", category, 1, 40, 30) for category in (None, "Home")),
    ],
    inventory.top_products: [
        (1, "Oats", 5, 40),
        (2, "Rice", 5, 20),
        (3, "Soap", 1, 40),
    ],
    inventory.top_products_by_category: [
        ("Home", 1, "Soap", 1, 1.0),
        ("Pantry", 1, "Oats", 5, 0.5),
        ("Pantry", 2, "Rice", 5, 0.5),
    ],
    inventory.low_margin_sellers: [("Pantry", "Oats", 5, 40, 9, 0.225)],
    inventory.category_pricing: [
        ("Home", 1, 1, 40, 30, 0.75, 0.0, 0),
        ("Pantry", 2, 10, 60, 20, 1 / 3, 0.0, 2),
    ],
    inventory.stalled_products: [
        ("P3", "Home", EVE, 33, 1),
        ("P4", "Home", None, None, 0),
    ],
    impact.margin_at_new_cost: [("P1", 1, 2, 5, 9, 30)],
    impact.facts_on_outdated_version: [
        (key, "C2", START, SECOND, "Value", "Family", 0) for key in (4, 5)
    ],
    losses.skipped_transactions: [("sales_01.csv", 2, "T8")],
    losses.misspelled_ids: [("store_id", " s1", "S1", 2)],
    losses.overwritten_values: [
        ("DimProduct", "P1", "unit_cost", "1.00", "2.00"),
        ("DimStore", "S1", "region", "North", "West"),
    ],
}


def to_date_key(day: date) -> int:
    return int(f"{day:%Y%m%d}")


@pytest.fixture(scope="module")
def capture(spark, tmp_path_factory):
    capture_dir = tmp_path_factory.mktemp("worked")
    rows_by_table = {
        DIM_STORE: [
            (n, f"S{n}", "Mill Lane", "Ashby", "OH", region, date(2020, 5, 1))
            for n, region in REGIONS.items()
        ],
        DIM_PRODUCT: [
            (n, f"P{n}", *attrs, "Fieldfare", Decimal(1), Decimal("2.5"))
            for n, attrs in PRODUCTS.items()
        ],
        DIM_CUSTOMER: [
            (
                n,
                customer_id,
                *VALID_ROWS["customers"][1:6],
                segment,
                "Bronze",
                start,
                end,
                end == OPEN,
            )
            for n, (customer_id, segment, start, end) in CUSTOMER_VERSIONS.items()
        ],
        DIM_DATE: [
            (
                to_date_key(day),
                day,
                day.day,
                day.month,
                f"{day:%B}",
                (day.month + 2) // 3,
                day.year,
                f"{day:%A}",
            )
            for day in (EVE, FIRST, SECOND)
        ],
        FACT_SALES: [
            (
                n,
                f"T{n}",
                to_date_key(day),
                *keys,
                units,
                *map(Decimal, (net // units, 0, net, net, margin)),
                "Cash",
                LOADED_AT,
            )
            for n, (day, *keys, units, net, margin) in enumerate(SALES, 1)
        ],
        LEDGER: [("sales_01.csv", LOADED_AT, 5, 0)],
    }
    for table, rows in rows_by_table.items():
        write_table(
            capture_dir,
            EXTRACT_NAMES[table],
            table.ddl.replace(MONEY, EXTRACT_MONEY_TYPE),
            rows,
        )
    for kind, table in SOURCE_TABLES.items():
        records = (
            {"file_name": f"{kind}_02.csv", "line_no": n, **row(kind, **overrides)}
            for n, overrides in enumerate(DROP[kind], 1)
        )
        write_table(
            capture_dir,
            table.name,
            table.ddl,
            ([record[column] for column in table.columns] for record in records),
        )
    return str(capture_dir)


@pytest.mark.parametrize("report", EXPECTED_RESULTS, ids=lambda report: report.__name__)
def test_report_matches_hand_calculated_result(spark, capture, report):
    assert collect_sorted(report(spark, capture)) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        )
        for expected_row in EXPECTED_RESULTS[report]
    ]
