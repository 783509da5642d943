"""Acceptance tests on two days of synthetic data for a small retail chain, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from tests.corner_shop import read_exported_mart
from tests.support import collect_sorted, write_source_file
from tillhouse import Warehouse, load_folder, open_warehouse
from tillhouse.functions.parsing import as_amount
from tillhouse.models import shoppers
from tillhouse.plans import marts
from tillhouse.reports import estimates, inventory, segments, trends
from tillhouse.schema import DIM_PRODUCT, FACT_SALES

EXPECTED_ROW_COUNTS = {
    "FactSales": 9,
    "DimCustomer": 7,
    "DimProduct": 6,
    "DimStore": 4,
    "DimDate": 2,
    "etl_rejections": 2,
}
# Store, customer, product and quantity of each sale. Every unit sells for 2.50 and costs 1.00.
EXPECTED_SALES = {
    "01": [(1, 1, 1, 2), (2, 2, 2, 2), (3, 3, 3, 4), (4, 4, 4, 1), (1, 5, 5, 1)],
    "02": [
        (2, 2, 1, 2),
        (3, 6, 2, 2),
        (4, 1, 6, 3),
        (1, 3, 6, 3),
        (1, 99, 1, 1),
        (1, 1, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Load both days of data. On day two, customer 2 changes segment from Value to Family and customer 6 is added."""
    root = tmp_path_factory.mktemp("chain")
    stores = (
        {"store_id": f"S{n}", "region": "North" if n < 3 else "South"}
        for n in range(1, 5)
    )
    products = (
        {"product_id": f"P{n}", "product_name": f"Item {n}"} for n in range(1, 7)
    )
    write_source_file(root / "drop" / "stores.csv", "stores", *stores)
    write_source_file(root / "drop" / "products.csv", "products", *products)
    for day, segment_names in {
        "01": ["Value"] * 5,
        "02": ["Value", "Family", *["Value"] * 4],
    }.items():
        date_override = {"effective_date": f"2024-03-{day}"}
        customers = (
            {"customer_id": f"C{n}", "segment": name, **date_override}
            for n, name in enumerate(segment_names, 1)
        )
        sales = (
            {
                "transaction_id": f"T{day}{n}",
                "sale_date": f"2024-03-{day}",
                "quantity": units,
                "discount_amount": 0,
            }
            | {
                "store_id": f"S{store}",
                "customer_id": f"C{customer}",
                "product_id": f"P{product}",
            }
            for n, (store, customer, product, units) in enumerate(EXPECTED_SALES[day])
        )
        write_source_file(
            root / "drop" / f"customers_{day}.csv", "customers", *customers
        )
        write_source_file(root / "drop" / f"sales_{day}.csv", "sales", *sales)
    load_folder(spark, *(str(root / name) for name in ("drop", "warehouse", "marts")))
    return root


@pytest.fixture
def copy(spark, chain, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "copy"))
    warehouse.adopt(open_warehouse(spark, str(chain / "warehouse")))
    return warehouse


def test_failed_export_preserves_existing_marts(chain, copy, monkeypatch):
    monkeypatch.setattr(
        marts.Mart,
        "sort",
        lambda _, df: df.selectExpr("string(raise_error('disk full')) AS x"),
    )
    with pytest.raises(Exception, match="disk full"):
        marts.export_marts(copy, str(chain / "marts"))
    assert read_exported_mart(chain / "marts" / "sales_trends")[1:] == [
        [f"2024-03-{day}", region, "5", "12.50", "7.50"]
        for day in EXPECTED_SALES
        for region in ("North", "South")
    ]
    assert read_exported_mart(chain / "marts" / "customer_segments")[1:] == [
        ["Value", "Bronze", "6", "45.00", "5.63"],
        ["Family", "Bronze", "1", "5.00", "5.00"],
    ]
    assert [
        name[-1]
        for _, name, *_ in read_exported_mart(chain / "marts" / "inventory_analysis")[
            1:
        ]
    ] == list("612345")


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            trends.daily_net_and_margin,
            [(date(2024, 3, day), 25, 15, 0.6) for day in (1, 2)],
        ),
        (trends.region_units, [("North", 2, 10, 0.5), ("South", 2, 10, 0.5)]),
        (segments.segment_ranking, [("Family", 5, 0.1, 2), ("Value", 45, 0.9, 1)]),
        (segments.tier_customers, [("Bronze", 6, 9, Decimal("5.56"))]),
        (inventory.category_pricing, [("Pantry", 6, 20, 50, 30, 0.6, 0.0, 0)]),
    ],
)
def test_dashboard_metrics(spark, chain, report, expected):
    assert collect_sorted(report(spark, str(chain / "warehouse"))) == expected


def test_segment_buyers_uses_stored_sketches_without_scanning_facts(spark, copy):
    rows_from_facts = collect_sorted(estimates.segment_buyers(spark, copy.root))
    estimates.refresh_buyer_sketches(copy)
    from_sketches_df = estimates.segment_buyers(spark, copy.root)
    assert all(
        estimates.BUYER_SKETCHES.name in file for file in from_sketches_df.inputFiles()
    )
    assert collect_sorted(from_sketches_df) == rows_from_facts
    assert rows_from_facts[2:] == [
        ("all", "Family", "Bronze", 1),
        ("all", "Value", "Bronze", 6),
    ]


def test_each_category_gets_unique_feature_index(spark, copy, scratch):
    transaction = copy.begin()
    exploded_keys = {"product_key": explode(sequence(lit(1).cast("long"), lit(400)))}
    products_df = (
        transaction.products.limit(1)
        .withColumns(exploded_keys)
        .withColumn("category", expr("string(product_key)"))
    )
    transaction.replace(DIM_PRODUCT, products_df)
    transaction.replace(
        FACT_SALES, transaction.sales.limit(1).withColumns(exploded_keys)
    )
    sales_df, num_features = shoppers.sales_by_category(transaction, scratch)
    assert (num_features, collect_sorted(sales_df, "place")) == (
        400,
        [(index,) for index in range(400)],
    )


def test_zero_amount_parses_with_any_exponent(spark):
    input_df = spark.sql("SELECT explode(array('0e40', '0e9999', '1e40')) AS text")
    assert collect_sorted(input_df.select(as_amount("text").alias("amount"))) == [
        (None,),
        (Decimal(0),),
        (Decimal(0),),
    ]
