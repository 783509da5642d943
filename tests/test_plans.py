"""Test the physical plans of report queries."""

from __future__ import annotations

import re

import pytest

from tests.corner_shop import DAY_ONE_FILES, deliver
from tests.support import get_query_plan, settings
from tillhouse import open_warehouse
from tillhouse.catalog import available_queries
from tillhouse.operators.validation import validate_sales
from tillhouse.plans.sales import read_dimensions
from tillhouse.reports import inventory, segments, trends
from tillhouse.sources.drop import DropFolder

REPORTS = {
    name: query
    for name, query in available_queries().items()
    if ".reports." in query.__module__
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(spark, odd_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_query_plan(REPORTS[name](spark, odd_dir)),
    )


def test_csv_validation_codegen_stays_below_jit_method_size_limit(
    spark, scratch, odd_dir, tmp_path
):
    drop = DropFolder(spark, deliver(tmp_path, DAY_ONE_FILES)).read(scratch)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        codegen_plan = get_query_plan(
            validate_sales(drop.sales, read_dimensions(open_warehouse(spark, odd_dir))),
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_plan))) < 8000


def test_report_prunes_unused_fact_columns(spark, odd_dir):
    [columns] = re.findall(
        r"FileScan parquet \[([^]]*quantity[^]]*)]",
        get_query_plan(trends.region_units(spark, odd_dir)),
    )
    assert re.findall(r"(\w+)#", columns) == ["date_key", "store_key", "quantity"]


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (trends.sales_trends, lambda row: (row.full_date, row.region)),
        (
            segments.customer_segments,
            lambda row: (-row.net_sales, row.segment, row.loyalty_tier),
        ),
        (
            inventory.product_performance,
            lambda row: (-row.units_sold, row.category, row.product_name),
        ),
    ],
)
def test_main_reports_return_sorted_rows(spark, odd_dir, report, order):
    rows = report(spark, odd_dir).collect()
    assert rows == sorted(rows, key=order)
