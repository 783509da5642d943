from __future__ import annotations

import os

import pytest

from tests.corner_shop import DAY_ONE_FILES, DAY_TWO_FILES, deliver, read_exported_mart
from tests.support import collect_sorted, write_source_file
from tillhouse import open_warehouse
from tillhouse.cli import main


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands each ``@name`` argument to ``tmp_path / name``."""
    return lambda command: main(
        [str(tmp_path / arg[1:]) if arg[0] == "@" else arg for arg in command.split()]
    )


def test_drop_batch_load_strict_rejection_dry_run_and_streaming_load(
    spark, run, tmp_path, capsys
):
    deliver(tmp_path / "drop", DAY_ONE_FILES)
    assert run("load @drop @warehouse") == 0
    assert "sales_03_01.csv" in capsys.readouterr().out

    deliver(tmp_path / "drop", DAY_TWO_FILES)
    assert run("load @drop @warehouse --strict") == 1
    assert "unreadable value" in capsys.readouterr().out
    assert run("load @drop @warehouse --strict --out @offenders") == 1
    assert collect_sorted(spark.read.parquet(str(tmp_path / "offenders"))) == [
        ("customers_03_02.csv", 5, "unreadable value")
    ]

    run("capture @drop @warehouse @capture")
    run("query steps.fact_append @capture --out @result")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "result")), "transaction_id"
    ) == [("T4",), ("T5",)]
    assert open_warehouse(spark, str(tmp_path / "warehouse")).sales.count() == 2

    run("follow-drop @drop @warehouse")
    run("upkeep @warehouse")
    run("marts @warehouse @marts")
    assert [
        units
        for _, _, units, *_ in read_exported_mart(tmp_path / "marts" / "sales_trends")[
            1:
        ]
    ] == ["6", "1", "2"]


def test_uploads_load_exactly_once_across_batch_and_streaming(spark, run, tmp_path):
    def write_upload(path, transaction_id):
        write_source_file(
            tmp_path / "uploads" / path, "sales", {"transaction_id": transaction_id}
        )

    deliver(tmp_path / "drop", DAY_ONE_FILES)
    run("load @drop @warehouse --out @summary")
    summary = spark.read.parquet(str(tmp_path / "summary")).collect()
    assert summary == [
        ("customers_03_01.csv", False, 2, 0),
        ("sales_03_01.csv", False, 2, 1),
    ]
    write_upload("east/sales_a+b c.csv", "U1")
    run("uploads @uploads @warehouse")
    write_upload("west/sales_a+b c.csv", "same name")
    run("follow-uploads @uploads @warehouse")
    write_upload("west/sales_old.csv", "U2")
    os.utime(tmp_path / "uploads" / "west" / "sales_old.csv", (10**9, 10**9))
    run("follow-uploads @uploads @warehouse")

    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    assert collect_sorted(warehouse.sales, "transaction_id") == [
        ("T1",),
        ("T2",),
        ("U1",),
        ("U2",),
    ]
    assert collect_sorted(warehouse.ledger, "file_name")[2:] == [
        ("sales_a+b c.csv",),
        ("sales_old.csv",),
    ]


def test_listed_query_runs_on_imported_extract(run, odd_dir, capsys):
    run("queries")
    assert "warehouse_audits.row_counts" in capsys.readouterr().out
    run(f"adopt {odd_dir} @warehouse")
    run("query warehouse_audits.row_counts @warehouse")
    assert "|FactSales|900|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "line",
    ["marts @typo @marts", "upkeep @typo", "load @typo @new", "adopt @typo @new"],
)
def test_missing_directory_reports_error_and_writes_nothing(
    run, tmp_path, capsys, line
):
    assert run(line) == 2
    assert "typo holds n" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_sql_command_resolves_warehouse_table_names(spark, odd_dir, capsys):
    main(
        [
            "sql",
            "SELECT count(*) AS n FROM FactSales f LEFT JOIN DimDate d ON f.date_key = d.date_key",
            odd_dir,
        ]
    )
    assert "|900|" in capsys.readouterr().out
