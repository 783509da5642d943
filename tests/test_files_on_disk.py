"""Test that archived drops and uploads give the same results after being restored to files on disk."""

from __future__ import annotations

from tests.support import row, collect_sorted, write_table
from tillhouse.sources.archive import SOURCE_TABLES, DropArchive
from tillhouse.sources.drop import DropFolder


def test_restored_multipart_file_preserves_line_order(spark, tmp_path, scratch):
    line_numbers = [-(2**40), -1, 0, 9, 2**20, 10 * 2**20, 16 * 2**20, 2**62]
    for kind, table in SOURCE_TABLES.items():
        sales = (
            row(kind, transaction_id=str(n), file_name="sales_1.csv", line_no=n)
            for n in reversed(line_numbers)
        )
        write_table(
            tmp_path,
            table.name,
            table.ddl,
            (sale.values() for sale in sales if kind == "sales"),
        )
    DropArchive(spark, str(tmp_path)).restore(str(tmp_path / "drop"), empty_files=False)

    drop = DropFolder(spark, str(tmp_path / "drop")).read(scratch)
    assert [
        int(txn_id)
        for _, txn_id in collect_sorted(drop.sales, "line_no", "transaction_id")
    ] == line_numbers
    assert drop.stores.isEmpty()
