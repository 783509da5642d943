"""Check the CSV readers against Python's ``csv`` module. All malformed input is synthetic test data."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tests.support import sort_rows, collect_sorted, settings, write_source_file
from tillhouse.schema import SOURCE_FIELDS
from tillhouse.session import small_frame
from tillhouse.sources.archive import UPLOADS, DropArchive
from tillhouse.sources.csv_export import csv_writer, read_export
from tillhouse.sources.drop import DropFolder
from tillhouse.sources.uploads import read_upload_folder, parse_upload_records

VALUES = [
    "",
    "plain",
    " padded ",
    "a,b",
    '"',
    '""',
    'x"y',
    "\\",
    '\\"',
    "\n",
    "a\n\nb",
    '",\n"',
    "a\r\nb",
    "é😀",
    "#",
]


@pytest.fixture
def drop(tmp_path):
    folder = tmp_path / "drop [a+b] 100%"
    write_source_file(folder / "stores.csv", "stores", {})
    write_source_file(folder / "products.csv", "products", {})
    return folder


def generate_random_csv(kind: str, seed: int) -> str:
    """Generate CSV text with ragged rows and a shuffled header with one missing, one duplicate and one extra column."""
    rng = random.Random(seed)
    columns = rng.sample(SOURCE_FIELDS[kind], len(SOURCE_FIELDS[kind]) - 1)
    header = [*columns, columns[0], "free\ntext"]
    line_end = ["\n", "\r\n", "\r"][seed % 3]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(header)
    for _ in range(40):
        writer.writerow(
            rng.choices(VALUES, k=len(header) + rng.choice([0, 0, 0, -3, 2]))
        )
        buffer.write(
            rng.choice(
                [
                    "",
                    "",
                    "",
                    line_end,
                    f'5" nail,"half"quoted{line_end}',
                    f" {line_end}",
                ]
            )
        )
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def parse_csv_reference(text: str, kind: str) -> list[tuple]:
    """Parse with ``csv.reader`` and return each record's fields, matched by header name, and starting line number."""
    reader = csv.reader(io.StringIO(text, newline=""))
    header, records = next(reader), []
    start_line = reader.line_num + 1
    for fields in reader:
        if fields:
            fields_by_name = dict(zip(header, fields + [None] * len(header)))
            records.append(
                (
                    *(fields_by_name.get(name) for name in SOURCE_FIELDS[kind]),
                    start_line,
                )
            )
        start_line = reader.line_num + 1
    return records


def test_multi_split_read_returns_all_records_with_line_numbers(
    spark, scratch, drop, either_join
):
    kinds = {
        "products.csv": "products",
        "customers_1.csv": "customers",
        "sales_1.csv": "sales",
        "sales_2.csv": "sales",
    }
    file_contents = {
        name: generate_random_csv(kind, seed)
        for seed, (name, kind) in enumerate(kinds.items())
    }
    for name, text in file_contents.items():
        (drop / name).write_bytes(text.encode())
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "16",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        batch = DropFolder(spark, str(drop)).read(scratch)
    for kind in set(kinds.values()):
        names = [name for name in file_contents if kinds[name] == kind]
        expected = [
            (*record, name)
            for name in names
            for record in parse_csv_reference(file_contents[name], kind)
        ]
        assert collect_sorted(
            getattr(batch, kind), *SOURCE_FIELDS[kind], "line_no", "file_name"
        ) == sort_rows(expected)


def test_upload_parser_numbers_records_and_converts_empty_fields_to_null(spark):
    file_contents = {
        f"store/{seed}.csv": generate_random_csv("sales", seed) for seed in range(20)
    }
    uploads_df = small_frame(
        spark, [*file_contents.items(), ("empty", ""), ("header", "a,b\n")], UPLOADS.ddl
    )
    expected = [
        (path, record_no, *(field or None for field in record[:-1]))
        for path, text in file_contents.items()
        for record_no, record in enumerate(parse_csv_reference(text, "sales"), 1)
    ]
    assert collect_sorted(parse_upload_records(uploads_df)) == sort_rows(expected)


def test_reads_only_unprocessed_files_matching_source_pattern(spark, scratch, drop):
    expected_files = ["sales_.csv", "sales_a b+c%20[1]{2}*.csv", "sales_día.csv"]
    for name in [
        *expected_files,
        "sales_old.csv",
        "SALES_1.csv",
        "sales_1.csv.tmp",
        "old_sales_1.csv",
    ]:
        write_source_file(drop / name, "sales", {"transaction_id": name})
    (drop / "sales_void.csv").touch()
    ledger_df = small_frame(
        spark, [("sales_old.csv",), ("sales_gone.csv",)], "file_name string"
    )
    batch = DropFolder(spark, str(drop)).read(scratch, ledger_df)
    assert collect_sorted(batch.sales, "file_name", "transaction_id") == [
        (name, name) for name in expected_files
    ]
    assert dict(collect_sorted(batch.files)) == {
        **dict.fromkeys([*expected_files, "sales_void.csv"], False),
        "sales_old.csv": True,
    }
    assert batch.settled == {"customers"}


def test_line_numbers_continue_across_part_files(spark, scratch, drop):
    for part in (99_999, 100_000, 2):
        write_source_file(
            drop / "sales_1.csv" / f"part-{part:05d}.csv",
            "sales",
            {"transaction_id": str(part)},
        )
    batch = DropFolder(spark, str(drop)).read(scratch)
    assert collect_sorted(batch.sales, "line_no", "transaction_id") == [
        (2, "2"),
        (4, "99999"),
        (6, "100000"),
    ]


def test_strips_byte_order_mark_from_header(spark, scratch, drop):
    (drop / "sales_1.csv").write_text("transaction_id\nT1\n", encoding="utf-8-sig")
    assert collect_sorted(
        DropFolder(spark, str(drop)).read(scratch).sales, "transaction_id"
    ) == [("T1",)]


def test_unclosed_quote_corrupts_only_one_record_regardless_of_file_length(
    spark, scratch, drop
):
    file_specs = {
        "sales_short.csv": (10, ""),
        "sales_long.csv": (200_000, ""),
        "sales_quoted.csv": (10, '"T\n4"\n'),
    }
    for name, (num_lines, suffix) in file_specs.items():
        (drop / name).write_text(
            'transaction_id\nT1\n"T2\n' + "T3\n" * num_lines + suffix
        )
    sales_df = DropFolder(spark, str(drop)).read(scratch).sales
    counts_df = sales_df.groupBy("file_name", "transaction_id").count()
    expected = [
        (name, *pair)
        for name, (num_lines, _) in file_specs.items()
        for pair in [("T1", 1), (None, 1), ("T3", num_lines)]
    ]
    assert collect_sorted(counts_df) == sort_rows(
        [*expected, ("sales_quoted.csv", "T\n4", 1)]
    )
    assert (
        collect_sorted(sales_df.filter("transaction_id IS NULL"), "line_no")
        == [(3,)] * 3
    )


def test_handles_mixed_line_endings(spark, scratch, drop):
    (drop / "sales_1.csv").write_bytes(b"transaction_id\rT1\rT2\r\nT3\n\rT4\r")
    batch = DropFolder(spark, str(drop)).read(scratch)
    assert collect_sorted(batch.sales, "line_no", "transaction_id") == [
        (2, "T1"),
        (3, "T2"),
        (4, "T3"),
        (6, "T4"),
    ]


def test_read_upload_folder_includes_empty_files_and_hidden_directories(
    spark, tmp_path
):
    file_contents = {
        "a/sales_u.csv": "",
        "b/sales_u.csv": "x\n",
        "_s9/sales_h.csv": "y\r\n",
        "a/.old [1]/sales_o.csv": "z",
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    expected = {f"file:{tmp_path}/{name}": text for name, text in file_contents.items()}
    assert collect_sorted(read_upload_folder(spark, str(tmp_path))) == sorted(
        expected.items()
    )


def test_drop_folder_requires_store_and_product_files(spark, scratch, tmp_path):
    write_source_file(tmp_path / "stores.csv", "stores", {})
    with pytest.raises(FileNotFoundError, match="products.csv"):
        DropFolder(spark, str(tmp_path)).read(scratch)


def test_archive_restore_round_trip_preserves_rows(spark, odd_dir, tmp_path):
    original = DropArchive(spark, odd_dir)
    original.restore(str(tmp_path / "drop"))
    recreated = DropArchive.create(
        DropFolder(spark, str(tmp_path / "drop")), str(tmp_path / "archive")
    )

    def collect_in_load_order(archive, kind):
        return (
            archive.rows(kind)
            .orderBy("file_name", "line_no")
            .drop("line_no")
            .fillna("")
            .collect()
        )

    for kind in SOURCE_FIELDS:
        assert collect_in_load_order(recreated, kind) == collect_in_load_order(
            original, kind
        )
    assert ("sales_empty.csv", "sales") in collect_sorted(
        recreated.listing, "file_name", "kind"
    )


def test_csv_export_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        *VALUES,
        " ",
        "\r",
        "a\rb",
        "\0",
        "\t",
        "NULL",
        "\\N",
        '"a"',
        '"\\',
        "\ufeffa",
    ]
    rows = [(first, second, 1) for first in texts for second in texts]
    ddl = "first string, second string, units int"
    csv_writer(small_frame(spark, rows, ddl)).save(str(tmp_path / "out"))
    assert collect_sorted(read_export(spark, str(tmp_path / "out"), ddl)) == sort_rows(
        rows
    )

    parts = (
        io.StringIO(part.read_bytes().decode(), newline="")
        for part in (tmp_path / "out").glob("*.csv")
    )
    stdlib_rows = [
        (record["first"], record["second"], 1)
        for part in parts
        for record in csv.DictReader(part)
    ]
    assert sort_rows(stdlib_rows) == sort_rows(rows)
