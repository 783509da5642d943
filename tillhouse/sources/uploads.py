"""Small sales files uploaded directly by stores, read as one row per file: ``file_path``, ``file_text``.

There are many files, each with its own header. They are parsed within their partitions, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, coalesce, expr, posexplode_outer
from pyspark.sql.streaming import DataStreamReader

from tillhouse import files
from tillhouse.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    field_positions,
    extract_named_fields,
)
from tillhouse.schema import SALES_FIELDS
from tillhouse.session import small_frame

# By default, a file stream ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files in a directory, except those whose base name starts with a dot or an underscore."""
    return _read_whole_files(spark.read, path).union(read_skipped_uploads(spark, path))


def read_upload_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the files under a directory as they arrive, excluding those covered by ``read_skipped_uploads``."""
    return _read_whole_files(
        spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE), path
    )


def read_skipped_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the files that Spark's directory scan skips: empty files and files in hidden directories."""
    root = files.qualify_path(spark, path)
    file_sizes = {
        file: size
        for file, size in files.walk(spark, root)
        if not re.search("/[._][^/]*$", file)
    }
    empty_file_rows = [(file, "") for file, size in file_sizes.items() if not size]
    hidden_paths = [
        files.literal(file)
        for file, size in file_sizes.items()
        if size and re.search("/[._]", file[len(root) :])
    ]
    empty_files_df = small_frame(
        spark, empty_file_rows, "file_path string, file_text string"
    )
    return (
        empty_files_df.union(_read_whole_files(spark.read, hidden_paths))
        if hidden_paths
        else empty_files_df
    )


def _read_whole_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    text_df = reader.text(paths, wholetext=True, recursiveFileLookup=True)
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "value AS file_text",
    )


def split_uploads(uploads: DataFrame) -> DataFrame:
    """Replace ``file_text`` with two arrays: ``header`` (column names) and ``records`` (unparsed data records)."""
    return (
        uploads.withColumn("lines", split_csv_records("file_text"))
        .withColumns(
            {
                "header": coalesce(parse_csv_fields("get(lines, 0)"), array()),
                "records": expr("slice(lines, 2, size(lines))"),
            }
        )
        .drop("file_text", "lines")
    )


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Return one row per data record: file-level columns, a 1-based ``record_no`` and sales fields (null if empty)."""
    passthrough_columns = [
        column for column in uploads.columns if column != "file_text"
    ]
    return (
        split_uploads(uploads)
        .select(
            *passthrough_columns, "records", *field_positions("header", SALES_FIELDS)
        )
        .select("*", posexplode_outer("records").alias("index", "record"))
        .filter("record IS NOT NULL")
        .withColumns(
            {
                "record_no": expr("bigint(index) + 1"),
                "fields": parse_csv_fields("record"),
            }
        )
        .select(
            *passthrough_columns,
            "record_no",
            *extract_named_fields("fields", SALES_FIELDS),
        )
        .replace("", None, SALES_FIELDS)
    )
