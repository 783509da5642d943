"""Read CSV files, resolving fields by header name and tracking line numbers.

Spark's CSV reader cannot do this: it binds fields by position, does not expose line numbers, and reads
each file in a single task in multiline mode. This module scans files as text lines, one task per
split. The lines are staged once in scratch storage, since a second scan could produce different
splits or see modified files. A metadata table with one row per split then supplies each line's number
and file header.

Lines may end in LF, CRLF or CR. A record with an unclosed quote consists of its first line only. It has no
values and is flagged, so a load rejects or quarantines it with that reason. Subsequent lines are parsed normally.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    when,
)

from tillhouse import files
from tillhouse.functions.csv_text import (
    UNCLOSED_QUOTE,
    parse_csv_fields,
    ends_inside_quotes,
    field_positions,
    extract_named_fields,
)
from tillhouse.scratch import Scratch
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_line_breaks import SPLIT_KEYS, assemble_multiline_records

_SNIFFED_BYTES = 1 << 16


@dataclass(frozen=True)
class CsvFiles:
    """The staged ``records`` of a set of CSV files, with metadata for their input ``splits``.

    A record's ``position`` increases within its split and is unique within its ``part``.
    """

    records: DataFrame
    splits: DataFrame

    @classmethod
    def land(
        cls,
        paths_by_kind: Mapping[str, Sequence[str]],
        file_name: Column,
        scratch: Scratch,
    ) -> CsvFiles:
        """Stage files, or directories of part files, of several kinds concurrently.

        ``file_name`` is an expression over ``path``. Paths that share a file name are parts of one logical
        file: each has a header, and line numbering continues across parts.
        """
        lines = _stage_lines(paths_by_kind, scratch)
        splits = scratch.keep(_describe_splits(lines, file_name))
        multiline_parts = splits.filter("has_line_breaks AND split_start = 0")
        if not (parts := multiline_parts.select("kind", "path").collect()):
            return cls(lines.drop("path"), splits.drop("kind", "path"))
        lines = lines.join(multiline_parts, "part", "left_anti").unionByName(
            _stage_with_line_endings(parts, scratch)
        )
        splits = scratch.keep(_describe_splits(lines, file_name))
        return cls(lines.drop("path"), splits.drop("kind", "path"))._mended(scratch)

    def rows(self, kind: str, field_names: Sequence[str]) -> DataFrame:
        """Parse the records of one kind into string fields, ``file_name``, ``line_no`` and the unclosed-quote flag."""
        split_metadata = self.splits.withColumn(
            "fields", parse_csv_fields("header")
        ).select(
            *SPLIT_KEYS,
            "file_name",
            "line_offset",
            "header_line",
            *field_positions("fields", field_names),
        )
        return (
            _with_line_numbers(self.records.filter(col("kind") == kind), split_metadata)
            .filter("line_no > header_line AND text != ''")
            .withColumn(
                "fields", when(~ends_inside_quotes("text"), parse_csv_fields("text"))
            )
            .select(
                *extract_named_fields("fields", field_names),
                "file_name",
                "line_no",
                isnull("fields").alias(UNCLOSED_QUOTE),
            )
        )

    def _mended(self, scratch: Scratch) -> CsvFiles:
        """Replace the lines of each multiline record, including headers, with the reassembled record."""
        assembled = assemble_multiline_records(
            _with_line_numbers(self.records, self.splits.filter("has_line_breaks")),
            scratch,
        )
        fragment_keys = assembled.select("part", explode("positions").alias("position"))
        records = self.records.drop("line_end").join(
            fragment_keys, fragment_keys.columns, "left_anti"
        )
        records = records.unionByName(assembled.select(*records.columns))
        headers = assembled.filter("line_no = header_line").select("part", "text")
        splits = self.splits.join(headers, "part", "left").withColumn(
            "header", coalesce("text", "header")
        )
        return CsvFiles(records, scratch.keep(splits.drop("text")))


def _scan_text_files(
    paths: Sequence[str], scratch: Scratch, separator: str | None = None
) -> DataFrame:
    literal_paths = list(map(files.literal, paths))
    return scratch.spark.read.text(
        literal_paths, lineSep=separator, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "xxhash64(_metadata.file_path) AS part",
        "_metadata.file_block_start AS split_start",
        "value AS text",
    )


def _stage_lines(
    paths_by_kind: Mapping[str, Sequence[str]], scratch: Scratch
) -> DataFrame:
    """Stage all lines in scratch storage. Spark accepts any line ending here, but does not preserve it.

    Each task handles a single kind, so file statistics let a reader of one kind skip the other staged files.
    """
    kinds = [kind for kind, paths in paths_by_kind.items() if paths]
    scans = run_concurrently(
        scratch.spark,
        *(partial(_scan_text_files, paths_by_kind[kind], scratch) for kind in kinds),
    )
    lines = reduce(
        DataFrame.union,
        (scan.withColumn("kind", lit(kind)) for kind, scan in zip(kinds, scans)),
    )
    return scratch.keep(
        lines.withColumn("position", monotonically_increasing_id())
    ).withColumn("line_end", lit(""))


def _stage_with_line_endings(
    parts: Sequence[tuple[str, str]], scratch: Scratch
) -> DataFrame:
    """Restage part files, preserving line endings that may be field data. Each is split on its most common ending."""
    path_groups = defaultdict(list)
    for kind, uri in parts:
        sample = files.read_first_bytes(scratch.spark, unquote(uri), _SNIFFED_BYTES)
        path_groups[
            kind, "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"
        ].append(unquote(uri))

    def stage_group(kind: str, separator: str) -> DataFrame:
        terminated_lines = regexp_extract_all(
            concat("text", lit(separator)), lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0
        )
        lines = _scan_text_files(
            path_groups[kind, separator], scratch, separator
        ).select("path", *SPLIT_KEYS, explode(terminated_lines).alias("line"))
        text_exprs = (
            r"trim(TRAILING '\r\n' FROM line) AS text",
            "substr(line, length(text) + 1) AS line_end",
        )
        indexed_lines = lines.selectExpr(
            "path",
            *SPLIT_KEYS,
            *text_exprs,
            "monotonically_increasing_id() AS position",
        )
        return scratch.keep(indexed_lines).withColumn("kind", lit(kind))

    return reduce(
        DataFrame.union,
        run_concurrently(
            scratch.spark, *(partial(stage_group, *group) for group in path_groups)
        ),
    )


def _describe_splits(lines: DataFrame, file_name: Column) -> DataFrame:
    splits = lines.groupBy(*SPLIT_KEYS, "kind", "path").agg(
        expr("min(position) AS first_position"),
        expr("count(*) AS lines"),
        expr("min_by(CASE WHEN split_start = 0 THEN text END, position) AS header"),
        # collect_set makes Spark use hash-based aggregation. With bool_or, it would sort all lines.
        array_contains(collect_set(ends_inside_quotes("text")), True).alias(
            "has_line_breaks"
        ),
    )
    # Part numbers are zero-padded to only five digits, so within a directory a longer path is a later part.
    order_by = (
        "ORDER BY regexp_extract(path, '.*/', 0), length(path), path, split_start"
    )
    running_line_count = f"sum(lines) OVER (PARTITION BY file_name {order_by})"
    part_window = "OVER (PARTITION BY file_name, part)"
    return (
        splits.withColumn("file_name", file_name)
        .withColumn("lines_so_far", expr(running_line_count))
        .selectExpr(
            *SPLIT_KEYS,
            "kind",
            "path",
            "file_name",
            "lines_so_far - lines + 1 - first_position AS line_offset",
            f"min(lines_so_far - lines + 1) {part_window} AS header_line",
            f"max(header) {part_window} AS header",
            f"max(has_line_breaks) {part_window} AS has_line_breaks",
        )
    )


def _with_line_numbers(records: DataFrame, splits: DataFrame) -> DataFrame:
    return records.join(splits, SPLIT_KEYS).withColumn(
        "line_no", expr("position + line_offset")
    )
