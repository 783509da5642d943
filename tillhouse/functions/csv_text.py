"""Expressions for parsing CSV stored in a string column.

Spark's CSV reader maps fields by position and supports one schema per read. Each source file has
its own header, so this module splits records into arrays and then selects fields by name.

Fields are comma-delimited. A field that starts with a double quote may contain commas, line breaks
and escaped (doubled) quotes. All other quotes and all backslashes are treated as literal characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_extract_all,
)

# Flag column set by the CSV file reader for records with an unclosed quote.
UNCLOSED_QUOTE = "unclosed_quote"

# Possessive quantifiers keep matching linear in time and constant in stack space on any input.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,\r\n]*+'
_FIELD_AND_COMMA_PATTERN = rf'((?:"{_QUOTED_TEXT_PATTERN}")?+[^,]*+),'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'


def split_csv_records(text_col: str) -> Column:
    """Split file contents into records, keeping the header and dropping line terminators and blank lines."""
    return regexp_extract_all(
        text_col, lit(rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), 0
    )


def parse_csv_fields(record_col: str) -> Column:
    """Parse a record into an array of unquoted fields."""
    return expr(f"""CASE WHEN contains({record_col}, '"') THEN transform(
                regexp_extract_all({record_col} || ',', r'{_FIELD_AND_COMMA_PATTERN}', 1),
                field -> CASE WHEN startswith(field, '"')
                              THEN replace(regexp_replace(field, r'^"({_QUOTED_TEXT_PATTERN})"?', '$1'), '""', '"')
                              ELSE field END)
            ELSE split({record_col}, ',') END""")


def field_count(record_col: Column) -> Column:
    return regexp_count(concat(record_col, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))


def ends_inside_quotes(line_col: str, *, starts_inside: bool = False) -> Column:
    """Check whether a line ends inside a quoted field, so that the record continues on the next line."""
    line_expr = f"""('"' || {line_col})""" if starts_inside else line_col
    return expr(
        rf"""contains({line_expr}, '"') AND {line_expr} RLIKE r'^(?:{_CLOSED_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'"""
    )


def is_invalid_quote_continuation(line_col: str) -> Column:
    """Check whether a quoted field continued from the previous line would close in the middle of a value."""
    return expr(f"""{line_col} RLIKE r'^{_QUOTED_TEXT_PATTERN}"[^,]'""")


def has_unclosed_quote(df: DataFrame) -> Column:
    """Return the reader's unclosed-quote flag, or false if the column is absent, as for rows read from a table."""
    return col(UNCLOSED_QUOTE) if UNCLOSED_QUOTE in df.columns else lit(False)


def field_positions(header_col: str, field_names: Sequence[str]) -> list[Column]:
    """Return each field's index in the header array: the last occurrence if duplicated, or null if missing."""
    return [
        expr(
            f"int(size({header_col}) - nullif(array_position(reverse({header_col}), '{name}'), 0)) AS {name}_position"
        )
        for name in field_names
    ]


def extract_named_fields(fields_col: str, field_names: Sequence[str]) -> list[Column]:
    """Extract each field at its ``field_positions`` index, or null if it has no index or the record is too short."""
    return [
        expr(f"get({fields_col}, {name}_position) AS {name}") for name in field_names
    ]
