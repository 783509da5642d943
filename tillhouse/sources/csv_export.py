"""Write standard CSV exports for other tools and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark escapes quotes with a backslash by default, whereas standard CSV doubles them.
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that adds a header to each part file and preserves leading and trailing whitespace."""
    return df.write.format("csv").options(
        **_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``csv_writer`` with the given schema. Empty strings are not converted to null."""
    reader = spark.read.options(
        **_DIALECT, charToEscapeQuoteEscaping='"', multiLine=True
    )
    return reader.schema(schema).csv(path).fillna("")
