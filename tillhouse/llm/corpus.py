"""Helpers for reading, sampling and identifying corpus documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.lookup import estimated_bytes, fits_broadcast, lookup
from tillhouse.scratch import Scratch

# Matches a word delimited by ASCII whitespace. Java regexes do not treat other characters as whitespace.
WORD_PATTERN = r"\S+"

_SMALL_TABLE_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table. Text processing is CPU-heavy, so small tables with few files are repartitioned across cores."""
    df = read_table(spark, tables_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    n_partitions = min(n_cores, size_bytes >> 20)
    if (
        size_bytes <= n_cores * _SMALL_TABLE_BYTES_PER_CORE
        and len(df.inputFiles()) < n_partitions
    ):
        return df.repartition(n_partitions)
    return df


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of its id, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds


def identity() -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. It sorts by id, nulls last."""
    key_fields = (
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64(sanitize_text()).alias("text_hash"),
    )
    return struct(*key_fields).alias("identity")


def evaluate_once(expr: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into every filter and projection that uses it."""
    return explode(array(expr))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join ``findings`` on ``identity``.

    Only a minority of documents have findings, so only possible matches are shuffled.
    """
    keyed_docs = docs.select(identity(), struct("*").alias("row"))
    if fits_broadcast(findings):
        return keyed_docs.join(broadcast(findings), "identity", "left")
    bloom_filter = BloomFilter.broadcast(findings, "identity")
    candidates = bloom_filter.screen(keyed_docs, "identity").join(
        findings, "identity", "left"
    )
    return candidates.unionByName(
        bloom_filter.clear(keyed_docs, "identity"), allowMissingColumns=True
    )


def replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack the ``row`` struct, replacing its text where ``new_text`` is not null. Update ``n_chars`` if present."""
    updated_row = col("row").withField("text", coalesce("new_text", "row.text"))
    if "n_chars" in df.schema["row"].dataType.names:
        updated_row = updated_row.withField(
            "n_chars", coalesce(length("new_text"), "row.n_chars")
        )
    return (
        df.select("row", evaluate_once(new_text).alias("new_text"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def sample_per_label(
    df: DataFrame, label_col: str, sample_size: int, scratch: Scratch
) -> DataFrame:
    """Sample up to ``sample_size`` rows per non-null label by id hash, adding the label's row count as ``population``.

    Rows are prefiltered before the window shuffle so that frequent labels do not cause task skew.
    """
    labelled = df.filter(isnotnull(label_col))
    label_counts = scratch.keep(
        labelled.groupBy(label_col).agg(count("*").alias("population"))
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        lookup(labelled, label_counts, label_col, spread_by=["doc_id"])
        .filter(sample_key * col("population") <= 1.25 * sample_size + 25)
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(label_col).orderBy(sample_key, *df.columns)
            ),
        )
        .filter(col("_place") <= sample_size)
        .drop("_place")
    )
