"""Build a training mix from raw documents in five stages, each consuming the full output of the previous one.

A stage takes the session, the documents and the corpus table directory. All but the last preserve the
input columns. The first stage drops null and empty texts, and the second drops duplicate rows.
Nulls in other columns and extra columns pass through, and empty input produces an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table, read_texts
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language_id import filter_known_languages, train_languages
from tillhouse.llm.mixing import plan_mixture, word_counts
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.secret_scan import SecretScanner, redact_secrets
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.scratch import Scratch


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language identification on the documents' labels and drop texts that match no trained language."""
    return filter_known_languages(docs, train_languages(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, preserving the surrounding text."""
    return redact_secrets(docs, SecretScanner(Tokenizer.load()))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Returns one row per sample; read in ``position`` order."""
    return plan_mixture(word_counts(docs)).realise(docs)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmarks),
    ("secret_scan", without_secrets),
    ("source_mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filters, (_, final_stage) = STAGES
    docs = read_texts(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in filters:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return Scratch(spark).keep(final_stage(spark, docs, sf_dir))
