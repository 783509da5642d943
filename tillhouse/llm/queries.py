"""Queries that run the operators on a directory of corpus tables, each stored as ``NAME.parquet``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Queries that train a model exclude one fold of the
documents from training and mark it ``held_out``, so that accuracy can be measured from the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillhouse.llm.class_model import score_texts, train_class_model
from tillhouse.llm.corpus import assign_fold, read_table, read_texts
from tillhouse.llm.decontamination import contamination
from tillhouse.llm.html_extraction import (
    extract_main_text,
    generate_training_pages,
    train_extractor,
)
from tillhouse.llm.language_id import identify_languages, train_languages
from tillhouse.llm.mixing import plan_mixture, word_counts
from tillhouse.llm.near_duplicates import find_duplicate_clusters
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.secret_scan import (
    SECRET_KINDS,
    RANDOM_KIND,
    SecretScanner,
    find_secrets,
)
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.llm.toxicity import score_toxicity, train_toxicity


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and whether it is the one to keep."""
    return find_duplicate_clusters(read_texts(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the sentences it is attributed to."""
    docs = read_texts(spark, tables_dir)
    held_out = assign_fold(5).eqNullSafe(0)
    model = train_toxicity(
        docs, read_table(spark, tables_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "sentences",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram (``base_score``) and class-based models."""
    docs = read_texts(spark, tables_dir)
    held_out = assign_fold(5).eqNullSafe(1)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def secret_spans(
    spark: SparkSession, tables_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, counts by kind, and a digest of pattern matches."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    *pattern_counts, random_count = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in SECRET_KINDS
    )
    pattern_spans = f"filter(spans, span -> span.kind != '{RANDOM_KIND}')"
    return find_secrets(
        read_texts(spark, tables_dir), SecretScanner(Tokenizer.load(vocabulary))
    ).selectExpr(
        "doc_id",
        *pattern_counts,
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        random_count,
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    return contamination(
        read_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(array_sort(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical of its language and source."""
    return evaluate_quality(read_texts(spark, tables_dir))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's predicted language and whether the prediction is rejected as a poor fit."""
    docs = read_texts(spark, tables_dir)
    held_out = assign_fold(4).eqNullSafe(2)
    return identify_languages(docs, train_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "rejected",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_texts(spark, tables_dir, "pages")
    model = train_extractor(generate_training_pages(pages))
    return extract_main_text(pages, model).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per document draw in a more balanced source mixture, with the corpus word count as budget."""
    doc_sizes = word_counts(read_texts(spark, tables_dir))
    return plan_mixture(doc_sizes).realise(doc_sizes)
