"""Test every operator on nulls, empty and very long texts, duplicate rows, column name conflicts and empty input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from tests.llm.prose import corpus, generate_text
from tests.support import NO_BROADCAST_CONF, collect_sorted, settings, write_table
from tillhouse.llm.class_model import score_texts, train_class_model
from tillhouse.llm.decontamination import contamination
from tillhouse.llm.html_extraction import (
    extract_main_text,
    generate_training_pages,
    train_extractor,
)
from tillhouse.llm.language_id import identify_languages, train_languages
from tillhouse.llm.mixing import PLACEMENT_COLUMNS
from tillhouse.llm.near_duplicates import find_duplicate_clusters
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.secret_scan import SecretScanner, find_secrets
from tillhouse.llm.token_rollup import count_tokens
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.llm.toxicity import score_toxicity, train_toxicity

ROWS = [
    (1, None, "north", "web"),
    (2, "", None, "web"),
    (3, " \n\t", "north", "web"),
    (4, generate_text(100_000, 4), "north", "web"),
    (5, generate_text(60, 5), "north", "web"),
    (5, generate_text(60, 5), "north", "web"),
    (6, generate_text(60, 6), "north", "web"),
    (6, generate_text(60, 7) + "\0 😀", None, "web"),
    (None, generate_text(60, 8), "north", "web"),
    (None, None, None, None),
]
CONFLICTING_COLUMNS = (
    "row",
    "identity",
    "verdict",
    "score",
    "words",
    "spans",
    "n_hit",
    "stays",
    "block",
    "new_text",
    "a.b `c",
)


def extracted(docs: DataFrame) -> DataFrame:
    pages = docs.withColumn("html", concat(lit("<article>"), "text"))
    return extract_main_text(
        pages, train_extractor(generate_training_pages(pages, layouts=10))
    )


REPORTS = {
    "near duplicates": lambda docs: find_duplicate_clusters(docs).drop("kept"),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, docs.selectExpr("*", "doc_id % 2 AS toxic"))
    ),
    "class model": lambda docs: score_texts(docs, train_class_model(docs)),
    "secrets": lambda docs: find_secrets(docs, SecretScanner(Tokenizer.load())),
    "contamination": lambda docs: contamination(
        docs, docs.filter("doc_id = 5").selectExpr("*", "doc_id AS item_id")
    ),
    "quality": lambda docs: evaluate_quality(docs, least_cohort=2),
    "languages": lambda docs: identify_languages(docs, train_languages(docs)),
    "pages": extracted,
    "tokens": lambda docs: count_tokens(docs, Tokenizer.load()),
}
# Indices into ROWS of the rows that each stage drops.
EXPECTED_DROPPED = {
    "language_id": [0, 1, 2, 9],
    "near_duplicates": [1, 2, 5, 9],
    "decontamination": [6],
    "secret_scan": [],
    "source_mixing": [9],
}


@pytest.fixture(scope="module")
def odd(spark) -> DataFrame:
    return corpus(spark, ROWS).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_input_row(odd, name):
    rows = REPORTS[name](odd).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, *_ in ROWS)
    first, duplicate = (row for row in rows if row.doc_id == 5)
    assert first == duplicate
    assert None not in next(row for row in rows if row.doc_id == 1)[:2]

    empty_df = REPORTS[name](odd.filter("doc_id < 0"))
    assert (empty_df.columns, empty_df.count()) == (list(first.asDict()), 0)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_passes_edge_case_rows_through_unchanged(
    spark, tmp_path, odd, name, stage
):
    write_table(
        tmp_path,
        "benchmark",
        "item_id bigint, text string",
        [(1, generate_text(20, 6))],
    )
    with settings(spark, NO_BROADCAST_CONF):
        output_rows = collect_sorted(
            stage(spark, odd, str(tmp_path)).drop(*PLACEMENT_COLUMNS), "*"
        )
    expected_df = odd.withColumn("lang", lit("north")) if name == "language_id" else odd
    unfiltered_rows = expected_df.drop(*PLACEMENT_COLUMNS).collect()
    assert Counter(output_rows) == Counter(
        tuple(row)
        for idx, row in enumerate(unfiltered_rows)
        if idx not in EXPECTED_DROPPED[name]
    )
    assert stage(spark, odd.filter("doc_id < 0"), str(tmp_path)).count() == 0
