"""End-to-end tests of the queries and the pipeline against tables on disk."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import duckdb
import pytest

import corpus_pipeline
from tests.llm.prose import DOCUMENTS_SCHEMA, generate_text
from tests.support import sort_rows, collect_sorted, write_table
from tillhouse.llm import queries, queries_sql
from tillhouse.llm.corpus import read_table


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.quality_verdicts, queries_sql.TEXT_STATISTICS),
    ],
    ids=["unigram scores", "benchmark overlap", "text statistics"],
)
def test_count_based_columns_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql)
        actual = collect_sorted(query(spark, sample_dir), *expected.columns)
        for row, expected_row in zip(
            actual, sort_rows(expected.fetchall()), strict=True
        ):
            assert row == tuple(
                pytest.approx(value, rel=1e-9) if type(value) is float else value
                for value in expected_row
            )


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_predictions(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred AND NOT rejected))")
        .first()[0]
        > 0.99
    )


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_sorted(read_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(queries.page_texts(spark, sample_dir)) == expected


def test_secret_spans_are_listed_and_hashed(spark, tmp_path):
    # These are dummy credentials.
    rows = [(1, "passwd=0123456789abcdef q7Zx2LmN9vTb4KcW8rYd1HsP"), (2, None)]
    write_table(tmp_path, "documents", "doc_id bigint, text string", rows)
    assert collect_sorted(queries.secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(b"assign:0:23,hex:7:23").hexdigest(),
            "assign:0:23,hex:7:23,random:24:48",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    question = generate_text(20, 999)
    clean_texts = {n: generate_text(200, n) for n in range(100)}
    # The password is a dummy value.
    dirty_texts = {
        100: generate_text(200, 100, "west"),
        101: clean_texts[1],
        102: clean_texts[2] + " One more line.",
        103: f"{generate_text(90, 103)} {question}",
        104: f"{generate_text(90, 104)} password=correct.horse.1",
    }
    rows = [
        (
            n,
            text,
            None if n == 100 else "north",
            "web" if n < 90 else "books",
            len(text),
        )
        for n, text in (clean_texts | dirty_texts).items()
    ]
    write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    write_table(tmp_path, "benchmark", "item_id bigint, text string", [(1, question)])

    output_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    books, web = (
        [row for row in output_rows if row.source == source]
        for source in ("books", "web")
    )
    assert {row.doc_id for row in books} == {*range(90, 100), 104}
    assert {row.text for row in books if row.doc_id == 104} == {
        f"{generate_text(90, 104)} [REDACTED]"
    }
    assert all(
        row.text == clean_texts[row.doc_id] for row in output_rows if row.doc_id < 100
    )
    assert len(books) > 22 and 60 < len(web) == len({row.doc_id for row in web}) < 80
