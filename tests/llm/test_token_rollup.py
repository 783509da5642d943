from __future__ import annotations

import os

import pytest
from pyspark.sql.functions import lit

from tests.llm.prose import corpus
from tests.support import collect_sorted
from tillhouse.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    to_delete_deltas,
    to_insert_deltas,
    to_update_deltas,
)
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.session import small_frame
from tillhouse.sources.warehouse import Transaction


def counts(spark, *rows):
    return small_frame(
        spark,
        rows,
        "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long",
    )


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    row_a = ("web", "en", "v1", 10, 40)
    row_b = ("web", "en", "v1", 5, 20)
    null_key_row = (None, None, "v1", None, 3)
    updated_row = ("books", "en", "v1", 7, 30)
    batches = {
        "delete ahead of its insert": to_delete_deltas(counts(spark, null_key_row)),
        "crawl": to_insert_deltas(
            counts(spark, row_a, row_a, row_b, null_key_row, null_key_row)
        ),
        "nothing": to_insert_deltas(counts(spark)),
        "edit": to_update_deltas(counts(spark, row_b), counts(spark, updated_row)),
    }
    rollup = TokenRollup(spark, str(tmp_path), merge_after=2)
    assert all(
        rollup.apply(deltas_df, batch_id) for batch_id, deltas_df in batches.items()
    )
    expected = [
        (None, None, "v1", 1, 0, 3),
        ("books", "en", "v1", 1, 7, 30),
        ("web", "en", "v1", 2, 20, 80),
    ]
    assert collect_sorted(rollup.totals()) == expected

    reopened = TokenRollup(spark, str(tmp_path))
    assert not any(
        reopened.apply(deltas_df, batch_id) for batch_id, deltas_df in batches.items()
    )
    reopened.apply(to_delete_deltas(counts(spark, updated_row)), 7)
    assert collect_sorted(rollup.totals()) == [expected[0], expected[2]]


def test_failed_batch_is_applied_once_on_retry(spark, tmp_path, monkeypatch):
    rollup = TokenRollup(spark, str(tmp_path))
    deltas_df = to_insert_deltas(counts(spark, ("web", "en", "v1", 10, 40)))
    with pytest.raises(Exception, match="sign of 1 or -1"):
        rollup.apply(deltas_df.withColumn("sign", lit(2)), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "commit", lambda _: 1 / 0)
        rollup.apply(deltas_df, "first")
    assert rollup.totals().isEmpty()
    assert rollup.apply(deltas_df, "first")
    assert collect_sorted(rollup.totals()) == [("web", "en", "v1", 1, 10, 40)]


def test_recount_moves_documents_to_new_tokenizer_version(spark, tmp_path, tokenizer):
    new_tokenizer = Tokenizer.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    docs_df = corpus(
        spark,
        [
            (1, "Hello world", "en", "web"),
            (2, None, "en", "web"),
            (3, "Größenordnung", "de", "web"),
        ],
    )
    german_df = docs_df.filter("lang = 'de'")
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.apply(to_insert_deltas(count_tokens(docs_df, tokenizer)), 0)
    rollup.apply(
        to_update_deltas(
            count_tokens(german_df, tokenizer), count_tokens(german_df, new_tokenizer)
        ),
        1,
    )
    assert collect_sorted(rollup.totals()) == [
        (
            "web",
            "de",
            new_tokenizer.version,
            1,
            new_tokenizer.count("Größenordnung"),
            15,
        ),
        ("web", "en", tokenizer.version, 2, 2, 11),
    ]
