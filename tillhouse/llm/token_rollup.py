"""Incrementally maintained token totals by source, language and tokenizer version.

A delta is a signed row: +1 for an inserted document, -1 for a deleted one, and one of each for an
update. Totals are additive, so each batch is aggregated independently and appended as one small table.
Cost scales with the batch, not the corpus. The aggregates and the batch ID are committed atomically, so a
batch that is redelivered or retried after a partial failure is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tillhouse.llm.corpus import sanitize_text
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.llm.workers import apply_text_udf
from tillhouse.schema import Table, columns_of_type
from tillhouse.session import small_frame
from tillhouse.sources.warehouse import Warehouse

GROUP = ("source", "lang", "tokenizer_version")
TOTAL_COLUMNS = ("n_docs", "n_tokens", "n_bytes")

_DELTAS_TABLE = Table(
    "token_deltas",
    columns_of_type("string", *GROUP) | columns_of_type("bigint", *TOTAL_COLUMNS),
)
_BATCHES_TABLE = Table("token_batches", columns_of_type("string", "batch_id"))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, the ``GROUP`` columns, ``n_tokens`` and ``n_bytes`` per document. Empty texts count as 0."""
    return docs.select(
        "doc_id",
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer.version).alias("tokenizer_version"),
        apply_text_udf(docs.sparkSession, tokenizer.count_each, "long").alias(
            "n_tokens"
        ),
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
    )


def to_insert_deltas(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", lit(1))


def to_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build delete deltas. ``counts`` must match the counts the documents were inserted with."""
    return counts.withColumn("sign", lit(-1))


def to_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace ``before`` with ``after``, following an edit, relabelling or tokenizer change."""
    return to_delete_deltas(before).unionByName(to_insert_deltas(after))


class TokenRollup:
    """Token totals stored in an initially empty folder. Deltas are compacted every ``merge_after`` batches."""

    def __init__(self, spark: SparkSession, folder: str, merge_after: int = 32):
        self._store = Warehouse(spark, folder)
        self._merge_after = merge_after

    def apply(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Commit a batch of deltas idempotently. Return False if ``batch_id`` was already committed, else True.

        Batches may arrive in any order, and the method can be passed to ``foreachBatch``. Rows are not
        deduplicated. A null source or language forms its own group, and a null count is treated as 0. A sign
        other than 1 or -1 fails the whole batch. If two writers commit concurrently, the later one gets
        ``ConcurrentCommitError`` and may retry.
        """
        transaction = self._store.begin()
        if (
            not transaction.read(_BATCHES_TABLE)
            .filter(col("batch_id") == str(batch_id))
            .isEmpty()
        ):
            return False
        signed_counts = deltas.selectExpr(
            *(f"string({name}) AS {name}" for name in GROUP),
            "if(sign IN (1, -1), bigint(sign), raise_error('a change needs a sign of 1 or -1')) AS n_docs",
            *(f"bigint(sign * nvl({name}, 0)) AS {name}" for name in TOTAL_COLUMNS[1:]),
        )
        transaction.append(_DELTAS_TABLE, _aggregate_deltas(signed_counts))
        transaction.append(
            _BATCHES_TABLE,
            small_frame(transaction.spark, [(str(batch_id),)], _BATCHES_TABLE.ddl),
        )
        if len(transaction.paths(_DELTAS_TABLE)) > self._merge_after:
            transaction.replace(
                _DELTAS_TABLE, _aggregate_deltas(transaction.read(_DELTAS_TABLE))
            )
            transaction.replace(
                _BATCHES_TABLE, transaction.read(_BATCHES_TABLE).distinct()
            )
        transaction.commit()
        return True

    def totals(self) -> DataFrame:
        """Return the ``TOTAL_COLUMNS`` per group as of the latest commit, omitting groups whose totals are all zero.

        A total can be temporarily negative if a delete arrives before its insert.
        """
        return _aggregate_deltas(self._store.snapshot().read(_DELTAS_TABLE))


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*GROUP).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in TOTAL_COLUMNS))
