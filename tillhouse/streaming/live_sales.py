"""Load a sales stream while another stream concurrently updates the customer history.

The result does not depend on which stream is ahead:

* A sale whose only validation error is an unknown customer stays pending and is revalidated in every batch.
* A valid duplicate of a transaction stays pending while an earlier occurrence is pending.
* An accepted sale stores its customer ID. The customer version is resolved at read time, so a
  late-arriving snapshot never leaves the sale with a stale reference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.dedup import first_per
from tillhouse.operators.facts import (
    MEASURES,
    NATURAL_FACT_COLUMNS,
    deduplicate_new_sales,
    with_measures,
)
from tillhouse.operators.keys import LoadOrderKeyGenerator
from tillhouse.operators.lookup import fits_broadcast, lookup
from tillhouse.operators.timeline import Timeline
from tillhouse.operators.validation import (
    UNKNOWN_CUSTOMER,
    Dimensions,
    validate_sales,
    filter_valid_sales,
)
from tillhouse.plans.sales import append_rejections
from tillhouse.plans.seen import find_candidate_duplicate_ids
from tillhouse.schema import (
    FACT_SALES,
    LOAD_ORDER,
    SALES_FIELDS,
    Table,
    columns_of_type,
)
from tillhouse.scratch import Scratch
from tillhouse.session import empty_frame, run_concurrently
from tillhouse.sources.drop import source_columns
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.sink import create_transactional_writer

ACCEPTED_SALES = Table(
    "accepted_sales",
    {
        **columns_of_type(
            "string",
            "transaction_id",
            "store_id",
            "product_id",
            "customer_id",
            "payment_method",
        ),
        "sale_date": "date",
        **{name: FACT_SALES.columns[name] for name in ("date_key", *MEASURES)},
    },
)
PENDING_SALES = Table("waiting_sales", source_columns("sales"))


@dataclass(frozen=True)
class LiveSalesProcessor:
    """Loads sales into ``store`` using the history that ``maintain_customer_history`` writes to ``customers``.

    A sale with an unknown customer can stay pending for any number of batches. Only ``settle`` rejects it.
    """

    store: Warehouse
    customers: Warehouse
    stores: DataFrame
    products: DataFrame

    def writer(self, sales: DataFrame) -> DataStreamWriter:
        return create_transactional_writer(
            sales, self.store, "live_sales", self._apply, ACCEPTED_SALES
        )

    def settle(self) -> None:
        """Accept or reject all pending sales. Call this only while the sales stream is stopped."""
        transaction = self.store.begin()
        with Scratch(self.store.spark) as scratch:
            self._apply(
                transaction,
                empty_frame(self.store.spark, source_columns("sales")),
                scratch,
                final=True,
            )
        transaction.commit()

    def facts(self, scratch: Scratch | None = None) -> DataFrame:
        """Return accepted sales with the customer version in effect on each sale date, using the latest history.

        Passing a ``scratch`` folder that outlives the returned DataFrame avoids shuffling many of the sales.
        """
        accepted_df = self.store.snapshot().read(ACCEPTED_SALES)
        timeline = Timeline.of_history(self.customers.snapshot().customers)
        joined_df = timeline.as_of(
            accepted_df, "sale_date", spread_by=["transaction_id"], scratch=scratch
        )
        return joined_df.select(*NATURAL_FACT_COLUMNS)

    def _judge(self, sales: DataFrame, scratch: Scratch) -> DataFrame:
        history_df = self.customers.snapshot().customers.withColumnRenamed(
            "effective_start_date", "effective_date"
        )
        return validate_sales(
            sales,
            Dimensions(self.stores, self.products, Timeline.of_first_days(history_df)),
            scratch,
        )

    def _apply(
        self,
        transaction: Transaction,
        batch_df: DataFrame,
        scratch: Scratch,
        *,
        final: bool = False,
    ) -> None:
        sales = transaction.read(PENDING_SALES).unionByName(batch_df)
        validated_df = scratch.keep(self._judge(sales, scratch))
        is_pending = expr(f"reason <=> '{UNKNOWN_CUSTOMER}' AND NOT {final}")
        candidates_df = validated_df.filter(col("reason").isNull() | is_pending)
        deduped_df = deduplicate_new_sales(
            candidates_df,
            find_candidate_duplicate_ids(
                transaction, ACCEPTED_SALES, candidates_df, scratch
            ),
            scratch,
        )

        deferred_df = _filter_by_transaction_ids(
            scratch.keep(deduped_df.filter(is_pending).select("transaction_id")),
            filter_valid_sales(validated_df),
        )
        pending_df = validated_df.filter(is_pending).unionByName(
            first_per(deferred_df, "transaction_id")
        )
        run_concurrently(
            self.store.spark,
            lambda: transaction.append(
                ACCEPTED_SALES,
                with_measures(filter_valid_sales(deduped_df)).select(
                    *ACCEPTED_SALES.columns
                ),
            ),
            lambda: transaction.replace(PENDING_SALES, _to_source_rows(pending_df)),
            lambda: append_rejections(
                transaction,
                validated_df.filter(~is_pending),
                LoadOrderKeyGenerator.of(validated_df, scratch),
            ),
        )


def _filter_by_transaction_ids(
    transaction_ids: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return sales with the given transaction IDs. Few rows match, so the rest are filtered out before any shuffle."""
    if not fits_broadcast(transaction_ids):
        sales = BloomFilter.broadcast(transaction_ids, "transaction_id").screen(
            sales, "transaction_id"
        )
    return lookup(
        sales, transaction_ids, "transaction_id", "left_semi", spread_by=LOAD_ORDER
    )


def _to_source_rows(pending_df: DataFrame) -> DataFrame:
    """Cast validated sales back to the source schema. This is lossless because all their values parsed successfully."""
    cast_exprs = (f"string({name}) AS {name}" for name in SALES_FIELDS)
    return pending_df.selectExpr(*cast_exprs, *LOAD_ORDER)
