"""Test lookups, as-of joins and surrogate keys for correctness and skew handling."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.odd_tables import OPEN_END_DATE
from tests.support import (
    NO_BROADCAST_CONF,
    sort_rows,
    get_query_plan,
    collect_sorted,
    settings,
)
from tillhouse.operators.dedup import first_per, last_per
from tillhouse.operators.keys import LoadOrderKeyGenerator, assign_surrogate_keys
from tillhouse.operators.lookup import HotKeys, lookup
from tillhouse.operators.timeline import MAX_PROBED_VERSIONS, Timeline
from tillhouse.session import small_frame

HISTORY_SCHEMA = "customer_id string, effective_start_date date, effective_end_date date, customer_key bigint"
SHUFFLE_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def day(number: int) -> date:
    return date(2024, 1, 1) + timedelta(number)


def skewed_sales(spark):
    customer_expr = "if(id % 3 = 0, 'hot', string(id % 5000))"
    return spark.range(120_000).selectExpr(
        "id", f"{customer_expr} AS customer_id", "DATE '2024-03-01' AS sold"
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_join, how):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 5 > 0 THEN id % 50 END AS key"
    )
    dim_df = small_frame(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (999, "e")],
        "key bigint, value string",
    )
    assert collect_sorted(
        lookup(df, dim_df, "key", how, spread_by=["id"])
    ) == collect_sorted(df.join(dim_df, "key", how))


def test_lookup_distributes_hot_key_across_partitions(spark):
    with settings(spark, SHUFFLE_JOIN_CONF):
        sales_df = skewed_sales(spark)
        customers_df = sales_df.select("customer_id").distinct()
        assert (
            largest_partition_fraction(sales_df.join(customers_df, "customer_id"))
            > 1 / 3
        )
        assert (
            largest_partition_fraction(
                lookup(sales_df, customers_df, "customer_id", spread_by=["id"])
            )
            < 1 / 8
        )


def test_hot_keys_are_detected_per_column(spark):
    sales_df = skewed_sales(spark).withColumn(
        "product_id", expr("if(id % 2 = 0, -1, id)")
    )
    hot_keys = HotKeys(sales_df, ["customer_id", "id", "product_id"])
    hashes = spark.sql("SELECT xxhash64('hot'), xxhash64(-1L)").first()
    assert [collect_sorted(hot_keys.of(key), "_hash") for key in hot_keys.keys] == [
        [hashes[:1]],
        [],
        [hashes[1:]],
    ]


def test_as_of_join_distributes_hot_key_across_partitions(spark):
    with settings(spark, SHUFFLE_JOIN_CONF):
        timeline = Timeline.of_history(
            small_frame(spark, [("hot", day(0), OPEN_END_DATE, 1)], HISTORY_SCHEMA),
            "customer_key",
        )
        joined_df = timeline.as_of(
            skewed_sales(spark), "sold", spread_by=["id"]
        ).filter("customer_key = 1")
        assert largest_partition_fraction(joined_df) < 1 / 5


def test_as_of_join_selects_latest_version_valid_on_sale_date(spark, either_join):
    rng = random.Random(3)
    versions = [
        (
            f"C{customer}",
            day(start),
            rng.choice(
                [OPEN_END_DATE, *(day(start + n) for n in (-2, 0, 1, 3, 9, 20))]
            ),
            start,
        )
        for customer in range(60)
        for start in rng.sample(range(30), rng.randint(0, 8))
    ]
    sale_dates = [None, OPEN_END_DATE, *map(day, range(-1, 55))]
    sales = [
        (customer, sale_date)
        for customer in [None, *(f"C{n}" for n in range(60))]
        for sale_date in sale_dates
    ]

    def get_expected_key(customer, sale_date):
        matching_keys = [
            key
            for version_customer, start, end, key in versions
            if sale_date and version_customer == customer and start <= sale_date <= end
        ]
        return max(matching_keys, default=None)

    timeline = Timeline.of_history(
        small_frame(spark, versions, HISTORY_SCHEMA), "customer_key"
    )
    joined_df = timeline.as_of(
        small_frame(spark, sales, "customer_id string, sold date"),
        "sold",
        spread_by=["sold"],
    )
    assert collect_sorted(
        joined_df, "customer_id", "sold", "customer_key"
    ) == sort_rows((*sale, get_expected_key(*sale)) for sale in sales)


def test_history_exceeding_version_limit_is_not_broadcastable(spark):
    versions = [("C1", day(n), day(n), n) for n in range(MAX_PROBED_VERSIONS + 1)]
    assert Timeline.of_history(
        small_frame(spark, versions[:-1], HISTORY_SCHEMA)
    ).broadcastable
    assert not Timeline.of_history(
        small_frame(spark, versions, HISTORY_SCHEMA)
    ).broadcastable


@pytest.mark.parametrize("pick", [first_per, last_per])
def test_rows_are_partially_deduplicated_before_shuffle(spark, pick):
    sales_df = skewed_sales(spark).selectExpr(
        "customer_id", "string(sold) AS file_name", "id AS line_no"
    )
    pre_shuffle_plan = get_query_plan(pick(sales_df, "customer_id")).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_excluded_keys_are_partially_deduplicated_before_shuffle(spark):
    sales_df = skewed_sales(spark).selectExpr(
        "customer_id", "string(sold) AS file_name", "id AS line_no"
    )
    with settings(spark, NO_BROADCAST_CONF):
        pre_shuffle_plan = get_query_plan(
            first_per(sales_df, "customer_id", unless_in=sales_df)
        ).rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan


def test_excluding_existing_keys_does_not_reshuffle_rows(spark):
    sales_df = skewed_sales(spark).selectExpr(
        "customer_id", "string(sold) AS file_name", "id AS line_no"
    )
    with settings(spark, NO_BROADCAST_CONF):
        existing_df = spark.range(10).selectExpr("string(id) AS customer_id")
        assert (
            get_query_plan(
                first_per(sales_df, "customer_id", unless_in=existing_df)
            ).count("Exchange")
            == 2
        )


@pytest.mark.parametrize(
    ("more_files", "last_line"), [(0, 900), (25_000, 900), (0, 2**62)]
)
def test_surrogate_keys_increase_in_load_order(spark, scratch, more_files, last_line):
    file_names = ["b", "a", "é", "B", "", *map(str, range(more_files))]
    positions = [
        (file_name, line_no)
        for file_name in file_names
        for line_no in (last_line, 7, -3, 8)
    ]
    df = small_frame(spark, positions, "file_name string, line_no bigint").repartition(
        4
    )
    key_generator = LoadOrderKeyGenerator.of(df, scratch)
    keyed_rows = collect_sorted(
        scratch.keep(key_generator.number(df, "key", 2**40)),
        "file_name",
        "line_no",
        "key",
    )
    keys = [key for *_, key in keyed_rows]
    assert keys == sorted(set(keys))
    assert len(keys) == len(positions) and keys[0] > 2**40
    assert keys[-1] <= 2**40 + 1000 * len(file_names)


def test_assigns_unique_surrogate_keys_and_preserves_existing_keys(spark):
    df = spark.range(0, 100, 1, 5).selectExpr(
        "CASE WHEN id % 2 = 0 THEN id END AS stored_key"
    )
    keyed_rows = collect_sorted(assign_surrogate_keys(df, "key", 500))
    assert len({key for _, key in keyed_rows}) == 100
    assert all(
        key > 500 if stored_key is None else key == stored_key
        for stored_key, key in keyed_rows
    )
