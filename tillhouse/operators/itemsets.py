"""Frequent itemset mining with parallel FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Scratch

# FP-growth recurses once per basket item, so a few thousand items overflow an executor's stack.
MAX_TREE_DEPTH = 500


def frequent_itemsets(
    baskets: DataFrame, min_count: int, scratch: Scratch
) -> DataFrame:
    """Return itemsets of two or more items found in at least ``min_count`` baskets, as sorted ``items`` and ``freq``.

    ``baskets`` has an array of distinct ``items`` and is read several times. The result is exact.
    Falls back to Apriori, which finds the same itemsets, if any basket is too large for an FP-tree.
    """
    baskets = baskets.filter("size(items) > 1")
    num_baskets, max_basket_size = baskets.selectExpr(
        "count(*)", "nvl(max(size(items)), 0)"
    ).first()
    return (
        _mine_fp_growth(baskets, num_baskets, min_count)
        if max_basket_size <= MAX_TREE_DEPTH
        else _mine_apriori(baskets, min_count, scratch)
    )


def _mine_apriori(baskets: DataFrame, min_count: int, scratch: Scratch) -> DataFrame:
    """Run Apriori, generating each basket's candidates from pairs of frequent itemsets that share a prefix."""
    indexed_baskets = scratch.keep(
        baskets.selectExpr("monotonically_increasing_id() AS basket", "items")
    )
    candidates = indexed_baskets.selectExpr(
        "basket", "explode(transform(items, item -> array(item))) AS items"
    )
    itemsets = baskets.selectExpr("items", "0L AS freq").limit(0)
    while True:
        support_counts = candidates.groupBy("items").agg(count("*").alias("freq"))
        frequent = scratch.keep(support_counts.filter(col("freq") >= min_count))
        if frequent.isEmpty():
            return itemsets.filter("size(items) > 1")
        itemsets = itemsets.union(frequent)
        prefix_groups = scratch.keep(
            lookup(candidates, frequent, "items", "left_semi", spread_by=["basket"])
            .groupBy("basket", expr("slice(items, 1, size(items) - 1) AS stem"))
            .agg(expr("sort_array(collect_list(element_at(items, -1))) AS ends"))
            .filter("size(ends) > 1")
        )
        candidates = (
            prefix_groups.selectExpr("*", "posexplode(ends) AS (place, first)")
            .selectExpr("*", "explode(slice(ends, place + 2, size(ends))) AS second")
            .selectExpr("basket", "concat(stem, array(first, second)) AS items")
        )


def _mine_fp_growth(baskets: DataFrame, num_baskets: int, min_count: int) -> DataFrame:
    if num_baskets < min_count:
        return baskets.selectExpr("items", "0L AS freq").limit(0)
    # Spark converts minSupport back to a count with ceil; subtracting 0.5 guards against floating-point error.
    model = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    ).fit(baskets)
    return model.freqItemsets.filter("size(items) > 1").selectExpr(
        "sort_array(items) AS items", "freq"
    )
