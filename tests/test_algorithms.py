"""Check connected components, frequent itemsets, quantile scores and the Bloom filter against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support import collect_sorted, settings
from tillhouse.operators import itemsets
from tillhouse.operators.bloom import BloomFilter, required_blocks
from tillhouse.operators.components import connected_components
from tillhouse.operators.scores import with_quantile_scores
from tillhouse.reports.customers import group_by_shared_email
from tillhouse.session import small_frame


def reference_connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def test_finds_components_spanning_multiple_tasks(spark, scratch):
    rng = random.Random(5)
    chain_edges = [(n, n + 1) for n in range(150)]
    star_edges = [(200, n) for n in range(200, 300)]
    random_edges = [
        (rng.randrange(300, 420), rng.randrange(300, 420)) for _ in range(70)
    ]
    edges = rng.sample(chain_edges + star_edges + random_edges, 320)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        components_df = connected_components(
            small_frame(spark, edges, "a int, b int"), scratch, batches_in_memory=1
        )
        node_labels = collect_sorted(components_df, "node", "component")
    assert reference_connected_components(
        node_labels
    ) == reference_connected_components(edges)
    assert len({component for _, component in node_labels}) == len(
        reference_connected_components(edges)
    )
    assert len(node_labels) == len(dict(node_labels))


def test_groups_customers_by_shared_email_ignoring_placeholders(spark, scratch):
    # These email addresses are synthetic.
    customers = [
        ("C3", " A@example.org"),
        ("C2", "a@example.org"),
        ("C2", "b@example.org"),
        ("C1", "b@example.org"),
    ]
    customers += [
        ("C4", "no@shop.invalid"),
        ("C5", "no@shop.invalid"),
        ("C4", ""),
        ("C5", " "),
        ("C5", None),
    ]
    customers += [("C6", "É@example.org"), ("C7", "é@example.org")]
    groups_df = group_by_shared_email(
        small_frame(spark, customers, "customer_id string, email string"), scratch
    )
    singletons = [(f"C{n}", f"C{n}", 1) for n in (4, 5, 6, 7)]
    assert collect_sorted(groups_df) == [
        ("C1", "C1", 3),
        ("C2", "C1", 3),
        ("C3", "C1", 3),
        *singletons,
    ]


@pytest.mark.parametrize(
    "tree_depth", [100, 5, 2], ids=["no outsized baskets", "a few", "many"]
)
def test_frequent_itemsets_match_brute_force(spark, scratch, monkeypatch, tree_depth):
    monkeypatch.setattr(itemsets, "MAX_TREE_DEPTH", tree_depth)
    rng = random.Random(2)
    baskets = [rng.sample("abcdefghij", rng.randint(1, 4)) for _ in range(70)] + [
        list("abcdefgh"),
        list("bcdefghij"),
    ]
    counts = Counter(
        subset
        for items in baskets
        for n in range(2, 10)
        for subset in combinations(sorted(items), n)
    )
    itemsets_df = itemsets.frequent_itemsets(
        small_frame(spark, [(b,) for b in baskets], "items array<string>"), 4, scratch
    )
    assert collect_sorted(itemsets_df) == sorted(
        (list(subset), count) for subset, count in counts.items() if count >= 4
    )


def test_oversized_baskets_do_not_cause_candidate_explosion(spark, scratch):
    baskets = [(list(range(size)),) for size in (501, 501)] + [
        ([0, 1, 2, *range(1000, 1037)],)
    ]
    itemsets_df = itemsets.frequent_itemsets(
        small_frame(spark, baskets, "items array<int>"), 3, scratch
    )
    assert collect_sorted(itemsets_df) == [
        ([0, 1], 3),
        ([0, 1, 2], 3),
        ([0, 2], 3),
        ([1, 2], 3),
    ]


def test_quantile_scores_reflect_fraction_of_lower_values(spark):
    rng = random.Random(4)
    values = [
        rng.choice([Decimal(7), Decimal(rng.randint(-500_000, 900_000)).scaleb(-2)])
        for _ in range(203)
    ]
    spend_df = small_frame(spark, [(value,) for value in values], "spend decimal(38,2)")

    def compute_score(comparisons):
        return 1 + 5 * sum(comparisons) // len(values)

    expected = [
        (
            v,
            compute_score(other < v for other in values),
            compute_score(other > v for other in values),
        )
        for v in values
    ]
    assert collect_sorted(
        with_quantile_scores(spend_df, {"high": "spend", "low": "-spend"})
    ) == sorted(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_ids(start, end):
        return spark.range(start, end).selectExpr("concat('T', id) AS id")

    bloom_filter = BloomFilter.of(
        make_ids(0, 12_000), "id", required_blocks(20_000)
    ).extended(make_ids(12_000, 20_000), "id")
    assert bloom_filter.screen(make_ids(0, 20_000), "id").count() == 20_000
    assert bloom_filter.screen(make_ids(20_000, 120_000), "id").count() < 300
