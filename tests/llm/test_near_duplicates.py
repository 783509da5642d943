from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.prose import documents, words
from tests.support import NO_BROADCAST_CONF, collect_sorted, settings
from tillhouse.llm.arrays import mix64
from tillhouse.llm.bag_minhash import (
    Bags,
    build_shingle_bags,
    compute_signatures,
    pairwise_similarities,
)
from tillhouse.llm.near_duplicates import SimilarityConfig, find_duplicate_clusters


def bag(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags, cluster_ids = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and weighted_jaccard(bags[a], bags[b]) >= 0.8
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edit_indices = set(rng.sample(range(len(original)), n_edits))
    return [
        f"edit{rng.getrandbits(40)}" if idx in edit_indices else word
        for idx, word in enumerate(original)
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [4]),
        ([5, 1, 20], [7, 2, 13]),
        ([1000, 1], [700, 300]),
        ([1] * 900, [2] * 900),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    weights = np.array([one, other])
    bag_idx, element_idx = np.nonzero(weights)
    first, second = compute_signatures(
        Bags(
            2,
            bag_idx,
            mix64(element_idx.astype(np.uint64) + 1),
            weights[bag_idx, element_idx],
        ),
        8192,
    )
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    text = " ".join(words(30, 1) * 3)
    single = compute_signatures(build_shingle_bags(pa.array([text]), 5), 64)
    batched = compute_signatures(
        build_shingle_bags(
            pa.array(["", " ".join(words(4000, 2)), text, "two words"]), 5
        ),
        64,
    )
    assert (single[0] == batched[2]).all()


def test_similarities_count_repeated_shingles():
    phrase = words(6, 3)
    texts = [
        " ".join(tokens)
        for tokens in (
            phrase * 2,
            phrase * 9,
            phrase[:3],
            words(5000, 4),
            words(4500, 4),
        )
    ]
    expected = [
        [weighted_jaccard(bag(left), bag(right)) for right in texts] for left in texts
    ]
    assert (
        pairwise_similarities(build_shingle_bags(pa.array(texts), 5)).tolist()
        == expected
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    base = [f"a{n}" for n in range(104)]
    other = [f"b{n}" for n in range(104)]
    texts = [
        " ".join(tokens) for tokens in (base, base[:84], base[:68], other, other[:83])
    ]
    clusters_df = find_duplicate_clusters(
        documents(spark, [*texts, "Short  Text", "short\ttext", "short", None, " "])
    )
    assert collect_sorted(clusters_df) == [
        (0, 0, 3, True),
        (1, 0, 3, False),
        (2, 0, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
    ]


def test_clusters_match_brute_force_when_groups_exceed_cell_size(spark):
    rng = random.Random(5)
    included_base = words(120, 6)
    excluded_base = words(100, 7)
    passage = words(80, 8)
    texts = [
        included_base,
        *(apply_random_edits(included_base, rng.randint(0, 5), rng) for _ in range(90)),
    ]
    texts += [
        apply_random_edits(excluded_base, rng.randint(2, 3), rng) for _ in range(70)
    ]
    texts += [passage + words(rng.randint(4, 40), 100 + n) for n in range(70)]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    rng.shuffle(texts)
    texts = [" ".join(text) for text in texts]
    with settings(spark, NO_BROADCAST_CONF):
        clusters_df = find_duplicate_clusters(
            documents(spark, texts), SimilarityConfig(cell_shingles=2048)
        )
    expected = brute_force_clusters(texts)
    assert 30 < len(set(expected)) < 200
    assert collect_sorted(clusters_df, "doc_id", "class_id") == list(
        enumerate(expected)
    )
