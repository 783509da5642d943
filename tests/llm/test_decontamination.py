from __future__ import annotations

import random

import pytest

from tests.llm.prose import documents
from tests.support import collect_sorted
from tillhouse.llm.decontamination import (
    contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from tillhouse.session import small_frame

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_hits_match_brute_force_search(spark, broadcast_windows):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=length) for length in (0, 3, 4, 5, 6, 9, 14)]
    texts = [
        rng.choices("abcd", k=length)
        for length in (0, 2, 5, 40, 255, 256, 257, 261, 900)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        hits = [
            (item_id, word_idx)
            for item_id, item in enumerate(items)
            for width in [min(len(item), 5)]
            for item_start in range(len(item) - width + 1)
            for start in range(len(text))
            if text[start : start + width] == item[item_start : item_start + width]
            for word_idx in range(start, start + width)
        ]
        expected.append(
            (
                doc_id,
                len(text),
                sorted({word_idx for _, word_idx in hits}),
                sorted({item for item, _ in hits}),
            )
        )

    benchmark = small_frame(
        spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    docs = documents(spark, map(" ".join, texts))
    rows = collect_sorted(
        contamination(docs, benchmark, 5, broadcast_windows=broadcast_windows)
    )
    actual = [
        (doc, n, [word_idx for span in spans for word_idx in range(*span)], ids)
        for doc, n, _, spans, ids in rows
    ]
    assert actual == expected
    assert [n_hit for _, _, n_hit, _, _ in rows] == [
        len(hit_indices) for _, _, hit_indices, _ in expected
    ]


def test_removes_contaminated_spans_or_drops_documents(spark, either_join):
    benchmark = small_frame(
        spark,
        [(1, "What is the été like?"), (None, "Odd one out"), (2, None)],
        BENCHMARK_SCHEMA,
    )
    texts = [
        "> Ask: WHAT is\nthe été, like? Then odd-one-out",
        "what is the Été like",
        "odd one out",
        None,
    ]
    docs = documents(spark, texts)
    assert collect_sorted(drop_contaminated(docs, benchmark), "doc_id") == [(1,), (3,)]
    assert collect_sorted(
        remove_contaminated_spans(docs, benchmark), "doc_id", "text", "n_chars"
    ) == [
        (0, "> Ask: Then ", 12),
        (1, texts[1], 20),
        (2, "", 0),
        (3, None, None),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    assert collect_sorted(
        contamination(
            documents(spark, ["a b"]), small_frame(spark, [], BENCHMARK_SCHEMA)
        )
    ) == [(0, 2, 0, [], [])]
