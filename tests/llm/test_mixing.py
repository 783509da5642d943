from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.support import NO_BROADCAST_CONF, collect_sorted, settings
from tillhouse.llm.mixing import plan_mixture
from tillhouse.session import small_frame

DOCS_PER_SOURCE = {"web": 3000, "books": 400, None: 60}
MAX_DOC_TOKENS = 30


@pytest.fixture(scope="module")
def sizes(spark):
    sources = [
        source for source, count in DOCS_PER_SOURCE.items() for _ in range(count)
    ]
    rows = [
        (doc_id, source, doc_id % (MAX_DOC_TOKENS + 1))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "blank", 0), (-2, "blank", None)]
    return small_frame(spark, rows, "doc_id long, source string, n_tokens int")


@pytest.fixture(scope="module")
def mixture(sizes):
    return plan_mixture(sizes, target_entropy=1.0, max_epochs=10, block_tokens=300)


@pytest.fixture(scope="module")
def drawn(mixture, sizes):
    return mixture.realise(sizes).collect()


def test_weights_are_temperature_scaled_to_target_entropy(mixture):
    sources = mixture.sources.collect()
    total = sum(row.tokens**mixture.exponent for row in sources)
    assert {row.source for row in sources} == set(DOCS_PER_SOURCE)
    assert [row.weight for row in sources] == pytest.approx(
        [row.tokens**mixture.exponent / total for row in sources]
    )
    assert -sum(row.weight * math.log2(row.weight) for row in sources) == pytest.approx(
        1.0, abs=1e-6
    )


def test_max_epochs_takes_precedence_over_target_entropy(sizes):
    sources = plan_mixture(sizes, target_entropy=9, max_epochs=2.5).sources.collect()
    assert max(row.budget / row.tokens for row in sources) == pytest.approx(
        2.5, abs=1e-3
    )
    with pytest.raises(ValueError, match="budget"):
        plan_mixture(sizes, budget=10**9)


def test_each_source_fills_budget_with_full_epochs_first(mixture, drawn):
    for source in mixture.sources.collect():
        source_rows = [row for row in drawn if row.source == source.source]
        assert (
            abs(sum(row.n_tokens for row in source_rows) - source.budget)
            <= MAX_DOC_TOKENS / 2
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        docs_per_epoch = Counter(row.epoch for row in source_rows)
        assert sorted(docs_per_epoch) == list(
            range(math.ceil(source.budget / source.tokens))
        )
        assert all(
            docs_per_epoch[epoch] == DOCS_PER_SOURCE[source.source]
            for epoch in range(source.budget // source.tokens)
        )


def test_first_half_preserves_weights_and_epochs_are_reshuffled(mixture, drawn):
    for source in mixture.sources.collect():
        first_half_tokens = sum(
            row.n_tokens
            for row in drawn
            if row.source == source.source and row.position < 0.5
        )
        assert first_half_tokens == pytest.approx(source.budget / 2, abs=600)
    schedule = sorted(
        {(row.position, row.epoch, row.block) for row in drawn if row.source == "books"}
    )
    first, second = (
        [block for _, block_epoch, block in schedule if block_epoch == epoch]
        for epoch in (0, 1)
    )
    assert len(second) > 3 and second != first[: len(second)]


def test_sampling_depends_only_on_seed(spark, sizes, drawn):
    def sample(seed: int) -> Counter:
        repartitioned_df = sizes.repartition(5)
        plan = plan_mixture(
            repartitioned_df,
            target_entropy=1.0,
            max_epochs=10,
            block_tokens=300,
            seed=seed,
        )
        return Counter(collect_sorted(plan.realise(repartitioned_df)))

    with settings(spark, NO_BROADCAST_CONF):
        assert sample(0) == Counter(map(tuple, drawn))
    assert sample(1) != Counter(map(tuple, drawn))


def test_proportional_mix_includes_each_document_once(sizes):
    plan = plan_mixture(sizes, target_entropy=0, block_tokens=10)
    assert plan.exponent == 1
    assert collect_sorted(plan.realise(sizes), "doc_id") == collect_sorted(
        sizes.filter("doc_id >= 0"), "doc_id"
    )
