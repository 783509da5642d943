from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.prose import documents
from tillhouse.llm.class_model import END, score_texts, train_class_model
from tillhouse.llm.exchange import run_exchange_clustering
from tillhouse.llm.lexicon import SUFFIX_MARKER, NO_LABEL
from tillhouse.llm.packing import BigramCounts

GRAMMAR = (
    ("the", "a", "one"),
    ("cat", "dog", "hen", "élan"),
    ("sees", "likes", "fears"),
)


def generate_sentence_words(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        rng.choice(category) for _ in range(rng.randint(1, 9)) for category in GRAMMAR
    ]


@pytest.fixture(scope="module")
def training() -> list[str]:
    return [" ".join(generate_sentence_words(seed)) for seed in range(150)] + [
        "THE rare\tÉlan",
        "",
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_class_model(documents(spark, training), classes=4, sweeps=10)


def make_bigram_df(spark, word_ids: np.ndarray):
    bigrams = BigramCounts(
        np.roll(word_ids, 1), word_ids, np.ones_like(word_ids)
    ).summed()
    return spark.createDataFrame(pa.table(bigrams.rows(bigrams.right % 3)))


def log_likelihood(class_ids: np.ndarray) -> float:
    counts = (
        Counter(zip(np.roll(class_ids, 1), class_ids)).values(),
        Counter(class_ids).values(),
    )
    return sum(n * math.log(n) for n in counts[0]) - 2 * sum(
        n * math.log(n) for n in counts[1]
    )


@pytest.mark.parametrize("parts", [1, 7])
def test_exchange_clustering_reaches_local_optimum(spark, parts):
    word_ids = np.random.default_rng(1).zipf(1.5, 3000) % 14
    word_to_class, class_bigrams = run_exchange_clustering(
        make_bigram_df(spark, word_ids), 14, 5, 50, parts
    )
    class_ids = word_to_class[word_ids]
    assert (
        class_bigrams.sum(axis=1).tolist()
        == np.bincount(class_ids, minlength=5).tolist()
    )
    assert (
        class_bigrams.ravel().tolist()
        == np.bincount(np.roll(class_ids, 1) * 5 + class_ids, minlength=25).tolist()
    )
    for word in range(1, 14):
        for target in range(1, 5):
            assert (
                log_likelihood(np.where(word_ids == word, target, class_ids))
                <= log_likelihood(class_ids) + 1e-6
            )


def test_conflicting_partition_moves_are_applied_sequentially(spark):
    # Words 2 and 5 are reassigned in parallel, and each would leave their shared class to separate from the other.
    word_ids = np.array([0, 1, *[2, 5] * 50])
    word_to_class, _ = run_exchange_clustering(
        make_bigram_df(spark, word_ids), 6, 3, 1, 6
    )
    assert word_to_class[2] != word_to_class[5]


def test_classes_match_parts_of_speech(model):
    word_to_class = {row.word: row.word_class for row in model.word_classes().collect()}
    assert sorted(
        tuple({word_to_class[word] for word in category}) for category in GRAMMAR
    ) == [(1,), (2,), (3,)]


def test_next_token_probabilities_sum_to_one(model):
    emission_counts = np.array([0, 0.5, 0.5, 0.5])
    for _, count, word_class in model.word_classes().collect():
        emission_counts[word_class] += count + 0.5
    assert model.transitions @ (emission_counts / model.class_mass) == pytest.approx(
        np.ones(4)
    )


@pytest.mark.parametrize("head_words", [0, 4, 1000])
def test_scores_match_per_token_reference(spark, model, training, head_words):
    def tokenize(text: str) -> list[str]:
        return [*text.encode().lower().decode().split(), END]

    counts = Counter(token for text in training for token in tokenize(text))
    labels = {
        row.word: row.label for row in model.lexicon.collect() if row.label != NO_LABEL
    }
    texts = ["The cat sees a unicorn", "sees cat the", "rare Élan élan rare", ""]
    scored = (
        score_texts(documents(spark, texts), model, head_words=head_words)
        .orderBy("doc_id")
        .collect()
    )
    for row, tokens in zip(scored, map(tokenize, texts), strict=True):
        classes = [
            0,
            *(
                labels.get(
                    token, labels.get(SUFFIX_MARKER + token[-3:], model.rest_class)
                )
                for token in tokens
            ),
        ]
        token_probs = [
            model.transitions[prev_class, curr_class]
            * (counts[token] + 0.5)
            / model.class_mass[curr_class]
            for token, (prev_class, curr_class) in zip(tokens, pairwise(classes))
        ]
        unigram_probs = [
            (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            for token in tokens
        ]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.unigram_score == pytest.approx(math.log10(math.prod(unigram_probs)))
        assert row.score == pytest.approx(math.log10(math.prod(token_probs)))
        assert row.perplexity == pytest.approx(
            math.prod(token_probs) ** (-1 / len(tokens))
        )


def test_word_order_affects_class_score_but_not_unigram_score(spark, model):
    unseen = generate_sentence_words(999)
    docs = documents(spark, [" ".join(unseen), " ".join(reversed(unseen))])
    ordered_row, reversed_row = score_texts(docs, model).orderBy("doc_id").collect()
    assert ordered_row.score > ordered_row.unigram_score > reversed_row.score
    assert ordered_row.unigram_score == pytest.approx(reversed_row.unigram_score)


def test_all_frequent_words_are_clustered_by_context(spark):
    # The synthetic words share a suffix, so only their context distinguishes the two groups.
    groups = {
        prefix: [f"{prefix}{n}ing" for n in range(1700)] + [prefix * 80 + "ing"]
        for prefix in ("a", "b")
    }
    texts = [
        " ".join(f"{prefix} {word}" for word in words)
        for prefix, words in groups.items()
    ] * 30
    model = train_class_model(documents(spark, texts), classes=5)
    word_to_class = {row.word: row.word_class for row in model.word_classes().collect()}
    first, second = (
        {word_to_class[word] for word in words} for words in groups.values()
    )
    assert len(first) == len(second) == 1 and first != second


def test_rare_and_unseen_words_are_classified_by_frequent_suffix(spark):
    # Synthetic words that each occur once, covering 1200 suffixes.
    hex_suffixes = [f"{n:03x}" for n in range(1199)]
    groups = {"a": hex_suffixes[::2], "b": [*hex_suffixes[1::2], "é😀ж"]}
    texts = [
        " ".join(f"{context} {n}-{suffix}" for suffix in suffixes)
        for context, suffixes in groups.items()
        for n in range(30)
    ]
    model = train_class_model(documents(spark, texts), classes=5)
    rows = model.word_classes().collect()
    first, second = (
        {row.word_class for row in rows if row.word[-3:] in suffixes}
        for suffixes in map(set, groups.values())
    )
    assert len(first) == len(second) == 1 and first != second

    unseen_df = documents(
        spark,
        [
            f"{context} new{suffixes[-1]}"
            for suffixes in groups.values()
            for context in groups
        ],
    )
    scores = [
        row.score for row in score_texts(unseen_df, model).orderBy("doc_id").collect()
    ]
    assert scores[0] > scores[1] + 1 and scores[3] > scores[2] + 1


@pytest.mark.parametrize("head_words", [0, 4])
def test_model_is_independent_of_broadcast_vocabulary_size(
    spark, model, training, head_words
):
    retrained = train_class_model(
        documents(spark, training).repartition(3),
        classes=4,
        sweeps=10,
        head_words=head_words,
    )
    assert sorted(retrained.lexicon.collect()) == sorted(model.lexicon.collect())
    assert retrained.transitions.tolist() == model.transitions.tolist()
