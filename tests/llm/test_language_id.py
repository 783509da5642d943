from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.prose import corpus, documents, generate_text
from tests.support import collect_sorted
from tillhouse.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, ngram_probabilities
from tillhouse.llm.language_id import (
    identify_languages,
    filter_known_languages,
    train_languages,
)

TRAINED_LANGUAGES = ("north", "south", "east")


def to_code_point_matrix(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_kneser_ney(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (
            n,
            generate_text(80, n, TRAINED_LANGUAGES[n % 3]),
            TRAINED_LANGUAGES[n % 3],
            "web",
        )
        for n in range(240)
    ]
    rows += [
        (900, generate_text(80, 900, "west"), None, "web"),
        (901, "12 34", "digits", "web"),
    ]
    return train_languages(corpus(spark, rows), per_language=60)


def test_ngram_probabilities_match_recursive_reference():
    text = generate_text(150, 1).lower()
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = CharacterModel.fit(
        to_code_point_matrix(counts), np.array(list(counts.values()))
    )
    ngrams = [*list(counts)[:20], "skz", "zsk", "zzk", "zz中"]
    assert ngram_probabilities([model], to_code_point_matrix(ngrams))[
        0
    ] == pytest.approx([reference_kneser_ney(counts, ngram) for ngram in ngrams])
    all_successors = to_code_point_matrix(
        f"th{chr(code_point)}" for code_point in range(ALPHABET_SIZE)
    )
    assert ngram_probabilities([model], all_successors).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_texts(spark, models):
    texts = [
        generate_text(5 + n, 1000 + n, TRAINED_LANGUAGES[n % 3]) for n in range(90)
    ]
    predictions = collect_sorted(identify_languages(documents(spark, texts), models))
    assert list(models.models) == sorted(TRAINED_LANGUAGES)
    assert [(language, rejected) for _, language, _, rejected in predictions] == [
        (lang, False) for lang in TRAINED_LANGUAGES * 30
    ]
    assert all(0.9 < score <= 1 for _, _, score, _ in predictions)


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, models):
    texts = [
        generate_text(60, 1, "west"),
        "这是一段没有学过的文字" * 9,
        "12 + 3",
        "",
        None,
        generate_text(60, 2, "south").upper(),
    ]
    docs = corpus(spark, [(n, text, None, "web") for n, text in enumerate(texts)])
    predictions = collect_sorted(identify_languages(docs, models))
    assert all(
        language in TRAINED_LANGUAGES and score < 0.5 and rejected
        for _, language, score, rejected in predictions[:2]
    )
    assert predictions[2:5] == [(n, "und", 0.0, True) for n in (2, 3, 4)]
    assert collect_sorted(filter_known_languages(docs, models), "doc_id", "lang") == [
        (5, "south")
    ]


def test_accepts_text_with_long_quote_in_another_known_language(spark, models):
    prediction = identify_languages(
        documents(spark, [generate_text(300, 1) + generate_text(200, 2, "east")]),
        models,
    ).first()
    assert (prediction.language, prediction.rejected) == ("north", False)


def test_learns_language_from_single_document(spark):
    docs = corpus(
        spark,
        [
            (n, generate_text(200, n, lang), lang, "web")
            for n, lang in enumerate(TRAINED_LANGUAGES)
        ],
    )
    assert collect_sorted(
        identify_languages(docs, train_languages(docs)), "doc_id", "language"
    ) == list(enumerate(TRAINED_LANGUAGES))
