from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.prose import documents, generate_text
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillhouse.session import small_frame

# Made-up insults used as test data.
INSULTS = ("blorpish", "blorper", "blorping", "blorpy", "zonk")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_document_score_is_noisy_or_of_sentence_scores():
    model = ToxicityModel(pa.array(["<zonk>", "<blo"]), np.array([3.0, 1.0]), -4.0)
    [prediction] = model.judge(
        pa.array(["Zonk, él! 😀 Calm\nzonk blorp zonk..."]), 0.5
    ).to_pylist()
    probabilities = [1 / (1 + math.exp(-logit)) for logit in (-1, -4, 3)]
    assert prediction["score"] == pytest.approx(
        1 - math.prod(1 - p for p in probabilities)
    )
    assert prediction["sentences"] == [
        {"start": 17, "end": 33, "score": pytest.approx(probabilities[2])}
    ]


def test_model_trained_on_document_labels_locates_toxic_sentence(spark):
    train_texts = [
        f"{generate_text(60, n)} You {'dear' if n % 6 else INSULTS[n % 5]}! {generate_text(30, n + 300)}"
        for n in range(240)
    ]
    labels_df = small_frame(
        spark,
        [(n, int(n % 6 == 0)) for n in range(240)] + [(0, 0), (1, None), (999, 1)],
        LABELS_SCHEMA,
    )
    model = train_toxicity(documents(spark, train_texts), labels_df, per_label=150)

    holdout_texts = [
        f"{generate_text(500, 901)} What a blorpest day! {generate_text(500, 902)}",
        generate_text(20_000, 903),
        "",
        None,
    ]
    toxic_row, long_clean_row, *empty_text_rows = (
        score_toxicity(documents(spark, holdout_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert toxic_row.score > 0.5 > long_clean_row.score
    assert [holdout_texts[0][start:end] for start, end, _ in toxic_row.sentences] == [
        "What a blorpest day!"
    ]
    assert [(row.score, row.sentences) for row in empty_text_rows] == [(0.0, [])] * 2


def test_model_trained_without_labels_scores_near_zero(spark):
    docs_df = documents(spark, [generate_text(100, 1)])
    assert (
        score_toxicity(
            docs_df, train_toxicity(docs_df, small_frame(spark, [], LABELS_SCHEMA))
        )
        .first()
        .score
        < 0.01
    )
