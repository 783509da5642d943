"""Document toxicity scoring with sentence-level attribution, trained on document-level labels.

This is multiple-instance learning: a document is a bag of sentences, and is toxic if any sentence is.
A logistic model gives each sentence a probability, and the document score is their noisy-OR,
``1 - prod(1 - p)``. Training maximises the likelihood of the document labels, so no sentence labels are needed.

The features (``cues``) are whole words such as ``<word>`` and prefixes such as ``<wor``. Prefixes let
the model generalise to unseen inflections.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, length

from tillhouse.llm import arrays
from tillhouse.llm.corpus import sample_per_label, sanitize_text
from tillhouse.llm.descent import minimise_adam, sigmoid
from tillhouse.llm.workers import map_in_arrow, apply_text_udf, pieces
from tillhouse.scratch import Scratch

_WORD_CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
_SENTENCE_END_PATTERN = r"[\n\p{Sentence_Terminal}]"
_PREFIX_LENGTHS = range(3, 8)
# To be selected, a feature must be at least this many times as common in toxic documents as in others.
_MIN_LIFT = 3
# The L1 penalty on the top-ranked feature, and the strength of the L2 penalty towards each lift-based prior.
_L1_PENALTY = 0.03
_PRIOR_STRENGTH = 0.03


class _Sentences(NamedTuple):
    """Sentence ``i`` spans ``start[i]`` to ``end[i]`` of text ``owner[i]``. ``words.owner`` holds sentence indices."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: arrays.TokenizedTexts


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model in which a sentence's logit is ``bias`` plus the feature weights of all its words."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        doc_idx, start, end, words = _split_sentences(texts)
        word_idx, feature_idx = _extract_known_features(words.distinct, self.cues)
        word_weights = np.bincount(
            word_idx, self.weights[feature_idx], len(words.distinct)
        )
        logits = self.bias + np.bincount(
            words.owner, word_weights[words.codes], len(doc_idx)
        )
        doc_scores = 0.0 - np.expm1(
            -np.bincount(doc_idx, np.logaddexp(0, logits), len(texts))
        )
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, doc_idx, logits)
        sentence_scores = sigmoid(logits)
        is_flagged = (sentence_scores >= threshold) | (
            (doc_scores[doc_idx] >= threshold)
            & (logits == max_logits[doc_idx])
            & (logits > self.bias)
        )
        sentences = arrays.records(
            start=start[is_flagged],
            end=end[is_flagged],
            score=sentence_scores[is_flagged],
        )
        return arrays.records(
            score=doc_scores,
            sentences=arrays.to_list_array(sentences, doc_idx[is_flagged], len(texts)),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    per_label: int = 5000,
    max_features: int = 2000,
) -> ToxicityModel:
    """Train a model on ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Training samples at most ``per_label`` documents per label, reweights them to the true class proportions,
    and selects at most ``max_features`` features. Null labels and labels with no matching document are ignored,
    and conflicting labels resolve to toxic. Without toxic examples, every text scores close to 0.
    """
    spark = docs.sparkSession
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    )
    with Scratch(spark) as scratch:
        doc_labels = scratch.keep(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = broadcast(
            sample_per_label(doc_labels, "toxic", per_label, scratch)
        )
        sample = scratch.keep(
            docs.select("doc_id", sanitize_text().alias("text"))
            .join(sampled_labels, "doc_id")
            .groupBy("doc_id", "toxic", "population")
            .agg(F.max("text").alias("text"))
            .drop("doc_id")
            .repartition(spark.sparkContext.defaultParallelism, "text")
            .distinct()
        )
        top_features = _select_top_features(sample, max_features)
        feature_names = top_features["cue"].combine_chunks()
        encoded = apply_text_udf(
            spark,
            partial(_encode_features, feature_names),
            "sentences long, sentence array<long>, cue array<long>",
        )
        bags = sample.select("toxic", "population", encoded.alias("bag")).select(
            "toxic", "population", "bag.*"
        )
        weights = _fit_noisy_or(
            bags.toArrow(),
            top_features["evidence"].to_numpy(),
            top_features["lift"].to_numpy(),
        )
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        feature_names.take(nonzero_idx), weights[nonzero_idx], float(weights[-1])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each ``doc_id`` with its toxicity probability as ``score`` and its flagged ``sentences``.

    Sentences that reach the threshold are flagged. If only the document as a whole reaches it, its top-scoring
    sentences are flagged instead. Each has ``start`` and ``end`` offsets in code points, and a ``score``.
    A text without words scores 0.
    """
    return_type = (
        "score double, sentences array<struct<start: long, end: long, score: double>>"
    )
    prediction = apply_text_udf(
        docs.sparkSession, partial(model.judge, threshold=threshold), return_type
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split texts into sentences, each running from a word to the next sentence terminator or line end."""
    code_points, text_starts = arrays.to_code_points(texts, after="\n")
    is_word_char = arrays.character_class(_WORD_CHARACTER_PATTERN)[code_points]
    word_starts = np.flatnonzero(is_word_char & ~np.roll(is_word_char, 1))
    words = arrays.split_words(
        pa.array(
            [
                arrays.decode_code_points(
                    np.where(is_word_char, code_points, arrays.SPACE)
                )
            ]
        )
    )
    terminators = np.flatnonzero(
        arrays.character_class(_SENTENCE_END_PATTERN)[code_points]
    )
    terminator_idx = np.searchsorted(terminators, word_starts)
    is_first_word = np.diff(terminator_idx, prepend=-1) > 0
    start = word_starts[is_first_word]
    end = terminators[terminator_idx[is_first_word]]
    doc_idx = np.searchsorted(text_starts, start, "right") - 1
    return _Sentences(
        doc_idx,
        start - text_starts[doc_idx],
        end + (code_points[end] != ord("\n")) - text_starts[doc_idx],
        arrays.TokenizedTexts(
            pc.utf8_lower(words.distinct), words.codes, np.cumsum(is_first_word) - 1
        ),
    )


def _extract_features(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract all whole-word and prefix features, returning parallel arrays of word indices and features."""
    delimited_words = pc.binary_join_element_wise("<", words, ">", "")
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.arange(len(words))]
    features = [delimited_words]
    for prefix_length in _PREFIX_LENGTHS:
        word_indices.append(np.flatnonzero(lengths > prefix_length))
        features.append(
            pc.utf8_slice_codeunits(
                delimited_words.take(word_indices[-1]), 0, prefix_length + 1
            )
        )
    return np.concatenate(word_indices), pa.concat_arrays(features)


def _extract_known_features(
    words: pa.Array, known: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    word_idx, features = _extract_features(words)
    feature_idx = pc.index_in(features, known).fill_null(-1).to_numpy().astype(np.int64)
    return word_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]


def _expand_feature_occurrences(
    words: arrays.TokenizedTexts, word_idx: np.ndarray, feature_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the features of distinct words to every occurrence, returning sentence and feature indices."""
    features_per_word = np.bincount(word_idx, minlength=len(words.distinct))
    token_idx, feature_offset = arrays.expand_run_lengths(
        features_per_word[words.codes]
    )
    return (
        words.owner[token_idx],
        feature_idx[np.argsort(word_idx, kind="stable")][
            arrays.offsets(features_per_word)[words.codes[token_idx]] + feature_offset
        ],
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[chunk_slice] for batch in batches for chunk_slice in pieces(batch["text"])
    ):
        sentences = _split_sentences(chunk["text"])
        word_idx, features = _extract_features(sentences.words.distinct)
        features = features.dictionary_encode()
        sentence_idx, feature_idx = _expand_feature_occurrences(
            sentences.words, word_idx, features.indices.to_numpy().astype(np.int64)
        )
        pair_keys = np.sort(feature_idx * len(chunk) + sentences.owner[sentence_idx])
        feature_idx, doc_idx = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(chunk)
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        toxic_counts, clean_counts = (
            np.bincount(feature_idx[mask], minlength=len(features.dictionary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"cue": features.dictionary, "toxic": toxic_counts, "clean": clean_counts}
        )


def _select_top_features(sample: DataFrame, max_features: int) -> pa.Table:
    """Select the features with the highest toxicity ``evidence``, based on document frequency per label."""
    label_counts = dict(sample.groupBy("toxic").count().collect())
    lift = f"(sum(toxic) / {label_counts.get(True, 1)}) / ((sum(clean) + 0.5D) / {label_counts.get(False, 0) + 1})"
    top_features = (
        map_in_arrow(
            sample.select("text", "toxic"),
            _count_features,
            "cue string, toxic long, clean long",
        )
        .groupBy("cue")
        .agg(expr(f"{lift} AS lift"), expr(f"sum(toxic) * ln({lift}) AS evidence"))
        .filter(col("lift") >= _MIN_LIFT)
        .orderBy(desc("evidence"), length("cue").desc(), "cue")
        .limit(max_features)
    )
    return _deduplicate_by_prefix(top_features.toArrow())


def _deduplicate_by_prefix(ranked_features: pa.Table) -> pa.Table:
    """Keep only the higher-ranked feature when one is a prefix of another."""
    selected_ranks: dict[str, int] = {}
    seen_prefixes: set[str] = set()
    for rank, feature in enumerate(ranked_features["cue"].to_pylist()):
        prefixes = [feature[: prefix_length + 1] for prefix_length in _PREFIX_LENGTHS]
        if feature not in seen_prefixes and selected_ranks.keys().isdisjoint(prefixes):
            selected_ranks[feature] = rank
            seen_prefixes.update(prefixes)
    return ranked_features.take(np.fromiter(selected_ranks.values(), int))


def _encode_features(known: pa.Array, texts: pa.Array) -> pa.Array:
    sentences = _split_sentences(texts)
    sentence_idx, feature_idx = _expand_feature_occurrences(
        sentences.words, *_extract_known_features(sentences.words.distinct, known)
    )
    doc_idx = sentences.owner[sentence_idx]
    sentence_counts = np.bincount(sentences.owner, minlength=len(texts))
    return arrays.records(
        sentences=sentence_counts,
        sentence=arrays.to_list_array(
            sentence_idx - arrays.offsets(sentence_counts)[doc_idx], doc_idx, len(texts)
        ),
        cue=arrays.to_list_array(feature_idx, doc_idx, len(texts)),
    )


def _fit_noisy_or(bags: pa.Table, evidence: np.ndarray, lift: np.ndarray) -> np.ndarray:
    """Fit the noisy-OR model and return the non-negative feature weights followed by the bias.

    Features with weaker evidence get a larger L1 penalty. A weak L2 penalty also pulls each weight towards
    a lift-based prior, since labels cannot identify the weight of a feature that only co-occurs with others.
    """
    n_features = len(evidence)
    l1_penalties = _L1_PENALTY * evidence.max(initial=0) / evidence
    prior_weights = 2 * np.log(lift)
    is_toxic = bags["toxic"].to_numpy().astype(bool)
    sentence_counts = bags["sentences"].to_numpy()
    sample_weights = (
        bags["population"].to_numpy()
        / np.bincount(is_toxic, minlength=2)[is_toxic.astype(int)]
    )
    sample_weights *= len(sample_weights) / max(sample_weights.sum(), 1)
    feature_idx = pc.list_flatten(bags["cue"]).to_numpy()
    doc_idx = pc.list_parent_indices(bags["cue"]).to_numpy()
    # Sentences with no features all have the bias as their logit, so only their count is needed.
    sentence_idx, unique_idx = arrays.factorize(
        arrays.offsets(sentence_counts)[doc_idx]
        + pc.list_flatten(bags["sentence"]).to_numpy()
    )
    sentence_doc_idx = doc_idx[unique_idx]
    featureless_counts = sentence_counts - np.bincount(
        sentence_doc_idx, minlength=len(is_toxic)
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        bias = weights[-1]
        logits = bias + np.bincount(
            sentence_idx, weights[feature_idx], len(sentence_doc_idx)
        )
        hazard = np.bincount(
            sentence_doc_idx, np.logaddexp(0, logits), len(is_toxic)
        ) + featureless_counts * np.logaddexp(0, bias)
        hazard_grad = sample_weights * np.where(
            is_toxic, -1 / np.expm1(np.clip(hazard, 1e-12, 50)), 1
        )
        logit_grad = hazard_grad[sentence_doc_idx] * sigmoid(logits)
        bias_grad = logit_grad.sum() + hazard_grad @ featureless_counts * sigmoid(bias)
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], n_features)
            + l1_penalties
            + _PRIOR_STRENGTH * (weights[:-1] - prior_weights)
        )
        return np.append(weight_grad, bias_grad)

    return minimise_adam(
        gradient,
        np.append(np.zeros(n_features), -12),
        300,
        0.5,
        lowest=np.append(np.zeros(n_features), -20),
    )
