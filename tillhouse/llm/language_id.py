"""Identify each text's language by choosing the character model with the lowest cross-entropy.

Text is lowercased and the separators between words are collapsed to one space. A text is *rejected* if even
the best models fit it as poorly as they would an unknown language. The threshold is calibrated on held-out
texts, each scored once in its own language and once as if that language were unknown.
Rejection uses the best model for each segment of a text, so a long quotation does not cause it to be rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.corpus import evaluate_once, sample_per_label, sanitize_text
from tillhouse.llm.descent import minimise_adam, sigmoid
from tillhouse.llm.kneser_ney import CharacterModel, ngram_probabilities
from tillhouse.llm.workers import map_in_arrow, apply_text_udf, pieces
from tillhouse.scratch import Scratch

UNDETERMINED = "und"

_LETTER_OR_MARK_PATTERN = r"[\p{L}\p{M}]"
# One fold of the sampled texts is held out when fitting the models used for calibration.
_CALIBRATION_FOLDS = 4
_SEGMENT_LENGTH = 128
# A text with this many characters gets half the weight of a very long one.
_HALF_EVIDENCE_LENGTH = 20
# Without calibration data, a text is treated as foreign when its cross-entropy exceeds the unigram entropy.
_DEFAULT_CALIBRATION = np.array([0.0, -1.0])


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models.

    ``calibration`` maps a text's ``_calibration_features`` to the log odds that it is in a known language.
    """

    order: int
    models: Mapping[str, CharacterModel]
    calibration: np.ndarray

    def identify(self, texts: pa.Array, foreign_share: float) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.models:
            unknown = pa.repeat(UNDETERMINED, len(texts))
            return arrays.records(
                language=unknown, score=np.zeros(len(texts)), rejected=~has_letter
            )
        entropies, segmented_entropy, lengths = cross_entropies(
            self.models, self.order, texts
        )
        best_idx = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        features = _calibration_features(
            segmented_entropy - _character_entropies(self.models)[best_idx], lengths
        )
        known_prob = sigmoid(
            features @ self.calibration + math.log((1 - foreign_share) / foreign_share)
        )
        # Neighbouring characters are not independent, so count one observation per ``order`` characters.
        posterior = 1 / np.exp2((min_entropy - entropies) * lengths / self.order).sum(
            axis=0
        )
        return arrays.records(
            language=pc.if_else(
                has_letter, pa.array(list(self.models)).take(best_idx), UNDETERMINED
            ),
            score=has_letter * known_prob * posterior,
            rejected=~has_letter | (known_prob < 0.5),
        )


def train_languages(
    docs: DataFrame,
    *,
    order: int = 4,
    per_language: int = 2000,
    total_grams: int = 2_000_000,
) -> LanguageModels:
    """Train a model for each non-null ``lang`` whose texts contain letters.

    Each model is fitted on a sample of at most ``per_language`` documents. The ``total_grams`` budget is split
    evenly across languages, each keeping its most frequent n-grams, which bounds the broadcast size.
    """
    spark = docs.sparkSession
    labelled_df = docs.select(
        "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
    )
    with Scratch(spark) as scratch:
        sample_df = scratch.keep(
            sample_per_label(labelled_df, "lang", per_language, scratch)
            .select(
                "lang",
                "text",
                (xxhash64("text") % _CALIBRATION_FOLDS == 0).alias("set_aside"),
            )
            .repartition(spark.sparkContext.defaultParallelism, "text")
            .distinct()
        )
        ngrams_per_language = total_grams // max(
            sample_df.select("lang").distinct().count(), 1
        )
        counts = (
            map_in_arrow(
                sample_df,
                partial(_count_ngrams, order),
                "lang string, set_aside boolean, gram string, n long",
            )
            .groupBy("lang", "gram")
            .agg(expr("sum(n) AS in_all"), expr("sum(if(set_aside, 0, n)) AS in_part"))
            .withColumn(
                "rank",
                row_number().over(
                    Window.partitionBy("lang").orderBy(desc("in_all"), "gram")
                ),
            )
            .filter(col("rank") <= ngrams_per_language)
            .toArrow()
        )
        calibration = _calibrate(
            sample_df.filter("set_aside"),
            _fit_character_models(counts, "in_part", order),
            order,
        )
    return LanguageModels(
        order, _fit_character_models(counts, "in_all", order), calibration
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, foreign_share: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, the predicted ``language``, its probability as ``score``, and a ``rejected`` flag.

    ``foreign_share`` is the expected fraction of texts in unknown languages. Ties are broken by
    language name. A text without letters is labelled ``und``, scores 0 and is rejected. If no models were
    trained, all other texts are also labelled ``und`` but are not rejected.
    """
    return docs.select(
        "doc_id", _predict_language(docs, models, foreign_share).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_known_languages(
    docs: DataFrame, models: LanguageModels, foreign_share: float = 0.01
) -> DataFrame:
    """Drop rejected documents and fill a null or missing ``lang`` with the predicted language."""
    predictions_df = docs.select(
        struct("*").alias("row"),
        evaluate_once(_predict_language(docs, models, foreign_share)).alias("verdict"),
    )
    language = (
        coalesce("row.lang", "verdict.language")
        if "lang" in docs.columns
        else col("verdict.language")
    )
    accepted_df = predictions_df.filter("NOT verdict.rejected")
    return accepted_df.select(
        col("row").withField("lang", language).alias("row")
    ).select("row.*")


def cross_entropies(
    models: Mapping[str, CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model and under the best model per segment, and its length."""
    ngrams, codes, lengths = _extract_ngrams(texts, order)
    text_idx, segment_idx = arrays.expand_run_lengths(-(-lengths // _SEGMENT_LENGTH))
    segment_starts = arrays.offsets(lengths)[text_idx] + segment_idx * _SEGMENT_LENGTH
    segment_losses = [
        np.add.reduceat(bits[codes], segment_starts)
        for bits in -np.log2(ngram_probabilities(list(models.values()), ngrams))
    ]
    total_bits = np.array(
        [
            np.bincount(text_idx, loss, len(texts))
            for loss in (*segment_losses, np.min(segment_losses, axis=0))
        ]
    )
    entropies = total_bits / np.maximum(lengths, 1)
    return entropies[:-1], entropies[-1], lengths


def _predict_language(
    docs: DataFrame, models: LanguageModels, foreign_share: float
) -> Column:
    identify = partial(models.identify, foreign_share=foreign_share)
    return apply_text_udf(
        docs.sparkSession, identify, "language string, score double, rejected boolean"
    )


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each character, and normalised text lengths."""
    code_points, starts = arrays.to_code_points(
        pc.utf8_lower(texts), before=" " * order, after=" "
    )
    in_word = arrays.character_class(_LETTER_OR_MARK_PATTERN)[code_points]
    count_mask = in_word | np.roll(in_word, 1)
    keep_mask = count_mask.copy()
    keep_mask[starts[:, None] + np.arange(order)] = True
    windows = sliding_window_view(
        np.where(in_word, code_points, arrays.SPACE)[keep_mask], order
    )
    window_idx = np.flatnonzero(count_mask[keep_mask][order - 1 :])
    codes, distinct_idx = arrays.factorize(arrays.hash_rows(windows)[window_idx])
    return (
        windows[window_idx[distinct_idx]],
        codes,
        np.add.reduceat(count_mask, starts, dtype=np.int64),
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "set_aside"], use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, is_holdout, texts in zip(
            groups["lang"], groups["set_aside"], groups["text_list"]
        ):
            for chunk in pieces(texts.values):
                ngrams, codes, _ = _extract_ngrams(texts.values[chunk], order)
                ngram_strings = pa.array(
                    np.ascontiguousarray(ngrams).view(f"<U{order}").ravel(), pa.string()
                )
                group_keys = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "set_aside": pa.repeat(is_holdout, len(ngrams)),
                }
                yield pa.record_batch(
                    {**group_keys, "gram": ngram_strings, "n": np.bincount(codes)}
                )


def _fit_character_models(
    counts: pa.Table, count_column: str, order: int
) -> dict[str, CharacterModel]:
    counts = counts.filter(pc.field(count_column) > 0)
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        ngrams, _ = arrays.to_code_points(lang_counts["gram"])
        models[lang] = CharacterModel.fit(
            ngrams.reshape(-1, order), lang_counts[count_column].to_numpy()
        )
    return models


def _character_entropies(models: Mapping[str, CharacterModel]) -> np.ndarray:
    return np.array([model.character_entropy for model in models.values()])


def _calibration_features(
    excess_entropy: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build the intercept and excess entropy features, weighted by text length.

    ``excess_entropy`` is cross-entropy minus the language's unigram entropy, which makes writing systems comparable.
    """
    return (
        np.column_stack([np.ones(len(excess_entropy)), excess_entropy])
        * (lengths / (lengths + _HALF_EVIDENCE_LENGTH))[:, None]
    )


def _score_calibration_samples(
    models: Mapping[str, CharacterModel], order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's excess entropy in its own language and as a simulated foreign text.

    The foreign score uses the best fit among the other languages and the reversed text in its own language.
    """
    unigram_entropies = _character_entropies(models)
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in pieces(batch["text"])
    ):
        native_idx = pc.index_in(
            sub_batch["lang"], pa.array(list(models))
        ).to_numpy(), np.arange(len(sub_batch))
        entropies, _, lengths = cross_entropies(models, order, sub_batch["text"])
        native_excess = entropies[native_idx] - unigram_entropies[native_idx[0]]
        entropies[native_idx] = cross_entropies(
            models, order, pc.utf8_reverse(sub_batch["text"])
        )[0][native_idx]
        foreign_excess = (
            entropies.min(axis=0) - unigram_entropies[entropies.argmin(axis=0)]
        )
        yield pa.record_batch(
            {"native": native_excess, "foreign": foreign_excess, "length": lengths}
        )


def _calibrate(
    holdout_df: DataFrame, models: Mapping[str, CharacterModel], order: int
) -> np.ndarray:
    """Fit a logistic regression that separates native from foreign samples, and return its weights."""
    holdout_df = holdout_df.filter(col("lang").isin(list(models)))
    scores_df = map_in_arrow(
        holdout_df,
        partial(_score_calibration_samples, models, order),
        "native double, foreign double, length long",
    )
    native_excess, foreign_excess, lengths = (
        column.to_numpy() for column in scores_df.toArrow().columns
    )
    features = np.concatenate(
        [
            _calibration_features(native_excess, lengths),
            _calibration_features(foreign_excess, lengths),
        ]
    )
    is_native = np.arange(len(features)) < len(native_excess)

    def gradient(weights: np.ndarray) -> np.ndarray:
        return features.T @ (sigmoid(features @ weights) - is_native) + (
            weights - _DEFAULT_CALIBRATION
        )

    return minimise_adam(gradient, _DEFAULT_CALIBRATION, 300, 0.2)
