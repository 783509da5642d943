"""Score texts with a Brown class bigram model: ``P(word | previous) = P(class | previous class) P(word | class)``.

Tokenisation splits on ASCII whitespace, lowercases ASCII letters and appends an end-of-text token.
All counts cover the full training corpus, and every word keeps its own count. Exchange clustering
assigns *units* to classes: each frequent word is its own unit, while words too rare to cluster by their
own context share a unit with other rare words that have the same suffix.

The vocabulary grows with the corpus, so word counts, bigram counts and the word-to-class mapping
remain distributed as DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    spark_partition_id,
    when,
)

from tillhouse.llm.arrays import offsets, mix64
from tillhouse.llm.corpus import sanitize_text
from tillhouse.llm.exchange import run_exchange_clustering
from tillhouse.llm.lexicon import (
    END,
    SUFFIX_MARKER,
    NO_LABEL,
    PSEUDO_COUNT,
    iter_labelled_chunks,
    join_lexicon,
    tokenise,
    suffix_key,
)
from tillhouse.llm.packing import BIGRAM_SCHEMA, BigramCounts
from tillhouse.llm.workers import map_in_arrow, pieces
from tillhouse.scratch import Scratch
from tillhouse.session import small_frame

# Fallback unit for rare words whose suffix is also rare.
_UNKNOWN_UNIT = SUFFIX_MARKER
# Scale the bigram table's partition count with the corpus to keep partition size bounded.
_TOKENS_PER_PARTITION = 1 << 21
_UNITS_PER_PARTITION = 1 << 11
_CHUNKS_PER_AGGREGATION = 12


@dataclass(frozen=True)
class ClassModel:
    """A class bigram model trained on ``tokens`` tokens with ``types`` distinct words.

    ``lexicon`` holds the ``count`` of each training ``word``, and its labels are class ids. Words it does not
    classify fall back to ``rest_class``. ``transitions[a, b]`` is the probability of class ``b`` after class ``a``.
    A word's probability within its class is ``(count + PSEUDO_COUNT) / class_mass[word_class]``.
    """

    lexicon: DataFrame
    tokens: int
    types: int
    rest_class: int
    transitions: np.ndarray
    class_mass: np.ndarray

    def word_classes(self) -> DataFrame:
        """Return every training word with its ``count`` and ``word_class``."""
        suffixes = self.lexicon.filter("count = 0").selectExpr(
            "word AS ending", "label AS ending_class"
        )
        words = self.lexicon.filter("count > 0").withColumn("ending", suffix_key())
        word_class = coalesce(
            nullif("label", lit(NO_LABEL)), "ending_class", lit(self.rest_class)
        )
        return words.join(suffixes, "ending", "left").select(
            "word", "count", word_class.alias("word_class")
        )


def train_class_model(
    docs: DataFrame,
    *,
    classes: int = 64,
    min_count: int = 30,
    sweeps: int = 4,
    head_words: int = 100_000,
) -> ClassModel:
    """Train a model on all of ``docs``. With an empty corpus, every token has probability 1.

    Each word with at least ``min_count`` occurrences is a unit, as is each suffix that meets that threshold
    among the remaining words. Clustering makes at most ``sweeps`` passes over all units.
    ``head_words`` limits how much of the vocabulary is broadcast and does not affect the result.
    """
    if classes < 2:
        raise ValueError("there must be at least 2 classes")
    model_scratch = Scratch(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    counts = map_in_arrow(texts, _count_words, "word string, count long")
    vocabulary = model_scratch.keep(
        counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_rare = (col("count") < min_count) & (col("word") != END)
    rare_words = vocabulary.filter(is_rare)

    with Scratch(docs.sparkSession) as scratch:
        units, n_units, n_tokens = _index_units(
            _select_units(vocabulary.filter(~is_rare), rare_words, min_count), scratch
        )
        classes = min(classes, n_units)
        n_partitions = math.ceil(
            max(n_tokens / _TOKENS_PER_PARTITION, n_units / _UNITS_PER_PARTITION)
        )
        joined = join_lexicon(
            texts.withColumn("doc_id", lit(0)), units.drop("types"), head_words, scratch
        )
        bigrams = map_in_arrow(
            joined, partial(_count_bigrams, n_units, n_partitions), BIGRAM_SCHEMA
        )
        class_of, class_bigrams = run_exchange_clustering(
            bigrams, n_units, classes, sweeps, n_partitions
        )
        labelled_units = model_scratch.keep(
            map_in_arrow(
                units,
                partial(_label_by_class, class_of),
                "word string, count long, types long, label int",
            )
        )

    class_types = np.zeros(classes)
    for word_class, n_types in labelled_units.groupBy("label").sum("types").collect():
        class_types[word_class] = n_types
    allows_unseen = np.arange(classes) != class_of[0]
    class_mass = np.maximum(
        class_bigrams.sum(axis=0) + PSEUDO_COUNT * (class_types + allows_unseen),
        PSEUDO_COUNT,
    )
    transitions = _smooth_witten_bell(
        class_bigrams, np.isin(np.arange(classes), class_of)
    )
    lexicon = labelled_units.drop("types").unionByName(
        rare_words.withColumn("label", lit(NO_LABEL))
    )
    return ClassModel(
        lexicon,
        n_tokens,
        int(class_types.sum()),
        int(class_of[-1]),
        transitions,
        class_mass,
    )


def score_texts(
    docs: DataFrame, model: ClassModel, *, head_words: int = 100_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` for each text.

    Scores are log10 probabilities of the full text under the unigram model and the class model.
    ``n_known`` counts the tokens seen in training. An empty text contains only the end-of-text token.
    ``head_words`` limits how much of the vocabulary is broadcast and does not affect the result.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    partial_scores = map_in_arrow(
        join_lexicon(texts, model.lexicon, head_words, Scratch(docs.sparkSession)),
        partial(
            _score_batches,
            np.log10(model.transitions / model.class_mass),
            model.rest_class,
        ),
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()},"
        " n_tokens long, n_known long, count_part double, class_part double",
    )
    unigram_mass = model.tokens + PSEUDO_COUNT * (model.types + 1)
    score = col("count_part") + col("class_part")
    return partial_scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("count_part") - col("n_tokens") * math.log10(unigram_mass)).alias(
            "unigram_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            tokens = tokenise(batch["text"][chunk])
            yield pa.record_batch(
                {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
            )


def _select_units(
    frequent_words: DataFrame, rare_words: DataFrame, min_count: int
) -> DataFrame:
    """Count ``tokens`` and ``types`` per unit. The end-of-text and unknown units are included even when empty."""
    suffixes = rare_words.groupBy(suffix_key().alias("ending")).agg(
        F.sum("count").alias("tokens"), F.count("*").alias("n")
    )
    suffix_unit = when(col("tokens") >= min_count, col("ending")).otherwise(
        _UNKNOWN_UNIT
    )
    return (
        small_frame(
            rare_words.sparkSession,
            [(END, 0, 0), (_UNKNOWN_UNIT, 0, 0)],
            "word string, tokens long, types long",
        )
        .union(frequent_words.select("word", "count", lit(1)))
        .union(suffixes.select(suffix_unit, "tokens", "n"))
        .groupBy("word")
        .agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types"))
    )


def _index_units(units: DataFrame, scratch: Scratch) -> tuple[DataFrame, int, int]:
    """Assign consecutive unit ids by descending frequency, with end-of-text first and the unknown unit last.

    Return the lexicon, the unit count and the total token count.
    """
    word = col("word")
    sorted_units = scratch.keep(
        units.orderBy(
            word != END, word == _UNKNOWN_UNIT, desc("tokens"), word
        ).withColumns(
            {"stretch": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_units.groupBy("stretch")
        .agg(F.min("place"), F.count("*"), F.sum("tokens"))
        .collect()
    )
    partition_ids, min_ids, row_counts, token_counts = zip(*sorted(partition_stats))
    id_offsets = list(zip(partition_ids, (offsets(row_counts)[:-1] - min_ids).tolist()))
    lexicon = sorted_units.join(
        broadcast(
            small_frame(units.sparkSession, id_offsets, "stretch int, shift long")
        ),
        "stretch",
    )
    count = (
        when(word.startswith(SUFFIX_MARKER), 0).otherwise(col("tokens")).alias("count")
    )
    return (
        lexicon.select(word, count, "types", expr("place + shift AS label")),
        sum(row_counts),
        sum(token_counts),
    )


def _count_bigrams(
    units: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count unit bigrams. Each end-of-text token also serves as the start token of the next text."""
    keys = (
        np.roll(chunk.labels, 1) * units + chunk.labels
        for chunk in iter_labelled_chunks(batches, units - 1)
    )
    for key_chunks in batched(keys, _CHUNKS_PER_AGGREGATION):
        bigrams, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
        yield BigramCounts(*np.divmod(bigrams, units), counts).rows(
            mix64(bigrams.astype(np.uint64)) % np.uint64(parts)
        )


def _label_by_class(
    class_of: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_class = pa.array(class_of[batch["label"].to_numpy()], pa.int32())
        yield batch.drop_columns("label").append_column("label", word_class)


def _score_batches(
    class_scores: np.ndarray, rest_class: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_labelled_chunks(batches, rest_class):
        yield pa.record_batch(
            {
                "doc_id": chunk.doc_id,
                "n_tokens": chunk.n_tokens,
                "n_known": chunk.n_known,
                "count_part": chunk.log_counts,
                "class_part": np.bincount(
                    chunk.owner, class_scores[np.roll(chunk.labels, 1), chunk.labels]
                ),
            }
        )


def _smooth_witten_bell(bigram_counts: np.ndarray, in_use: np.ndarray) -> np.ndarray:
    """Return Witten-Bell transition probabilities. More distinct successors give the class prior more weight."""
    if not bigram_counts.any():
        return np.ones_like(bigram_counts)
    class_counts = bigram_counts.sum(axis=0) + np.where(
        in_use, PSEUDO_COUNT, np.finfo(float).eps
    )
    n_successors = np.maximum(np.count_nonzero(bigram_counts, axis=1, keepdims=True), 1)
    return (bigram_counts + n_successors * class_counts / class_counts.sum()) / (
        bigram_counts.sum(axis=1, keepdims=True) + n_successors
    )
