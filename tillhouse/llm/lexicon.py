"""Look up every token of a corpus in a lexicon that may be too large to broadcast.

A lexicon is a table of ``word``, ``count`` and ``label``. It also has suffix entries, prefixed with ``SUFFIX_MARKER``
and with a count of 0. A word that is missing or labelled ``NO_LABEL`` falls back to the label of its suffix.

The most frequent words (the head) are labelled from a broadcast table. This removes the hot keys from the join
that looks up the remaining words (the tail) for each chunk of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    struct,
)

from tillhouse.llm.arrays import TokenizedTexts, offsets, split_words
from tillhouse.llm.packing import pack, unpack
from tillhouse.llm.workers import map_in_arrow, pieces
from tillhouse.scratch import Scratch

# Words are never empty and never contain spaces, so the end token and suffix keys cannot collide with them.
END = ""
SUFFIX_MARKER = " "
NO_LABEL = -1
# Additive smoothing constant, applied to the count of every token and of one out-of-vocabulary word.
PSEUDO_COUNT = 0.5

_SUFFIX_LENGTH = 3
_BROADCAST_WORD_BYTES = 64
_CHUNKS_PER_LOOKUP = 8


class LabelledChunk(NamedTuple):
    """Labelled tokens: token ``i`` has ``labels[i]`` and belongs to text ``owner[i]``. Other fields are per text."""

    labels: np.ndarray
    owner: np.ndarray
    doc_id: pa.Array
    n_tokens: np.ndarray
    n_known: np.ndarray
    log_counts: np.ndarray


def tokenise(texts: pa.Array) -> TokenizedTexts:
    vocab, codes, text_idx = split_words(pc.ascii_lower(texts))
    end_offsets = offsets(np.bincount(text_idx, minlength=len(texts)))[1:]
    return TokenizedTexts(
        pa.concat_arrays([vocab, pa.array([END], vocab.type)]),
        np.insert(codes, end_offsets, len(vocab)),
        np.insert(text_idx, end_offsets, np.arange(len(texts))),
    )


def suffix_key() -> Column:
    """Return the lexicon key for the suffix of the ``word`` column."""
    return concat(lit(SUFFIX_MARKER), right("word", lit(_SUFFIX_LENGTH)))


def join_lexicon(
    texts: DataFrame, lexicon: DataFrame, max_broadcast_words: int, scratch: Scratch
) -> DataFrame:
    """Join ``doc_id`` and ``text`` rows to the lexicon, returning one row per chunk for ``iter_labelled_chunks``."""
    is_short = octet_length("word") <= _BROADCAST_WORD_BYTES
    labelled_df = lexicon.filter(
        is_short & (col("count") > 0) & (col("label") != NO_LABEL)
    )
    head = (
        labelled_df.orderBy(desc("count"), "word")
        .limit(max_broadcast_words)
        .toArrow()
        .combine_chunks()
    )
    schema = (
        f"doc_id array<{texts.schema['doc_id'].dataType.simpleString()}>, n_tokens binary, log_counts array<double>,"
        " labels binary, tail binary, endings binary, asked array<string>"
    )
    chunks_df = scratch.keep(
        map_in_arrow(texts, partial(_label_head, head), schema).withColumn(
            "piece", monotonically_increasing_id()
        )
    )
    matches_df = (
        chunks_df.select("piece", posexplode("asked").alias("place", "word"))
        .join(lexicon, "word")
        .groupBy("piece")
        .agg(collect_list(struct("place", "count", "label")).alias("found"))
    )
    return chunks_df.drop("asked").join(matches_df.hint("merge"), "piece", "left")


def iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch], default_label: int
) -> Iterator[LabelledChunk]:
    """Yield one labelled chunk per row, using ``default_label`` when neither a word nor its suffix has a label."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield _label_tail(
                {name: batch[name][row_idx] for name in batch.schema.names},
                default_label,
            )


def _label_head(
    head: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label the words in the broadcast head and emit join keys for the rest.

    ``asked`` lists the tail words followed by their suffix keys. ``tail`` and ``endings`` are indices into it.
    """
    labels = np.append(head["label"].to_numpy(), NO_LABEL)
    log_counts = np.append(np.log10(head["count"].to_numpy() + PSEUDO_COUNT), 0)
    for batch in batches:
        for chunk, (vocab, codes, text_idx), vocab_head_idx in _find_in_head(
            batch["text"], head["word"]
        ):
            is_tail = vocab_head_idx < 0
            token_head_idx = vocab_head_idx[codes]
            tail_words = vocab.filter(is_tail)
            suffixes = pc.utf8_slice_codeunits(
                tail_words, -_SUFFIX_LENGTH
            ).dictionary_encode()
            suffix_keys = pc.utf8_replace_slice(
                suffixes.dictionary, 0, 0, SUFFIX_MARKER
            )
            yield pa.record_batch(
                {
                    "doc_id": _to_singleton_list(batch["doc_id"][chunk]),
                    "n_tokens": [pack(np.bincount(text_idx))],
                    "log_counts": [np.bincount(text_idx, log_counts[token_head_idx])],
                    "labels": [pack(labels[token_head_idx] - NO_LABEL)],
                    "tail": [pack((np.cumsum(is_tail) - 1)[codes[token_head_idx < 0]])],
                    "endings": [pack(len(tail_words) + suffixes.indices.to_numpy())],
                    "asked": _to_singleton_list(
                        pa.concat_arrays([tail_words, suffix_keys])
                    ),
                }
            )


def _find_in_head(
    texts: pa.Array, head: pa.ChunkedArray
) -> Iterator[tuple[slice, TokenizedTexts, np.ndarray]]:
    """Yield each chunk's slice, its tokens, and the indices of its distinct words in ``head`` (-1 if missing).

    Lookups are batched because each one rehashes the entire head.
    """
    for chunks in batched(pieces(texts), _CHUNKS_PER_LOOKUP):
        chunk_tokens = [tokenise(texts[chunk]) for chunk in chunks]
        head_idx = (
            pc.index_in(
                pa.concat_arrays([tokens.distinct for tokens in chunk_tokens]), head
            )
            .fill_null(-1)
            .to_numpy()
        )
        yield from zip(
            chunks,
            chunk_tokens,
            np.split(
                head_idx,
                offsets([len(tokens.distinct) for tokens in chunk_tokens])[1:-1],
            ),
        )


def _label_tail(row: dict[str, pa.Scalar], default_label: int) -> LabelledChunk:
    n_tokens, labels, tail_idx, suffix_idx = (
        unpack(row[name]) for name in ("n_tokens", "labels", "tail", "endings")
    )
    n_keys = suffix_idx.max(initial=0) + 1
    key_counts = np.zeros(n_keys)
    key_labels = np.full(n_keys, NO_LABEL)
    if row["found"].is_valid:
        key_idx, count, label = (
            field.to_numpy() for field in row["found"].values.flatten()
        )
        key_counts[key_idx], key_labels[key_idx] = count, label
    suffix_labels = np.where(key_labels == NO_LABEL, default_label, key_labels)[
        suffix_idx
    ]

    labels += NO_LABEL
    is_tail = labels == NO_LABEL
    labels[is_tail] = np.where(
        key_labels[tail_idx] == NO_LABEL, suffix_labels[tail_idx], key_labels[tail_idx]
    )
    text_idx = np.repeat(np.arange(len(n_tokens)), n_tokens)
    n_unknown = np.bincount(
        text_idx[is_tail][key_counts[tail_idx] == 0], minlength=len(n_tokens)
    )
    tail_log_counts = np.bincount(
        text_idx[is_tail], np.log10(key_counts[tail_idx] + PSEUDO_COUNT), len(n_tokens)
    )
    log_counts = row["log_counts"].values.to_numpy() + tail_log_counts
    return LabelledChunk(
        labels,
        text_idx,
        row["doc_id"].values,
        n_tokens,
        n_tokens - n_unknown,
        log_counts,
    )


def _to_singleton_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
