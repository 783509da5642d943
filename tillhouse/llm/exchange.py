"""Exchange clustering (Kneser and Ney, 1993): find word classes that maximise a class bigram model's likelihood.

With ``f(x) = x ln x``, the log likelihood of a text treated as a circular sequence is, up to a constant, the sum
of ``f`` over the class bigram counts minus twice the sum of ``f`` over the class unigram counts. Each word in turn
is removed from its class and reassigned to the class that maximises this objective.

The vocabulary is partitioned, and each partition is stored with every bigram that contains one of its words.
Partitions are grouped into shards. Tasks reassign the words of one shard in parallel (Uszkoreit and Brants, 2008),
then the class bigram counts are updated. Moves that help individually can conflict when combined, so they are
accepted only if the likelihood does not decrease.
Word bigrams stay in a DataFrame: tasks are sent only the class bigram counts and each word's class ID.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import offsets
from tillhouse.llm.packing import BIGRAM_SCHEMA, BigramCounts
from tillhouse.llm.workers import map_in_arrow, apply_in_arrow
from tillhouse.scratch import Scratch

_NUM_SHARDS = 3


class _Neighbours:
    """Left or right neighbour counts for each word in a partition, excluding the word itself."""

    def __init__(
        self, word: np.ndarray, neighbour: np.ndarray, count: np.ndarray, part: range
    ):
        in_partition = np.flatnonzero(
            (word % part.step == part.start) & (word != neighbour)
        )
        local_idx = (word[in_partition] // part.step).astype(
            np.min_scalar_type(len(part))
        )
        order = in_partition[np.argsort(local_idx, kind="stable")]
        self._neighbour = neighbour[order]
        self._count = count[order]
        self._starts = offsets(np.bincount(local_idx, minlength=len(part)))

    def by_class(
        self, local_idx: int, class_of: np.ndarray, classes: int
    ) -> np.ndarray:
        span = slice(self._starts[local_idx], self._starts[local_idx + 1])
        return np.bincount(class_of[self._neighbour[span]], self._count[span], classes)


def run_exchange_clustering(
    bigrams_df: DataFrame,
    vocab_size: int,
    classes: int,
    max_iterations: int,
    parts: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class and the class bigram counts, given word bigram counts in ``BIGRAM_SCHEMA``.

    Word 0 is the text boundary token and the only member of class 0. Other word IDs should be in descending
    order of frequency, because the lowest IDs each seed a class.
    """
    class_of = np.minimum(np.arange(vocab_size), classes - 1).astype(
        np.min_scalar_type(classes)
    )
    with Scratch(bigrams_df.sparkSession) as scratch:
        shards = _materialise_shards(bigrams_df, parts, scratch)
        class_bigrams = sum(
            _sum_partition_counts(
                shard_df,
                partial(_count_class_bigrams, class_of, classes, parts),
                classes,
            )
            for shard_df in shards
        )
        for _ in range(max_iterations):
            previous_class_of = class_of
            for shard_df in shards:
                class_of, class_bigrams = _optimise_shard(
                    shard_df, class_of, class_bigrams, parts
                )
            if (class_of == previous_class_of).all():
                break
    return class_of, class_bigrams


def _materialise_shards(
    bigrams_df: DataFrame, parts: int, scratch: Scratch
) -> list[DataFrame]:
    """Write the partitioned bigrams to scratch storage and return one DataFrame per shard.

    Counts are aggregated before partitioning by word, so a frequent word contributes each neighbour only once.
    """
    partitioned_df = apply_in_arrow(
        bigrams_df, "part", partial(_partition_by_word, parts), BIGRAM_SCHEMA
    )
    packed_df = apply_in_arrow(
        partitioned_df, "part", _pack_partition, BIGRAM_SCHEMA
    ).withColumn("share", col("part") % _NUM_SHARDS)
    path = scratch.path("pairs")
    packed_df.write.option("parquet.block.row.count.limit", 1).partitionBy(
        "share"
    ).parquet(path)
    stored_df = bigrams_df.sparkSession.read.schema(packed_df.schema).parquet(path)
    return [
        stored_df.filter(col("share") == shard_id)
        for shard_id in range(min(parts, _NUM_SHARDS))
    ]


def _partition_by_word(parts: int, rows: pa.Table) -> pa.Table:
    bigrams = BigramCounts.of(rows).summed()
    partition_ids = np.column_stack([bigrams.left, bigrams.right]) % parts
    bigram_idx, side = np.nonzero(np.diff(partition_ids, prepend=-1))
    return pa.table(bigrams.take(bigram_idx).rows(partition_ids[bigram_idx, side]))


def _pack_partition(rows: pa.Table) -> pa.Table:
    bigrams = BigramCounts.of(rows).summed()
    return pa.table(bigrams.rows(np.full(len(bigrams.left), rows["part"][0].as_py())))


def _optimise_shard(
    shard_df: DataFrame, class_of: np.ndarray, class_bigrams: np.ndarray, parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one exchange step on a shard and return the updated assignments and class bigram counts.

    If the combined moves do not improve the likelihood, split the partitions in half and retry each half in turn.
    Moves from a single partition cannot decrease the likelihood.
    """
    moves = sorted(
        map_in_arrow(
            shard_df,
            partial(_propose_moves, class_of, class_bigrams, parts),
            "part long, chosen binary",
        ).collect()
    )
    if not moves:
        return class_of, class_bigrams
    proposed_class_of = class_of.copy()
    for part, assignments in moves:
        proposed_class_of[part::parts] = np.frombuffer(assignments, class_of.dtype)
    proposed_bigrams = class_bigrams + _sum_partition_counts(
        shard_df,
        partial(
            _count_bigram_deltas, class_of, proposed_class_of, len(class_bigrams), parts
        ),
        len(class_bigrams),
    )
    if len(moves) == 1 or _log_likelihood(proposed_bigrams) > _log_likelihood(
        class_bigrams
    ):
        return proposed_class_of, proposed_bigrams
    for half in (moves[::2], moves[1::2]):
        subset_df = shard_df.filter(col("part").isin([move.part for move in half]))
        class_of, class_bigrams = _optimise_shard(
            subset_df, class_of, class_bigrams, parts
        )
    return class_of, class_bigrams


def _unpack_partitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, BigramCounts]]:
    for batch in batches:
        for row_idx, part in enumerate(batch["part"].to_pylist()):
            yield part, BigramCounts.of(batch.slice(row_idx, 1))


def _propose_moves(
    start: np.ndarray,
    start_pairs: np.ndarray,
    parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propose new classes for each partition's words, holding all other assignments fixed."""
    for part, (left, right, count) in _unpack_partitions(batches):
        class_of, class_bigrams, word_ids = (
            start.copy(),
            start_pairs.copy(),
            range(part, len(start), parts),
        )
        neighbours = _Neighbours(left, right, count, word_ids), _Neighbours(
            right, left, count, word_ids
        )
        self_counts = np.bincount(
            left[left == right] // parts, count[left == right], len(word_ids)
        )
        for local_idx, word in enumerate(word_ids):
            neighbour_counts = (
                *(
                    side.by_class(local_idx, class_of, len(class_bigrams))
                    for side in neighbours
                ),
                self_counts[local_idx],
            )
            if word and (neighbour_counts[0].any() or self_counts[local_idx]):
                _add_word_counts(
                    class_bigrams,
                    class_of[word],
                    *(-counts for counts in neighbour_counts),
                )
                class_of[word] = 1 + np.argmax(
                    _likelihood_gains(class_bigrams, *neighbour_counts)[1:]
                )
                _add_word_counts(class_bigrams, class_of[word], *neighbour_counts)
        if (class_of[part::parts] != start[part::parts]).any():
            yield pa.record_batch(
                {"part": [part], "chosen": [class_of[part::parts].tobytes()]}
            )


def _count_class_bigrams(
    class_of: np.ndarray, classes: int, parts: int, part: int, seen: BigramCounts
) -> np.ndarray:
    """Count class bigrams, attributing each word bigram to its left word's partition."""
    return _aggregate_by_class(seen.take(seen.left % parts == part), class_of, classes)


def _count_bigram_deltas(
    old: np.ndarray,
    new: np.ndarray,
    classes: int,
    parts: int,
    part: int,
    seen: BigramCounts,
) -> np.ndarray:
    """Return the change in class bigram counts between the ``old`` and ``new`` assignments.

    A bigram is attributed to its left word's partition if that word moved, otherwise to its right word's.
    """
    moved = old != new
    affected = seen.take(np.flatnonzero(moved[seen.left] | moved[seen.right]))
    in_partition = affected.take(
        np.flatnonzero(
            np.where(moved[affected.left], affected.left, affected.right) % parts
            == part
        )
    )
    return _aggregate_by_class(in_partition, new, classes) - _aggregate_by_class(
        in_partition, old, classes
    )


def _aggregate_by_class(
    seen: BigramCounts, class_of: np.ndarray, classes: int
) -> np.ndarray:
    return np.bincount(
        class_of[seen.left].astype(np.intp) * classes + class_of[seen.right],
        seen.count,
        classes**2,
    )


def _sum_partition_counts(
    shard_df: DataFrame, count: Callable[[int, BigramCounts], np.ndarray], classes: int
) -> np.ndarray:
    """Apply ``count`` to each partition and sum the resulting class bigram counts."""
    totals_df = (
        map_in_arrow(
            shard_df, partial(_emit_sparse_counts, count), "cell long, count double"
        )
        .groupBy("cell")
        .sum("count")
    )
    cell_idx, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    return (
        np.bincount(cell_idx, totals, classes**2)
        .astype(float)
        .reshape(classes, classes)
    )


def _emit_sparse_counts(
    count: Callable[[int, BigramCounts], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.atleast_1d(
        sum(count(part, bigrams) for part, bigrams in _unpack_partitions(batches))
    ).astype(float)
    yield pa.record_batch({"cell": np.flatnonzero(total), "count": total[total != 0]})


def _log_likelihood(class_bigrams: np.ndarray) -> float:
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()


def _add_word_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[class_id] += right_counts
    class_bigrams[:, class_id] += left_counts
    class_bigrams[class_id, class_id] += self_count


def _likelihood_gains(
    class_bigrams: np.ndarray,
    right_counts: np.ndarray,
    left_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log likelihood gain from adding an unassigned word to each class."""
    neighbour_counts = np.concatenate([right_counts, left_counts])
    nonzero = neighbour_counts > 0
    diagonal = class_bigrams.diagonal()
    class_totals = class_bigrams.sum(axis=1) + left_counts
    terms = [
        diagonal + right_counts + left_counts + self_count,
        diagonal + right_counts,
        diagonal + left_counts,
        diagonal,
        class_totals + (right_counts.sum() + self_count),
        class_totals,
    ]
    both, right_only, left_only, neither, with_word, without_word = _x_log_x(
        np.array(terms)
    )
    neighbour_gains = _x_log_x_delta(
        np.concatenate([class_bigrams.T, class_bigrams])[nonzero],
        neighbour_counts[nonzero, None],
    ).sum(axis=0)
    return (
        neighbour_gains
        + (both - right_only)
        - (left_only - neither)
        - 2 * (with_word - without_word)
    )


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    new_counts = counts + increments
    return new_counts * np.log(new_counts) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1.0))
