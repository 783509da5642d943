"""Build bags (multisets) of word shingles and compute their BagMinHash signatures (Ertl, 2018).

The similarity of two bags is their weighted Jaccard index: the sum of the minimum counts per shingle,
divided by the sum of the maximum counts. Each slot of two signatures matches with that probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    mix64,
    split_words,
    expand_run_lengths,
)

_HALF_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_EMPTY_SLOT = np.iinfo(np.uint64).max
_COLUMN_CHUNK_SIZE = 4096


class Bags(NamedTuple):
    """A batch of ``count`` multisets: bag ``owner[i]`` contains ``element[i]`` with multiplicity ``weight[i]``."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owner, self.weight, self.count).astype(np.int64)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per bag. Equal bags have equal digests."""
        sums = np.zeros((2, self.count), np.uint64)
        for half, seed in zip(sums, (np.uint64(0), GOLDEN_GAMMA)):
            np.add.at(
                half,
                self.owner,
                mix64(self.element ^ seed) * self.weight.astype(np.uint64),
            )
        return [digest.tobytes() for digest in sums.T]

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags into sets with the same intersection sizes, returning a bag index and hash per occurrence."""
        entry_idx, occurrence_idx = expand_run_lengths(self.weight)
        return self.owner[entry_idx], self.element[entry_idx] + occurrence_idx.astype(
            np.uint64
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Count lowercased word shingles per text. A text with 1 to ``shingle_size`` words yields a single shingle."""
    words = split_words(pc.utf8_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    padded = np.concatenate([hashes[words.codes], np.zeros(shingle_size, np.uint64)])
    lengths = np.bincount(words.owner, minlength=len(texts))
    text_idx, position = expand_run_lengths(lengths)
    remaining = lengths[text_idx] - position
    shingles = np.zeros(len(text_idx), np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * GOLDEN_GAMMA + padded[offset : offset + len(text_idx)] * (
            offset < remaining
        )
    is_valid = (remaining >= shingle_size) | (position == 0)
    text_idx = text_idx[is_valid]
    shingles = mix64(shingles[is_valid])
    codes, indices = factorize(shingles + text_idx.astype(np.uint64))
    return Bags(len(texts), text_idx[indices], shingles[indices], np.bincount(codes))


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a BagMinHash signature of ``n_slots`` 32-bit values per bag.

    Weights are discretised into levels 1, 2, 3, ..., which is exact for counts. Each level of each
    element has a rate-1 Poisson process whose points are assigned to random slots, and a slot keeps the
    earliest point of any level up to the element's weight. Rather than being simulated individually, levels
    are merged into tiers {1}, {2}, {3, 4}, {5 to 8}, ..., each a single process with the combined rate, and
    random bits route each point down the tier's binary tree to its level. A process stops once its time
    exceeds that of every slot in its bag, usually after the first point.
    """
    entry_idx, tier = expand_run_lengths(np.frexp(bags.weight - 1)[1] + 1)
    levels_below = (1 << tier) >> 1
    levels = np.maximum(levels_below, 1).astype(np.uint64)[:, None]
    level_limit = (bags.weight[entry_idx] - levels_below).astype(np.uint64)[:, None]
    seed = mix64(bags.element[entry_idx] + tier.astype(np.uint64))[:, None]
    bag_idx, last_time = bags.owner[entry_idx], np.zeros((len(entry_idx), 1))
    min_points = np.full((bags.count, n_slots), _EMPTY_SLOT, np.uint64)
    n_drawn = 0
    while len(bag_idx):
        draw_idx = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)
        bits = mix64(seed + draw_idx * GOLDEN_GAMMA)
        times = (
            last_time
            - np.cumsum(np.log(((bits >> _HALF_BITS) + 0.5) / 2**32), axis=1) / levels
        )
        # Points are ordered by time but identified by random bits, which are reproducible across processors.
        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF_BITS
            | bits & _LOW_32_MASK
        )
        path_bits = mix64(bits)
        slot = bag_idx[:, None] * n_slots + (
            (path_bits >> _HALF_BITS) * np.uint64(n_slots) >> _HALF_BITS
        ).astype(np.intp)
        within_weight = path_bits & (levels - np.uint64(1)) < level_limit
        np.minimum.at(
            min_points.ravel(),
            slot.ravel(),
            np.where(within_weight, points, _EMPTY_SLOT).ravel(),
        )
        active = np.flatnonzero(
            points[:, -1] >> _HALF_BITS
            <= (min_points.max(axis=1) >> _HALF_BITS)[bag_idx]
        )
        bag_idx, seed, levels, level_limit, last_time = (
            arr[active] for arr in (bag_idx, seed, levels, level_limit, times[:, -1:])
        )
        n_drawn += len(draw_idx)
    return min_points & _LOW_32_MASK


def pairwise_similarities(bags: Bags) -> np.ndarray:
    """Compute exact pairwise weighted Jaccard similarities using a matrix product over shared elements."""
    bag_idx, occurrences = bags.occurrences()
    codes, _ = factorize(occurrences)
    is_shared = np.bincount(codes) > 1
    bag_idx = bag_idx[is_shared[codes]]
    col_idx = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    intersection = np.zeros((bags.count, bags.count))
    for start in range(0, is_shared.sum(), _COLUMN_CHUNK_SIZE):
        in_chunk = (col_idx >= start) & (col_idx < start + _COLUMN_CHUNK_SIZE)
        incidence = np.zeros(
            (bags.count, col_idx[in_chunk].max() - start + 1), np.float32
        )
        incidence[bag_idx[in_chunk], col_idx[in_chunk] - start] = 1
        intersection += incidence @ incidence.T
    sizes = bags.sizes()
    np.fill_diagonal(intersection, sizes)
    return intersection / np.maximum(sizes[:, None] + sizes - intersection, 1)
