"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), stored in sorted hash arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import hash_rows

# The unigram model backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16


class _SortedLookupTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.values[idx], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting from unigrams.

    ``character_entropy`` is the unigram entropy of the training text, in bits per character.
    """

    discounted: list[_SortedLookupTable]
    left_over: list[_SortedLookupTable]
    character_entropy: float

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model from distinct n-grams, given as rows of code points, and their counts."""
        unigram_probs = (
            np.bincount(np.unique(ngrams[:, -1], return_inverse=True)[1], counts)
            / counts.sum()
        )
        discounted, backoff_weights = [], []
        for _ in range(ngrams.shape[1]):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = (n1 + 1) / (n1 + 2 * n2 + 2)
            context_hashes, context_idx, n_successors = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_idx, counts)
            hashes = hash_rows(ngrams)
            sort_idx = np.argsort(hashes)
            probs = (counts - discount) / context_totals[context_idx]
            discounted.insert(
                0,
                _SortedLookupTable(
                    hashes[sort_idx], probs[sort_idx].astype(np.float32)
                ),
            )
            backoff_weights.insert(
                0,
                _SortedLookupTable(
                    context_hashes,
                    (discount * n_successors / context_totals).astype(np.float32),
                ),
            )
            # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
            _, first_idx, counts = np.unique(
                hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(
            discounted, backoff_weights, float(-unigram_probs @ np.log2(unigram_probs))
        )


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, under each model."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order in range(ngrams.shape[1]):
        hashes, ngram_idx = np.unique(
            hash_rows(ngrams[:, -order - 1 :]), return_inverse=True
        )
        context_hashes, context_idx = np.unique(
            hash_rows(ngrams[:, -order - 1 : -1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.left_over[order].get(context_hashes, 1)[context_idx]
            model_probs += model.discounted[order].get(hashes, 0)[ngram_idx]
    return probs
