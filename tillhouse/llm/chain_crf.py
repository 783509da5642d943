"""A linear-chain conditional random field (CRF) for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import expand_run_lengths
from tillhouse.llm.descent import minimise_adam, sigmoid

# Training is vectorised across sequences, so long sequences are split into chunks of this length.
_TRAINING_SEQUENCE_LENGTH = 64


@dataclass(frozen=True)
class ChainCrf:
    """A labelling's score sums feature ``weights`` of positive items and ``transitions[a][b]`` of adjacent labels."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        features: pa.ListArray,
        labels: pa.ListArray,
        l2_penalty: float = 1.0,
        steps: int = 120,
    ) -> ChainCrf:
        """Fit the model by maximising the conditional log-likelihood of the labels with L2 regularisation."""
        encoded = features.flatten().flatten().dictionary_encode()
        feature_idx = encoded.indices.to_numpy().astype(np.intp)
        item_idx = pc.list_parent_indices(features.flatten()).to_numpy()
        targets = labels.flatten().to_numpy(zero_copy_only=False).astype(int)
        position = (
            expand_run_lengths(pc.list_value_length(labels).to_numpy())[1]
            % _TRAINING_SEQUENCE_LENGTH
        )
        indices_by_step = [
            np.flatnonzero(position == step)
            for step in range(1, position.max(initial=0) + 1)
        ]
        observed_pairs = np.bincount(
            (2 * np.roll(targets, 1) + targets)[position > 0], minlength=4
        )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            scores = np.bincount(item_idx, weights[feature_idx], len(targets))
            marginals, expected_pairs = compute_marginals(
                scores, weights[-4:].reshape(2, 2), indices_by_step
            )
            feature_grad = np.bincount(
                feature_idx, (marginals - targets)[item_idx], len(encoded.dictionary)
            )
            return (
                np.concatenate([feature_grad, expected_pairs.ravel() - observed_pairs])
                + l2_penalty * weights
            )

        weights = minimise_adam(
            compute_gradient, np.zeros(len(encoded.dictionary) + 4), steps, 0.3
        )
        return cls(
            dict(zip(encoded.dictionary.to_pylist(), weights.tolist())),
            weights[-4:].reshape(2, 2).tolist(),
        )

    def decode(self, items: Sequence[Sequence[str]]) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to ``False``."""
        (neg_neg, neg_pos), (pos_neg, pos_pos) = self.transitions
        scores = [
            sum(self.weights.get(name, 0.0) for name in features) for features in items
        ]
        if not scores:
            return []
        best_neg, best_pos = 0.0, scores[0]
        backpointers = []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_pos + pos_neg > best_neg + neg_neg,
                    best_pos + pos_pos > best_neg + neg_pos,
                )
            )
            best_neg, best_pos = (
                max(best_neg + neg_neg, best_pos + pos_neg),
                max(best_neg + neg_pos, best_pos + pos_pos) + score,
            )
        path = [best_pos > best_neg]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, indices_by_step: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute positive-label marginals and expected label-pair counts using forward-backward in log-odds space.

    ``indices_by_step[k]`` holds the indices of the items at zero-based position ``k + 1`` in their sequence.
    """

    def compute_message(log_odds: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return np.logaddexp(matrix[0, 1], log_odds + matrix[1, 1]) - np.logaddexp(
            matrix[0, 0], log_odds + matrix[1, 0]
        )

    forward = scores.astype(float)
    backward = scores.astype(float)
    for idx in indices_by_step:
        forward[idx] += compute_message(forward[idx - 1], transitions)
    expected_pairs = np.zeros((2, 2))
    for idx in reversed(indices_by_step):
        backward[idx - 1] += compute_message(backward[idx], transitions.T)
        joint = (
            transitions
            + forward[idx - 1, None, None] * [[0], [1]]
            + backward[idx, None, None] * [0, 1]
        )
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        expected_pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return sigmoid(forward + backward - scores), expected_pairs
