"""A linear-chain conditional random field with binary labels and named features.

See Lafferty et al., "Conditional Random Fields" (2001). Transition weights depend on whether
adjacent items are linked, so related items tend to share a label.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np


class TrainingExample(NamedTuple):
    """A training sequence with each item's features, link to the previous item and label."""

    features: Sequence[Sequence[str]]
    linked: Sequence[bool]
    labels: Sequence[bool]


class LinearChainCRF(NamedTuple):
    weights: Mapping[str, float]
    """Emission weight per feature, added to the score when the item is labelled true."""
    steps: Sequence[Sequence[Sequence[float]]]
    """Transition scores, indexed by link flag, previous label and next label."""

    def decode(
        self, features: Sequence[Sequence[str]], linked: Sequence[bool]
    ) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to false."""
        emissions = [
            sum([self.weights.get(name, 0.0) for name in item]) for item in features
        ]
        if not emissions:
            return []
        false_score = 0.0
        true_score = emissions[0]
        backpointers = []
        for emission, link in zip(emissions[1:], linked[1:]):
            from_false, from_true = self.steps[link]
            to_false = false_score + from_false[0], true_score + from_true[0]
            to_true = false_score + from_false[1], true_score + from_true[1]
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + emission
        labels = [true_score > false_score]
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[TrainingExample], penalty: float = 1.0, iterations: int = 120
) -> LinearChainCRF:
    """Fit a CRF by maximising log-likelihood minus the L2 term ``penalty * ||weights||^2 / 2``."""
    batch = _PaddedBatch(examples)
    observed_counts = batch.totals(batch.labels, batch.observed_steps())
    weights = np.zeros_like(observed_counts)
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    # Adam updates (Kingma and Ba, 2015) with the learning rate decaying linearly to zero.
    for step in range(1, iterations + 1):
        gradient = (
            observed_counts
            - batch.totals(*batch.marginals(weights))
            - penalty * weights
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        direction = moment1 / (np.sqrt(moment2 * (1 - 0.9**step)) + 1e-9)
        weights += 0.2 * (1 - step / iterations) * direction
    feature_weights = dict(zip(batch.names, weights[:-8].tolist()))
    return LinearChainCRF(feature_weights, weights[-8:].reshape(2, 2, 2).tolist())


class _PaddedBatch:
    """A batch of sequences padded to equal length. The last eight weights are for transitions."""

    def __init__(self, examples: Sequence[TrainingExample]):
        lengths = np.array([len(example.labels) for example in examples], np.int64)
        self.present = np.arange(lengths.max(initial=1)) < lengths[:, None]
        self.labels, self.linked = np.zeros((2, *self.present.shape), np.int64)
        self.labels[self.present] = [
            label for example in examples for label in example.labels
        ]
        self.linked[self.present] = [
            link for example in examples for link in example.linked
        ]
        items = [item for example in examples for item in example.features]
        self.names = sorted({name for item in items for name in item})
        feature_ids = {name: index for index, name in enumerate(self.names)}
        self._feature = np.array(
            [feature_ids[name] for item in items for name in item], np.int64
        )
        self._item = np.repeat(
            np.flatnonzero(self.present), [len(item) for item in items]
        )

    def observed_steps(self) -> np.ndarray:
        one_hot = np.eye(2)[self.labels]
        return one_hot[:, :-1, :, None] * one_hot[:, 1:, None, :]

    def totals(
        self, label_probs: np.ndarray, transition_probs: np.ndarray
    ) -> np.ndarray:
        """Return each weight's expected count, given true-label and transition probabilities."""
        feature_counts = np.bincount(
            self._feature, label_probs.ravel()[self._item], len(self.names)
        )
        mask = self.present[:, 1:]
        linked = self.linked[:, 1:]
        transition_counts = [
            transition_probs[mask & (linked == link)].sum(axis=0) for link in (0, 1)
        ]
        return np.concatenate([feature_counts, np.ravel(transition_counts)])

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute true-label and transition marginals under ``weights`` using forward-backward."""
        emissions = np.bincount(self._item, weights[self._feature], self.present.size)
        unary = np.exp(emissions.reshape(*self.present.shape, 1) * [-0.5, 0.5])
        pairwise = (
            np.exp(weights[-8:]).reshape(2, 2, 2)[self.linked[:, 1:]]
            * unary[:, 1:, None, :]
        )
        pairwise[~self.present[:, 1:]] = 1
        forward = unary.copy()
        backward = np.ones_like(unary)
        for t in range(pairwise.shape[1]):
            forward[:, t + 1] = _normalize_pairs(
                np.einsum("na,nab->nb", forward[:, t], pairwise[:, t])
            )
        for t in reversed(range(pairwise.shape[1])):
            backward[:, t] = _normalize_pairs(
                np.einsum("nab,nb->na", pairwise[:, t], backward[:, t + 1])
            )
        pairwise *= forward[:, :-1, :, None] * backward[:, 1:, None, :]
        return _normalize_pairs(forward * backward)[..., 1], pairwise / pairwise.sum(
            axis=(2, 3), keepdims=True
        )


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
