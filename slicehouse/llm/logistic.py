"""Sparse logistic regression for classifiers trained on a bounded set of examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

MAX_ITERATIONS = 2000
TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format: `rows` and `columns` index its nonzeros."""

    rows: np.ndarray
    columns: np.ndarray
    sizes: np.ndarray
    width: int

    @classmethod
    def of(
        cls, feature_sets: Sequence[Sequence[int]], width: int
    ) -> SparseBinaryMatrix:
        """Build a matrix with one row per set of feature indices, which must be below `width`."""
        sizes = np.fromiter(map(len, feature_sets), np.int64, len(feature_sets))
        columns = np.fromiter(chain.from_iterable(feature_sets), np.int64)
        return cls(
            np.repeat(np.arange(len(feature_sets)), sizes), columns, sizes, width
        )

    def by_row(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature `weights` of each row (`X @ weights`)."""
        return np.bincount(self.rows, weights[self.columns], len(self.sizes))

    def by_feature(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the rows that contain each feature (`X.T @ values`)."""
        return np.bincount(self.columns, values[self.rows], self.width)


@dataclass(frozen=True)
class Example:
    """A training example: a set of `features` observed `count` times with a `label` of 0 or 1."""

    features: Sequence[int]
    label: int
    count: float = 1


@dataclass(frozen=True)
class CounterfactualPair:
    """The features unique to each of two equivalent inputs, and the penalty on their logit gap."""

    before: Sequence[int]
    after: Sequence[int]
    penalty: float


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    examples: Sequence[Example],
    width: int,
    l1: np.ndarray | float,
    l2: float,
    swaps: Sequence[CounterfactualPair] = (),
    non_negative: int = 0,
) -> tuple[np.ndarray, float]:
    """Return the `width` feature weights and the intercept that minimise the regularised log loss.

    `l1` may be set per feature, and the first `non_negative` weights are constrained to be >= 0.
    Each pair in `swaps` adds half its penalty times its squared logit gap to the loss. One negative
    example with no features is always included, so a model trained on no data predicts negative.

    Uses accelerated proximal gradient descent (Beck and Teboulle, 2009), with restarts and
    per-feature step sizes.
    """
    examples = [*examples, Example((), 0)]
    inputs = SparseBinaryMatrix.of(
        [[*example.features, width] for example in examples], width + 1
    )
    labels, counts = np.array(
        [(example.label, example.count) for example in examples], float
    ).T
    before = SparseBinaryMatrix.of([pair.before for pair in swaps], width + 1)
    after = SparseBinaryMatrix.of([pair.after for pair in swaps], width + 1)
    penalties = np.array([pair.penalty for pair in swaps], float)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = counts * (sigmoid(inputs.by_row(weights)) - labels)
        weighted_gaps = penalties * (before.by_row(weights) - after.by_row(weights))
        pair_gradient = before.by_feature(weighted_gaps) - after.by_feature(
            weighted_gaps
        )
        return inputs.by_feature(errors) + pair_gradient + l2 * weights

    pair_curvature = penalties * (before.sizes + after.sizes)
    curvature = inputs.by_feature(counts * inputs.sizes / 4) + l2
    step_sizes = 1 / (
        curvature + before.by_feature(pair_curvature) + after.by_feature(pair_curvature)
    )
    shrinkage = np.append(l1 * step_sizes[:-1], 0)

    weights = lookahead = np.zeros(width + 1)
    momentum_steps = 0
    for _ in range(MAX_ITERATIONS):
        updated = lookahead - step_sizes * compute_gradient(lookahead)
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        updated[:non_negative] = np.maximum(updated[:non_negative], 0)
        delta = updated - weights
        momentum_steps = (
            0
            if np.dot((lookahead - updated) / step_sizes, delta) > 0
            else momentum_steps + 1
        )
        weights, lookahead = (
            updated,
            updated + momentum_steps / (momentum_steps + 3) * delta,
        )
        if np.abs(delta).max() < TOLERANCE:
            break
    return weights[:-1], float(weights[-1])
