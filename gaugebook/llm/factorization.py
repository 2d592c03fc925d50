"""A second-order factorization machine for sparse binary features (Rendle, "Factorization Machines", 2010).

A row's logit is the sum of a bias, its feature weights, and the dot products of the latent factors of each feature
pair. Pairwise interactions are never enumerated: their sum is half of (square of the sum - sum of the squares).
"""

from typing import NamedTuple

import numpy as np

from gaugebook.llm.texts import lengths_to_offsets, segment_ids, segment_sums

TRAINING_STEPS = 200
LEARNING_RATE = 0.15
# Number of copies of each training row, each with an independent feature dropout mask.
DROPOUT_COPIES = 4
DROPOUT_RATE = 0.5


class SparseRows(NamedTuple):
    """Binary matrix in CSR layout: row i has the distinct features ``features[starts[i]:starts[i + 1]]``."""

    features: np.ndarray
    starts: np.ndarray


class FactorizationMachine(NamedTuple):
    """Model parameters. ``weights`` has shape (n_features,) and ``factors`` has shape (rank, n_features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return _logistic(self.forward(rows)[0])

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the logits and the per-row sums of each latent factor."""
        factor_sums = [
            segment_sums(factor[rows.features], rows.starts) for factor in self.factors
        ]
        sum_of_squares = segment_sums(
            (self.factors**2).sum(axis=0)[rows.features], rows.starts
        )
        interactions = (sum(total**2 for total in factor_sums) - sum_of_squares) / 2
        return (
            self.bias
            + segment_sums(self.weights[rows.features], rows.starts)
            + interactions * _pair_scales(rows),
            factor_sums,
        )


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, n_features: int, rank: int, penalty: float
) -> FactorizationMachine:
    """Minimise the summed log loss with full-batch Adam, using a fixed seed.

    ``penalty`` is the L1 regularisation strength for the weights and each feature's factor norm. It shrinks
    uninformative features to zero, so thousands of them in a long row cannot add up to sway the prediction. Dropout
    makes an informative feature predictive on its own, even if it always co-occurred with others in training.
    """
    rng = np.random.default_rng(0)
    rows, labels, penalty = (
        _augment_with_dropout(rows, rng),
        np.tile(labels, DROPOUT_COPIES),
        penalty * DROPOUT_COPIES,
    )
    bias = np.array([np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))])
    weights = np.zeros(n_features)
    factors = rng.normal(0, 0.05, (rank, n_features))
    bias_optimizer = _Adam(bias)
    weight_optimizer = _Adam(weights)
    factor_optimizer = _Adam(factors)
    row_ids = segment_ids(rows.starts)
    scales = _pair_scales(rows)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows.features, values[row_ids], n_features)

    for step in range(TRAINING_STEPS):
        lr = LEARNING_RATE * min(1, 4 * (1 - step / TRAINING_STEPS))
        logits, factor_sums = FactorizationMachine(bias[0], weights, factors).forward(
            rows
        )
        errors = _logistic(logits) - labels
        all_terms = np.array(
            [sum_by_feature(errors * scales * total) for total in factor_sums]
        ).reshape(factors.shape)
        self_terms = sum_by_feature(errors * scales) * factors
        factor_optimizer.descend(
            all_terms
            - self_terms
            + penalty * factors / (np.linalg.norm(factors, axis=0) + 0.1),
            lr,
        )
        bias_optimizer.descend(errors.sum(keepdims=True), lr)
        shrinkage = penalty * weight_optimizer.descend(sum_by_feature(errors), lr)
        weights -= np.clip(weights, -shrinkage, shrinkage)
    return FactorizationMachine(float(bias[0]), weights, factors)


def _augment_with_dropout(rows: SparseRows, rng: np.random.Generator) -> SparseRows:
    keep_mask = (
        rng.random(DROPOUT_COPIES * len(rows.features), np.float32) >= DROPOUT_RATE
    )
    offsets = lengths_to_offsets(np.tile(np.diff(rows.starts), DROPOUT_COPIES))
    return SparseRows(
        np.tile(rows.features, DROPOUT_COPIES)[keep_mask],
        lengths_to_offsets(keep_mask)[offsets],
    )


class _Adam:
    """Adam optimizer that updates a parameter array in place."""

    def __init__(self, params: np.ndarray):
        self._values = params
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._steps = 0

    def descend(self, gradients: np.ndarray, lr: float) -> np.ndarray:
        """Apply one update and return the effective step size of each parameter."""
        self._steps += 1
        self._mean += 0.1 * (gradients - self._mean)
        self._square += 0.05 * (gradients**2 - self._square)
        step_sizes = lr / (np.sqrt(self._square / (1 - 0.95**self._steps)) + 1e-6)
        self._values -= step_sizes * self._mean / (1 - 0.9**self._steps)
        return step_sizes


def _pair_scales(rows: SparseRows) -> np.ndarray:
    """Return per-row scales that make the interaction term grow linearly, not quadratically, with feature count."""
    return 1 / np.maximum(np.diff(rows.starts) - 1, 1)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
