"""A second-order factorisation machine over sparse rows (Rendle, 2010).

Each feature has one column in the weight matrix: its linear weight followed by its latent factors.
A pairwise interaction is the dot product of two features' factors. The sum over all pairs equals
``0.5 * (square of sum - sum of squares)``, so the cost per row is linear in its feature count
rather than quadratic.
"""

from typing import NamedTuple

import numpy as np

from ludolake.llm.training import sigmoid


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows in coordinate (COO) format. Entries may be unsorted."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def init_weights(num_features: int, rank: int) -> np.ndarray:
    factors = np.random.default_rng(0).normal(0, 0.01, (rank, num_features))
    return np.vstack([np.zeros(num_features), factors]).astype(np.float32)


def compute_logits(weights: np.ndarray, batch: SparseRows) -> np.ndarray:
    return _forward(weights, batch)[0]


def gradient(weights: np.ndarray, batch: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Compute the gradient of the mean logistic loss over the batch."""
    logits, terms, sums = _forward(weights, batch)
    errors = ((sigmoid(logits) - labels) / batch.count)[batch.rows] * batch.values
    entry_grads = [errors, *(errors * (sums[1:, batch.rows] - terms[1:]))]
    feature_grads = [
        np.bincount(batch.features, grad, weights.shape[1]) for grad in entry_grads
    ]
    return np.array(feature_grads, weights.dtype)


def _forward(
    weights: np.ndarray, batch: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = weights.take(batch.features, axis=1) * batch.values
    sums = np.array([np.bincount(batch.rows, term, batch.count) for term in terms])
    sum_of_squares = np.bincount(
        batch.rows, np.square(terms[1:]).sum(axis=0), batch.count
    )
    return (
        sums[0] + 0.5 * (np.square(sums[1:]).sum(axis=0) - sum_of_squares),
        terms,
        sums,
    )
