"""Logistic regression for bounded samples: a sparse model on hashed features, and a dense one for calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chronopanel.llm import arrays

# A feature is selected if its G-test statistic against the label exceeds this threshold (p-value of about 1e-4).
_MIN_ASSOCIATION = 15.0
_L2_PENALTY = 0.05

# Regularises the bias towards the base rate, so rows without informative features do not get confident predictions.
_BIAS_PENALTY = 1.0

# Convergence threshold on the largest absolute gradient component. A fully misclassified example contributes 1.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 500

# Rows per batch for feature lookups and sums, which keeps temporary arrays small.
_BATCH_ROWS = 256


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the Laplace-smoothed log odds of the positive class."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class _SparseBatch(NamedTuple):
    """A slice of `rows` of a sparse binary matrix: nonzero `counts` per row, and their `columns` in row-major order."""

    rows: slice
    counts: np.ndarray
    columns: np.ndarray


def _iter_sparse_batches(
    features: np.ndarray, rows: pa.Array | pa.ChunkedArray
) -> Iterator[_SparseBatch]:
    index = pd.Index(features)
    for start in range(0, len(rows), _BATCH_ROWS):
        values, offsets = arrays.from_list_array(rows.slice(start, _BATCH_ROWS))
        columns = index.get_indexer(values)
        matched = np.flatnonzero(columns >= 0)
        counts = np.diff(np.searchsorted(matched, offsets))
        yield _SparseBatch(
            slice(start, start + len(counts)), counts, columns[matched].astype(np.int32)
        )


def _sparse_matvec(weights: np.ndarray, batches: Iterable[_SparseBatch]) -> np.ndarray:
    sums = (
        np.bincount(
            np.arange(len(counts)).repeat(counts), weights.take(columns), len(counts)
        )
        for _, counts, columns in batches
    )
    return np.concatenate([[], *sums])


def _select_features(
    rows: pa.Array | pa.ChunkedArray, labels: np.ndarray
) -> np.ndarray:
    """Return the features significantly associated with the label, in descending order of G statistic."""
    features = pc.unique(pc.list_flatten(rows)).to_numpy()
    doc_freq, positive_freq = np.zeros((2, len(features)), np.int64)
    for row_slice, counts, columns in _iter_sparse_batches(features, rows):
        np.add.at(doc_freq, columns, 1)
        np.add.at(positive_freq, columns[np.repeat(labels[row_slice] == 1, counts)], 1)

    def log_likelihood(n_positive: np.ndarray, total: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / np.maximum(total, 1))
            for n in (n_positive, total - n_positive)
        )

    split_ll = log_likelihood(positive_freq, doc_freq) + log_likelihood(
        labels.sum() - positive_freq, len(labels) - doc_freq
    )
    g_statistic = 2 * (split_ll - log_likelihood(labels.sum(), len(labels)))
    order = np.argsort(-g_statistic, kind="stable")
    return features[order[g_statistic[order] > _MIN_ASSOCIATION]]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` to a relative residual of 0.1 using Jacobi-preconditioned conjugate gradients."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    while sq_norm > 0.01 * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _minimise_loss(
    batches: Sequence[_SparseBatch], n_features: int, labels: np.ndarray
) -> np.ndarray:
    """Fit a sparse logistic regression with a truncated Newton method. Return the weights followed by the bias."""
    penalties = np.append(np.full(n_features, _L2_PENALTY), _BIAS_PENALTY)
    params = prior = np.append(np.zeros(n_features), prior_logit(labels))

    def matvec(vector: np.ndarray) -> np.ndarray:
        return _sparse_matvec(vector, batches) + vector[-1]

    def transpose_matvec(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(n_features)
        for row_slice, counts, columns in batches:
            np.add.at(sums, columns, values[row_slice].repeat(counts))
        return np.append(sums, values.sum())

    def take_newton_step(
        start: np.ndarray, logits: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        variance = sigmoid(logits) * sigmoid(-logits)
        diagonal = transpose_matvec(variance) + penalties
        step = _solve_conjugate_gradient(
            lambda x: transpose_matvec(variance * matvec(x)) + penalties * x,
            diagonal,
            gradient,
        )
        step_sizes = 0.5 ** np.arange(-1, 20)[:, None]
        candidates = start - step_sizes * step
        candidate_logits = logits - step_sizes * matvec(step)
        log_losses = (
            np.logaddexp(0, candidate_logits) - labels * candidate_logits
        ).sum(axis=1)
        return candidates[
            np.argmin(log_losses + (candidates - prior) ** 2 @ penalties / 2)
        ]

    for _ in range(_MAX_ITERATIONS):
        current_logits = matvec(params)
        current_gradient = transpose_matvec(
            sigmoid(current_logits) - labels
        ) + penalties * (params - prior)
        if np.abs(current_gradient).max() < _TOLERANCE:
            return params
        params = take_newton_step(params, current_logits, current_gradient)
    raise ArithmeticError(
        f"the classifier's fit did not converge in {_MAX_ITERATIONS} steps"
    )


class SparseLogisticModel(NamedTuple):
    """A logistic model whose logit is `bias` plus the `weights` of the `features` present in a row."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: pa.ChunkedArray, labels: np.ndarray) -> SparseLogisticModel:
        """Select all informative features in `rows` and fit their weights with L2 regularisation."""
        features = _select_features(rows, labels)
        if not len(features):
            return cls(features, np.zeros(0), prior_logit(labels))
        params = _minimise_loss(
            list(_iter_sparse_batches(features, rows)), len(features), labels
        )
        return cls(features, params[:-1], float(params[-1]))

    def logits(self, rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return (
            _sparse_matvec(self.weights, _iter_sparse_batches(self.features, rows))
            + self.bias
        )


def calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on held-out `labels`. Return one coefficient per `logits` column, followed by the intercept.

    The fit is regularised towards the unweighted mean of the columns, which is also the result if there are no labels.
    """
    design = np.column_stack([logits, np.ones(len(labels))])
    prior = np.append(np.full(logits.shape[1], 1 / logits.shape[1]), 0.0)

    def loss(coefficients: np.ndarray) -> float:
        fitted = design @ coefficients
        return (
            np.sum(np.logaddexp(0, fitted) - labels * fitted)
            + np.sum((coefficients - prior) ** 2) / 2
        )

    coefficients = prior
    for _ in range(25):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + coefficients - prior
        )
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(12)), key=loss
        )
    return coefficients
