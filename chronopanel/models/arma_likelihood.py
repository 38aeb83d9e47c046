"""Exact Gaussian likelihood of a single regression with ARMA errors, vectorised over time.

For ar(B) w = ma(B) e, filtering w by ar/ma with zero initial conditions gives a = e + u L. The short vector u is
independent noise that represents the presample values, and the loadings L follow from stationarity. So a is white noise
with a low-rank correction (Ljung and Box, 1979), and the rest of the problem reduces to a ridge regression.

The filter processes time in blocks: a block's output is linear in its input and in the small state carried over from
earlier blocks. Sums of squares are computed from the states and from cross-products of the inputs, which do not depend
on the parameters, so the optimiser never materialises the filtered series.

A polynomial is a row of coefficients in ascending lag order, starting with 1. Methods take a batch of polynomials, so
one call evaluates all the points of an optimiser step. Covariances are in units of the noise variance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_DOUBLINGS = 5
BLOCK = 2**_DOUBLINGS
MAX_SQUARINGS = 40

# Precomputed cross-products grow quadratically with the number of inputs. Above this limit, filter the inputs directly.
_MAX_TABULATED = 32


class ProfileLikelihood(NamedTuple):
    """The log-likelihood for each pair of polynomials, with the slopes and noise variance that maximise it."""

    loglik: np.ndarray
    slopes: np.ndarray
    sigma2: np.ndarray
    regressor_products: np.ndarray


def shift_matrix(values: np.ndarray) -> np.ndarray:
    """Return the upper triangular Toeplitz matrix whose row k is `values` lagged by k steps, for each batch row."""
    size = values.shape[-1]
    padded = np.concatenate([np.zeros(values.shape), values], axis=-1)
    strides = (*padded.strides[:-1], -padded.itemsize, padded.itemsize)
    return np.ndarray(
        (*values.shape, size), float, padded, size * padded.itemsize, strides
    ).copy()


def companion_matrix(polynomials: np.ndarray, size: int) -> np.ndarray:
    """Return each polynomial's companion matrix, which advances a row state vector by one step of its recursion."""
    matrices = np.eye(size, k=-1)[None].repeat(len(polynomials), axis=0)
    matrices[:, 0, : polynomials.shape[1] - 1] = -polynomials[:, 1:]
    return matrices


def _stationary_covariance_factor(
    transition: np.ndarray, gain: np.ndarray
) -> np.ndarray:
    """Return a square root of the stationary state covariance. Repeated squaring is stable even near unit roots."""
    covariance = gain.mT * gain
    for _ in range(MAX_SQUARINGS):
        if not 1e-12 < np.vdot(transition, transition) < 1e100:
            break
        covariance += transition.mT @ covariance @ transition
        transition = transition @ transition
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return np.sqrt(np.abs(eigenvalues))[:, :, None] * eigenvectors.mT


class ArmaLikelihood:
    """The likelihood of `columns[0]` regressed on the other rows of `columns`."""

    def __init__(self, columns: np.ndarray) -> None:
        self._width, self._length = columns.shape
        tail_start = self._length - self._length % BLOCK
        self._blocks = columns[:, :tail_start].reshape(-1, BLOCK)
        self._tail = columns[:, tail_start:]
        by_column = self._blocks.reshape(self._width, -1, BLOCK)
        if self._width <= _MAX_TABULATED:
            self._input_products = (
                (by_column[:, None].mT @ by_column).reshape(self._width**2, -1).T
            )

    def _stateless_products(self, input_to_output: np.ndarray) -> np.ndarray:
        """Return the cross-products of the filtered columns, assuming a zero initial state in every block."""
        batch_size = len(input_to_output)
        width = self._width
        if width > _MAX_TABULATED:
            outputs = (self._blocks @ input_to_output).reshape(batch_size, width, -1)
            return outputs @ outputs.mT
        weights = (input_to_output @ input_to_output.mT.copy()).reshape(batch_size, -1)
        return (weights @ self._input_products).reshape(batch_size, width, width)

    def _filter(self, ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the input-to-output and state-to-output matrices, each full block's state, and the filtered tail.

        There is one row per column, followed by one per loading, which has an initial state but no input.
        """
        batch_size = len(ar)
        width = self._width
        size = max(ar.shape[1], ma.shape[1], 2) - 1
        transition = companion_matrix(ar, size)
        ma_power = companion_matrix(ma, size)
        gain = transition[:, :1] - ma_power[:, :1]
        state_to_output = -np.eye(size, 1)[None].repeat(batch_size, axis=0)
        input_to_state = gain
        for _ in range(_DOUBLINGS):
            state_to_output = np.concatenate(
                [state_to_output, ma_power @ state_to_output], axis=2
            )
            input_to_state = np.concatenate(
                [input_to_state @ ma_power, input_to_state], axis=1
            )
            ma_power = ma_power @ ma_power
        input_to_output = shift_matrix(
            np.concatenate(
                [np.ones((batch_size, 1)), (gain @ state_to_output)[:, 0, :-1]], axis=1
            )
        )

        n_blocks = len(self._blocks) // width
        n_rows = width + size
        states = np.zeros((batch_size, n_blocks + 1, n_rows, size))
        states[:, 0, width:] = _stationary_covariance_factor(transition, gain)
        states[:, 1:, :width] = (
            (self._blocks @ input_to_state)
            .reshape(batch_size, width, n_blocks, size)
            .swapaxes(1, 2)
        )
        flat_states = states.reshape(batch_size, -1, size)
        offset = n_rows
        while offset < flat_states.shape[1] and np.vdot(ma_power, ma_power) > 1e-32:
            flat_states[:, offset:] += flat_states[:, :-offset] @ ma_power
            ma_power, offset = ma_power @ ma_power, 2 * offset

        tail_length = self._tail.shape[1]
        tail = states[:, -1] @ state_to_output[:, :, :tail_length]
        tail[:, :width] += self._tail @ input_to_output[:, :tail_length, :tail_length]
        return (
            input_to_output,
            state_to_output,
            states[:, :-1].swapaxes(1, 2).reshape(batch_size, -1, size),
            tail,
        )

    def profile(self, ar: np.ndarray, ma: np.ndarray) -> ProfileLikelihood:
        """Compute the profile likelihood for each pair of polynomials.

        `ar` must be stationary, and `ma` at least approximately invertible.
        """
        input_to_output, state_to_output, states, tail = self._filter(ar, ma)
        (batch_size, n_rows, _), width, n = tail.shape, self._width, self._length
        # The inner product of two output rows is
        # weighted . unweighted + input_terms . unweighted + unweighted . input_terms + input_products.
        unweighted = np.concatenate(
            [states.reshape(batch_size, n_rows, -1), tail], axis=2
        )
        weighted = np.concatenate(
            [
                (states @ (state_to_output @ state_to_output.mT)).reshape(
                    batch_size, n_rows, -1
                ),
                tail,
            ],
            axis=2,
        )
        input_terms = (self._blocks @ (input_to_output @ state_to_output.mT)).reshape(
            batch_size, width, -1
        )
        input_products = self._stateless_products(input_to_output)

        loading_products = weighted[:, width:] @ unweighted.mT
        precision = np.identity(n_rows - width) + loading_products[:, :, width:]
        presample = np.linalg.solve(
            precision,
            loading_products[:, :, :width]
            + unweighted[:, width:, : input_terms.shape[2]] @ input_terms.mT,
        )
        unweighted, weighted = (
            matrix[:, :width] - presample.mT @ matrix[:, width:]
            for matrix in (unweighted, weighted)
        )
        cross_terms = unweighted[:, :, : input_terms.shape[2]] @ input_terms.mT
        products = (
            weighted @ unweighted.mT
            + cross_terms
            + cross_terms.mT
            + input_products
            + presample.mT @ presample
        )

        slopes = np.linalg.solve(products[:, 1:, 1:], products[:, 1:, :1])[:, :, 0]
        # Floor the residual sum of squares so that the likelihood stays finite for a perfect fit.
        rss = products[:, 0, 0] - np.vecdot(products[:, 0, 1:], slopes)
        sigma2 = np.maximum(rss, 1e-14 * input_products[:, 0, 0] + 1e-200) / n
        loglik = (
            -(n * (np.log(2 * np.pi * sigma2) + 1) + np.linalg.slogdet(precision)[1])
            / 2
        )
        return ProfileLikelihood(loglik, slopes, sigma2, products[:, 1:, 1:])

    def whiten(self, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
        """Return the filtered series a of every column, followed by the loadings L, for each pair of polynomials."""
        input_to_output, state_to_output, states, tail = self._filter(ar, ma)
        outputs = states @ state_to_output
        outputs[:, : len(self._blocks)] += self._blocks @ input_to_output
        return np.concatenate([outputs.reshape(*tail.shape[:2], -1), tail], axis=2)


def compute_innovations(
    filtered: np.ndarray, loadings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step-ahead prediction errors of a whitened series and their standard deviations."""
    mean = np.zeros(len(loadings))
    covariance = np.identity(len(loadings))
    errors = np.empty_like(filtered)
    error_stds = np.empty_like(filtered)
    for start in range(0, len(filtered), BLOCK):
        block = slice(start, start + BLOCK)
        cross_cov = loadings[:, block].T @ covariance
        chol = np.linalg.cholesky(
            np.identity(len(cross_cov)) + cross_cov @ loadings[:, block]
        )
        solved = np.linalg.solve(
            chol,
            np.column_stack([filtered[block] - mean @ loadings[:, block], cross_cov]),
        )
        standardised, gain = solved[:, 0], solved[:, 1:]
        mean = mean + standardised @ gain
        covariance = covariance - gain.T @ gain
        errors[block], error_stds[block] = (
            standardised * chol.diagonal(),
            chol.diagonal(),
        )
    return errors, error_stds
