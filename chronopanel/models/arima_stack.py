"""What a task does with a stack of series for `chronopanel.models.arima`: the fits of `ArimaFit`, side by side.

One series' matrices are so small that calling NumPy costs more than the arithmetic. Here each call serves many series.
The likelihood is the exact one of `chronopanel.models.arma_likelihood`, and every series follows its own search.
While it is evaluated, the stack is the last axis of all matrices, so that their products run along long rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.arima_series import build_regression_matrix, is_estimable
from chronopanel.models.arma_likelihood import (
    BLOCK,
    MAX_SQUARINGS,
    companion_matrix,
    shift_matrix,
)
from chronopanel.models.newton import SearchState, maximise_batch

# Likelihoods are evaluated for as many series together as keep an array at about so many numbers.
_MAX_CELLS_PER_BATCH = 2**18

# Products of more multiplications than this are quicker one matrix at a time.
_SMALL_MATMUL_THRESHOLD = 2**12


class Fitted(NamedTuple):
    """The fit of one series, with `estimates` laid out as those of `ArimaFit`, and its forecast."""

    order: ArimaOrder
    peak: SearchState
    has_converged: bool
    n_obs: int
    loglik: float
    estimates: np.ndarray
    yhat: np.ndarray
    deviation: np.ndarray


class _Solution(NamedTuple):
    """A row per point: its profile, the posterior of the unseen past, and the states after all whole blocks."""

    loglik: np.ndarray
    slopes: np.ndarray
    sigma2: np.ndarray
    past: np.ndarray
    precision: np.ndarray
    last_states: np.ndarray


def _batch_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The products of matrices that are stacked along the last axis."""
    if left.shape[-3] * left.shape[-2] * right.shape[-2] > _SMALL_MATMUL_THRESHOLD:
        return _move_batch_axis_last(
            np.moveaxis(left, -1, -3).copy() @ np.moveaxis(right, -1, -3).copy()
        )
    return np.einsum("...ijn,...jkn->...ikn", left, right)


def _batch_cross_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """`_times` with `left` transposed, and summed over the blocks if there is an axis for them."""
    return (
        np.einsum("bijn,bikn->jkn", left, right)
        if left.ndim == 4
        else _batch_matmul(left.swapaxes(0, 1), right)
    )


def _move_batch_axis_last(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-3, -2).swapaxes(-2, -1).copy()


def _block_state_space_matrices(
    ar: np.ndarray, ma: np.ndarray
) -> tuple[np.ndarray, ...]:
    """A block's impulse response, its maps from state to output, input to state and state to state, and the loadings.

    States are columns here. The loadings are given by their first states, a square root of the stationary covariance.
    """
    count = len(ar)
    size = max(ar.shape[1], ma.shape[1], 2) - 1
    transition, leap = (
        _move_batch_axis_last(companion_matrix(side, size).mT) for side in (ar, ma)
    )
    gain = transition[:, :1] - leap[:, :1]
    from_state = -np.eye(1, size)[..., None].repeat(count, axis=2)
    to_state = gain
    while len(from_state) < BLOCK:
        from_state = np.concatenate([from_state, _batch_matmul(from_state, leap)])
        to_state = np.concatenate([_batch_matmul(leap, to_state), to_state], axis=1)
        leap = _batch_matmul(leap, leap)
    response = np.concatenate(
        [np.ones((1, count)), _batch_matmul(from_state, gain)[:-1, 0]]
    )

    covariance = gain * gain.swapaxes(0, 1)
    for _ in range(MAX_SQUARINGS):
        remainders = np.einsum("ijn,ijn->n", transition, transition)
        is_open = (remainders > 1e-16) & (remainders < 1e100)
        if not is_open.any():
            break
        transition *= is_open
        covariance += _batch_matmul(
            _batch_matmul(transition, covariance), transition.swapaxes(0, 1)
        )
        transition = _batch_matmul(transition, transition)
    variances, axes = np.linalg.eigh(covariance.T)
    return (
        response,
        from_state,
        to_state,
        leap,
        _move_batch_axis_last(axes * np.sqrt(np.abs(variances))[:, None]),
    )


def _propagate_states(states: np.ndarray, leap: np.ndarray) -> None:
    """Add to the state of each block what is left of all earlier ones, by joining the blocks in pairs."""
    if len(states) > 1 and not np.vdot(leap, leap) <= 1e-32:
        states[1::2] += _batch_matmul(leap, states[:-1:2])
        _propagate_states(states[1::2], _batch_matmul(leap, leap))
        states[2::2] += _batch_matmul(leap, states[1:-1:2])


class ArimaStack:
    """Series laid out as for `ArimaFit`, ready for every order that has the differencing and trend of `order`."""

    def __init__(
        self, order: ArimaOrder, series: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._n_obs = np.array([len(target) for target, _ in series]) - sum(
            order.difference_lags
        )
        self._horizons = [
            regressors.shape[1] - len(target) for target, regressors in series
        ]
        self._whole, self._rest = np.divmod(self._n_obs, BLOCK)
        tables = [
            build_regression_matrix(order, target, regressors)
            for target, regressors in series
        ]
        count, width = len(series), len(tables[0])
        blocks = np.zeros((count, width, self._whole.max() + 2, BLOCK))
        self._ends = np.zeros((count, width, BLOCK + max(self._horizons)))
        self._is_unused = np.zeros((count, width - 1), dtype=bool)
        for place, (columns, (target, regressors), whole) in enumerate(
            zip(tables, series, self._whole)
        ):
            self._is_unused[place] = ~is_estimable(
                columns[1:, : self._n_obs[place]], regressors[:, : len(target)]
            )
            columns[1:][self._is_unused[place]] = 0
            blocks[place, :, :whole] = columns[:, : whole * BLOCK].reshape(
                width, whole, BLOCK
            )
            self._ends[place, :, : columns.shape[1] - whole * BLOCK] = columns[
                :, whole * BLOCK :
            ]

        self._blocks = blocks.swapaxes(1, 2).copy()
        self._tails = (
            shift_matrix(self._ends[:, :, :BLOCK]).transpose(0, 3, 1, 2).copy()
        )
        # Without states, the products of the outputs are quadratic forms of these sums in the impulse response.
        by_lag = blocks[:, :, None].mT @ blocks[:, None]
        for lag in range(1, BLOCK):
            by_lag[..., lag, 1:] += by_lag[..., lag - 1, :-1]
        self._lag_products = by_lag[..., ::-1, ::-1].copy()

    def fit(
        self, order: ArimaOrder, starts: Sequence[Fitted | None]
    ) -> list[Fitted | None]:
        """Each series' fit, or None if it fails. Its search begins as that of `ArimaFit` does, given its start."""
        return self._try_fit(order, np.arange(len(starts)), starts)

    def _try_fit(
        self, order: ArimaOrder, which: np.ndarray, starts: Sequence[Fitted | None]
    ) -> list[Fitted | None]:
        try:
            return self._fit(order, which, [starts[place] for place in which])
        except np.linalg.LinAlgError:
            if len(which) == 1:
                return [None]
        return [
            fit
            for half in np.array_split(which, 2)
            for fit in self._try_fit(order, half, starts)
        ]

    def _fit(
        self, order: ArimaOrder, which: np.ndarray, starts: Sequence[Fitted | None]
    ) -> list[Fitted | None]:
        peaks, has_converged = self._search(order, which, starts)
        solutions = [
            self._solve(order, which[part], peaks.point[part, None])
            for part in self._parts(order, which, 1)
        ]
        best = _Solution(*(np.concatenate(field) for field in zip(*solutions)))
        estimates = np.column_stack([best.slopes, peaks.point, best.sigma2])
        yhat, deviation = self._forecast(order, which, peaks.point, best)

        def fitted(row: int, place: int) -> Fitted:
            figures = (
                has_converged[row],
                self._n_obs[place],
                best.loglik[row],
                estimates[row],
            )
            ahead = slice(self._horizons[place])
            return Fitted(
                order, peaks.of(row), *figures, yhat[row, ahead], deviation[row, ahead]
            )

        return [
            fitted(row, place) if np.isfinite(best.loglik[row]) else None
            for row, place in enumerate(which)
        ]

    def _search(
        self, order: ArimaOrder, which: np.ndarray, starts: Sequence[Fitted | None]
    ) -> tuple[SearchState, np.ndarray]:
        origins = {
            row: (start.order, start.peak) for row, start in enumerate(starts) if start
        }
        if (fresh := [row for row in range(len(which)) if row not in origins]) and (
            order.q or order.seasonal_q
        ):
            simpler = replace(order, q=0, seasonal_q=0)
            peaks, _ = self._search(simpler, which[fresh], [None] * len(fresh))
            origins |= {
                row: (simpler, peaks.of(place)) for place, row in enumerate(fresh)
            }
        terms = order.terms
        outset = SearchState.at(np.zeros((len(which), len(terms))))
        for row, (known_order, peak) in origins.items():
            if known_order == order:
                outset.point[row], outset.axes[row], outset.lengths[row] = peak
            else:
                known = dict(zip(known_order.terms, peak.point))
                outset.point[row] = [known.get(term, 0.0) for term in terms]

        def loglik(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
            parts = self._parts(order, which[rows], points.shape[1])
            values = [
                self._solve(order, which[rows[part]], points[part]).loglik
                for part in parts
            ]
            return np.concatenate(values).reshape(points.shape[:2])

        return maximise_batch(loglik, order.admissible, outset)

    def _parts(self, order: ArimaOrder, which: np.ndarray, points: int) -> list[slice]:
        size = max(
            order.p + order.seasonal_p * order.period,
            order.q + order.seasonal_q * order.period,
            1,
        )
        cells = size * max(
            size, self._ends.shape[1] * max(self._whole[which].max(), BLOCK)
        )
        step = max(1, _MAX_CELLS_PER_BATCH // (points * cells))
        return [slice(start, start + step) for start in range(0, len(which), step)]

    def _solve(
        self, order: ArimaOrder, which: np.ndarray, points: np.ndarray
    ) -> _Solution:
        """`ArmaLikelihood.profile` of the series `which`, each at its own `points`."""
        (count, each, terms), width = points.shape, self._ends.shape[1]
        owners = which.repeat(each)
        blocks = self._whole[which].max() + 2
        ar, ma = order.polynomials(points.reshape(len(owners), terms))
        response, from_state, to_state, leap, first = _block_state_space_matrices(
            ar, ma
        )
        whole, size = self._whole[owners], len(leap)
        # Only so many elements of a state depend on the state before it.
        live = ma.shape[1] - 1 if size <= BLOCK else size

        def applied(tables: np.ndarray, weights: np.ndarray) -> np.ndarray:
            """The rows of each series' table times each of the rows of weights of its points."""
            own = (
                weights.reshape(-1, BLOCK, count, each)
                .transpose(2, 1, 0, 3)
                .copy()
                .reshape(count, BLOCK, -1)
            )
            results = (tables.reshape(count, -1, BLOCK) @ own).reshape(count, -1, each)
            return (
                results.swapaxes(0, 1)
                .copy()
                .reshape(*tables.shape[1:-1], *weights.shape[:-2], len(owners))
            )

        def after_whole(states: np.ndarray) -> np.ndarray:
            return _move_batch_axis_last(states[whole, :, :, np.arange(len(owners))])

        ahead = sliding_window_view(
            np.concatenate([from_state, np.zeros_like(from_state[1:])]), BLOCK, axis=0
        )
        both = np.stack([to_state, np.einsum("tinl,ln->itn", ahead, response)])
        left_behind, driven = applied(self._blocks[which, :blocks], both).transpose(
            2, 0, 3, 1, 4
        )
        # From the second block on, the states of the loadings are `basis` times `entry`.
        states = np.concatenate([np.zeros_like(left_behind[:1]), left_behind[:-1]])
        carried = np.zeros((blocks, live, width + live, len(owners)))
        entry = _batch_matmul(leap[:live], first)
        carried[1:, :, :width] = states[1:, :live] + _batch_matmul(
            leap[:live, live:], states[:-1, live:]
        )
        carried[1, :, width:] = np.identity(live)[..., None]
        _propagate_states(carried, leap[:live, :live])
        states[:, :live], basis = carried[:, :, :width], carried[:, :, width:]
        last_states = after_whole(states)
        last_loadings = first * (whole == 0)
        last_loadings[:live] += _batch_matmul(after_whole(basis), entry)
        in_tail = (np.arange(BLOCK)[:, None, None] < self._rest[owners]).astype(float)
        tail = (
            _batch_matmul(from_state, last_states)
            + applied(self._tails[which], response)
        ) * in_tail
        tail_loadings = _batch_matmul(from_state, last_loadings) * in_tail
        first = first * (whole > 0)
        is_whole = (np.arange(whole.min(), blocks)[:, None, None, None] < whole).astype(
            float
        )
        states[whole.min() :] *= is_whole
        basis[whole.min() :] *= is_whole

        stateless = np.einsum(
            "vwln,ln->vwn", applied(self._lag_products[which], response), response
        )
        metric = _batch_cross_product(from_state, from_state)
        precision = np.identity(size)[..., None] + _batch_cross_product(
            tail_loadings, tail_loadings
        )
        precision += _batch_cross_product(first, _batch_matmul(metric, first))
        precision += _batch_cross_product(
            entry,
            _batch_matmul(
                _batch_cross_product(basis, _batch_matmul(metric[:live, :live], basis)),
                entry,
            ),
        )
        pull = _batch_cross_product(tail_loadings, tail) + _batch_cross_product(
            first, driven[0]
        )
        pull += _batch_cross_product(
            entry,
            _batch_cross_product(
                basis, _batch_matmul(metric[:live], states) + driven[:, :live]
            ),
        )
        past = _move_batch_axis_last(np.linalg.solve(precision.T, pull.T.mT))
        states[0] = -_batch_matmul(first, past)
        states[:, :live] -= _batch_matmul(basis, _batch_matmul(entry, past))
        tail -= _batch_matmul(tail_loadings, past)
        driven += _batch_matmul(metric / 2, states)
        half = _batch_cross_product(states, driven)
        products = (
            half
            + half.swapaxes(0, 1)
            + stateless
            + _batch_cross_product(tail, tail)
            + _batch_cross_product(past, past)
        ).T

        # The column of a regressor that is held at the slope 0 is all zeros.
        normal = products[:, 1:, 1:] + self._is_unused[owners, None] * np.identity(
            width - 1
        )
        slopes = np.linalg.solve(normal, products[:, 1:, :1])[:, :, 0]
        n = self._n_obs[owners]
        unexplained = products[:, 0, 0] - np.vecdot(products[:, 0, 1:], slopes)
        sigma2 = np.maximum(unexplained, 1e-14 * stateless[0, 0] + 1e-200) / n
        loglik = (
            -(n * (np.log(2 * np.pi * sigma2) + 1) + np.linalg.slogdet(precision.T)[1])
            / 2
        )
        last_states = np.concatenate([last_states, last_loadings], axis=1)
        return _Solution(loglik, slopes, sigma2, past.T.mT, precision.T, last_states.T)

    def _forecast(
        self, order: ArimaOrder, which: np.ndarray, points: np.ndarray, best: _Solution
    ) -> tuple[np.ndarray, np.ndarray]:
        """`ArimaFilter.forecast` of the series `which`, all as far ahead as the furthest."""
        (count, width, length), size, horizon = (
            self._ends[which].shape,
            best.past.shape[1],
            max(self._horizons),
        )
        ar, ma = (
            np.pad(side, [(0, 0), (0, size + 1 + horizon - side.shape[1])])
            for side in order.polynomials(points)
        )
        # Filter what follows the whole blocks, the future as if it were zero. A state is what its first outputs lack.
        outputs = np.zeros((count, width + size, length + size))
        outputs[:, :, :size] = -best.last_states
        for lag in range(size + 1):
            outputs[:, :width, lag : lag + length] += (
                ar[:, lag, None, None] * self._ends[which]
            )
        for step in range(length):
            outputs[:, :, step + 1 : step + 1 + size] -= (
                outputs[:, :, step, None] * ma[:, None, 1 : size + 1]
            )
        future = np.take_along_axis(
            outputs, self._rest[which, None, None] + np.arange(horizon), axis=2
        )
        filtered = future[:, :width] - best.past.mT @ future[:, width:]
        loadings = future[:, width:]

        for lag in order.difference_lags:
            ar[:, lag:] = ar[:, lag:] - ar[:, :-lag]
        undo = np.linalg.solve(
            shift_matrix(ar[:, :horizon]), shift_matrix(ma[:, :horizon])
        )
        unknown_past = np.linalg.solve(np.linalg.cholesky(best.precision), loadings)
        variances = (undo**2).sum(axis=1) + ((unknown_past @ undo) ** 2).sum(axis=1)
        gap = best.slopes[:, None] @ filtered[:, 1:] - filtered[:, :1]
        return (gap @ undo)[:, 0], np.sqrt(best.sigma2[:, None] * variances)
