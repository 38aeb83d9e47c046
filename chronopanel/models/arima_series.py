"""What a task does with one series for `chronopanel.models.arima`: estimate, explain and forecast."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from chronopanel.functions.values import CONSTANT_TOLERANCE
from chronopanel.models.arima_order import TRENDS, ArimaOrder
from chronopanel.models.arma_likelihood import (
    ArmaLikelihood,
    ProfileLikelihood,
    shift_matrix,
    compute_innovations,
)
from chronopanel.models.newton import SearchState, climb
from chronopanel.operators.least_squares import varies


def build_regression_matrix(
    order: ArimaOrder, target: np.ndarray, regressors: np.ndarray
) -> np.ndarray:
    """The rows of the regression: the target, with zeros for its future, the trend terms and the regressors."""
    rows = np.vstack(
        [np.pad(target, (0, regressors.shape[1] - len(target))), regressors]
    )
    for lag in order.difference_lags:
        rows = rows[:, lag:] - rows[:, :-lag]
    trend = [
        np.arange(1.0, rows.shape[1] + 1) ** power
        for power in TRENDS[order.trend].values()
    ]
    return np.vstack([rows[0], *trend, rows[1:]])


def is_estimable(differenced: np.ndarray, regressors: np.ndarray) -> np.ndarray:
    """Which trend terms and regressors add something, beyond rounding noise, to those before them."""
    originals = [None] * (len(differenced) - len(regressors)) + list(regressors)
    basis = np.empty((0, differenced.shape[1]))
    is_kept = np.zeros(len(differenced), dtype=bool)
    for place, (row, original) in enumerate(zip(differenced, originals)):
        if original is not None and not (
            varies(original)
            and np.abs(row).max() > CONSTANT_TOLERANCE * np.ptp(original)
        ):
            continue
        rest = row - (basis @ row) @ basis
        if np.linalg.norm(rest) > 1e-6 * np.linalg.norm(row):
            basis, is_kept[place] = (
                np.vstack([basis, rest / np.linalg.norm(rest)]),
                True,
            )
    return is_kept


class ArimaFit:
    """The maximum-likelihood regression of one series on its regressors, with seasonal ARIMA errors.

    `regressors` has a row per regressor; its columns beyond the end of `target` are the periods to forecast.
    A regressor that is constant, or a combination of earlier ones, gets the slope 0. The search begins at the
    coefficients of the fit `start`, or else at the best purely autoregressive model, and is never worse than that.
    """

    def __init__(
        self,
        order: ArimaOrder,
        target: np.ndarray,
        regressors: np.ndarray,
        start: ArimaFit | None = None,
    ) -> None:
        self._order = order
        self._target = target
        self._regressors = regressors
        self.n_obs = len(target) - sum(order.difference_lags)
        columns = build_regression_matrix(order, target, regressors)
        self._is_used = is_estimable(
            columns[1:, : self.n_obs], regressors[:, : len(target)]
        )
        self._columns = columns[np.r_[True, self._is_used]]
        self._likelihood = ArmaLikelihood(self._columns[:, : self.n_obs])

        if start is None and (order.q or order.seasonal_q):
            start = ArimaFit(replace(order, q=0, seasonal_q=0), target, regressors)
        outset = self._outset(start)
        self._peak, self.has_converged = climb(
            lambda at: self._profile(at).loglik, order.admissible, outset
        )
        self._coefficients = self._peak.point[None]
        self._best = self._profile(self._coefficients)
        self.loglik, self.sigma2 = self._best.loglik[0], self._best.sigma2[0]

    def _profile(self, coefficients: np.ndarray) -> ProfileLikelihood:
        return self._likelihood.profile(*self._order.polynomials(coefficients))

    def _outset(self, start: ArimaFit | None) -> SearchState:
        if start and start._order == self._order:
            return start._peak
        known = dict(zip(start._order.terms, start._peak.point)) if start else {}
        return SearchState.at(
            np.array([known.get(term, 0.0) for term in self._order.terms])
        )

    def _with_unused(self, values: np.ndarray, filler: float) -> np.ndarray:
        """`values`, which begins with the used slopes, with `filler` in the places of the others."""
        slopes = np.full(len(self._is_used), filler)
        used = self._is_used.sum()
        slopes[self._is_used] = values[:used]
        return np.concatenate([slopes, values[used:]])

    @property
    def estimates(self) -> np.ndarray:
        """The trend terms, the regressors' slopes, the order's terms, and the noise variance."""
        return self._with_unused(
            np.r_[self._best.slopes[0], self._coefficients[0], self.sigma2], 0.0
        )

    def std_errors(self) -> np.ndarray:
        """Standard errors of `estimates` from the inverse observed information; NaN where it has none."""
        size = len(self._peak.point)
        around = self._peak.stencil()
        profile = self._profile(around)
        # Slopes and variance vary on their own, and also as they follow the uncertain ARMA coefficients.
        slope_variances = (
            self.sigma2 * np.linalg.inv(profile.regressor_products[0]).diagonal()
        )
        own = np.r_[slope_variances, np.zeros(size), 2 * self.sigma2**2 / self.n_obs]
        up, down = np.split(
            np.column_stack([profile.slopes, around, profile.sigma2])[1:], 2
        )
        following = (up - down)[:size] / (2 * self._peak.lengths[:, None])
        curvatures, axes = np.linalg.eigh(
            np.nan_to_num(-self._peak.derivatives(profile.loglik)[1])
        )
        is_defined = np.isfinite(profile.loglik).all() and (curvatures > 0).all()
        variances = (
            own + (following.T @ axes) ** 2 @ (1 / curvatures)
            if is_defined
            else own * np.nan
        )
        return self._with_unused(np.sqrt(variances), np.nan)

    def slope_errors(self) -> np.ndarray:
        """Generalised least-squares standard errors of trend terms and slopes; NaN for those held at 0."""
        variances = (
            self.sigma2 * np.linalg.inv(self._best.regressor_products[0]).diagonal()
        )
        return self._with_unused(np.sqrt(np.abs(variances)), np.nan)

    def one_step_errors(self) -> tuple[np.ndarray, np.ndarray]:
        """Each value minus its expectation given all earlier ones, plain and standardised."""
        errors, deviations = self._filter().one_step_errors()
        return errors, errors / deviations

    def forecast(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean and standard deviation of each future value, given the whole series."""
        return self._filter().forecast()

    def _filter(self) -> ArimaFilter:
        return ArimaFilter(self._order, self._target, self._regressors, self.estimates)


class ArimaFilter:
    """One series, laid out as for `ArimaFit`, under given `params`, laid out as its estimates. Nothing is searched."""

    def __init__(
        self,
        order: ArimaOrder,
        target: np.ndarray,
        regressors: np.ndarray,
        params: np.ndarray,
    ) -> None:
        columns = build_regression_matrix(order, target, regressors)
        slopes, coefficients, (self._sigma2,) = np.split(params, [len(columns) - 1, -1])
        self._lags = order.difference_lags
        self._polynomials = order.polynomials(coefficients[None])
        self._n_obs = len(target) - sum(self._lags)
        (rows,) = ArmaLikelihood(columns[:1] - slopes @ columns[1:]).whiten(
            *self._polynomials
        )
        self._filtered, self._loadings = rows[0], rows[1:]

    def one_step_errors(self) -> tuple[np.ndarray, np.ndarray]:
        """Each value minus its expectation given all earlier ones, and that error's standard deviation.

        They are NaN for the first rows, which differencing uses up.
        """
        errors, deviations = compute_innovations(
            self._filtered[: self._n_obs], self._loadings[:, : self._n_obs]
        )
        unknown = np.full(sum(self._lags), np.nan)
        return (
            np.r_[unknown, errors],
            np.r_[unknown, deviations * np.sqrt(self._sigma2)],
        )

    def forecast(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean and standard deviation of each future value, given the whole series."""
        filtered = self._filtered
        loadings = self._loadings
        n = self._n_obs
        horizon = len(filtered) - self._n_obs
        root = np.linalg.cholesky(
            np.identity(len(loadings)) + loadings[:, :n] @ loadings[:, :n].T
        )
        unknown_past = np.linalg.solve(root, loadings[:, n:])
        expected = np.linalg.solve(root, loadings[:, :n] @ filtered[:n]) @ unknown_past

        # The future was whitened as if it were zero. Undoing the filter turns the gap into the forecast.
        ar, ma = (polynomial[0] for polynomial in self._polynomials)
        for lag in self._lags:
            ar = np.r_[ar, np.zeros(lag)] - np.r_[np.zeros(lag), ar]
        undo = np.linalg.solve(
            *(
                shift_matrix(np.r_[polynomial, np.zeros(horizon)][:horizon])
                for polynomial in (ar, ma)
            )
        )
        variances = (undo**2).sum(axis=0) + ((unknown_past @ undo) ** 2).sum(axis=0)
        return (expected - filtered[n:]) @ undo, np.sqrt(self._sigma2 * variances)
