"""Per-series feature construction and posterior mode (MAP) estimation for `chronopanel.models.additive`."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Standard deviation of the normal prior on all coefficients except the slope changes.
PRIOR_SCALE = 10.0

_MAX_ITERATIONS = 50


class Seasonality(NamedTuple):
    """A seasonal component with a period of `days`, modelled as a Fourier series of order `harmonics`."""

    name: str
    days: float
    harmonics: int


def distinct_names(name_lists: np.ndarray) -> list[str]:
    """Return the sorted distinct names in a column of lists."""
    return sorted({name for names in name_lists if names is not None for name in names})


def multi_hot_encode(name_lists: np.ndarray, keys: Sequence[str]) -> np.ndarray:
    """Encode a column of lists as one 0/1 indicator row per key. `keys` must include all its `distinct_names`."""
    index_by_key = {name: i for i, name in enumerate(keys)}
    matrix = np.zeros((len(keys), len(name_lists)))
    for sample_index, names in enumerate(name_lists):
        for name in () if names is None else names:
            matrix[index_by_key[name], sample_index] = 1
    return matrix


class DesignSpec(NamedTuple):
    """Parameters defining the trend, seasonality and holiday features of one series. Times are in epoch days."""

    first_day: float
    last_day: float
    knots: np.ndarray
    seasons: Sequence[Seasonality]
    holiday_keys: Sequence[str]

    def trend(self, days: np.ndarray) -> np.ndarray:
        """Build the trend feature rows: intercept, time and one hinge per knot. Time is scaled by the training span."""
        hinges = np.maximum(days - np.r_[self.first_day, self.knots][:, None], 0) / (
            self.last_day - self.first_day
        )
        return np.vstack([np.ones(len(days)), hinges])

    def additive(self, days: np.ndarray, holidays: np.ndarray) -> np.ndarray:
        """Build the additive feature rows: all Fourier cosine terms, then the sine terms, then holiday indicators."""
        fourier_terms = [np.empty((0, len(days)), dtype=complex)]
        for season in self.seasons:
            fundamental = np.exp(2j * np.pi * (days % season.days) / season.days)
            fourier_terms.append(
                np.tile(fundamental, (season.harmonics, 1)).cumprod(axis=0)
            )
        fourier_terms = np.vstack(fourier_terms)
        return np.vstack(
            [
                fourier_terms.real,
                fourier_terms.imag,
                multi_hot_encode(holidays, self.holiday_keys),
            ]
        )

    def described(self, trend_coefs: np.ndarray, additive_coefs: np.ndarray) -> dict:
        """Convert trend and additive coefficients to model table fields."""
        n_harmonics = sum(season.harmonics for season in self.seasons)
        span = self.last_day - self.first_day
        cos_coefs, sin_coefs, holiday_effects = np.split(
            additive_coefs, [n_harmonics, 2 * n_harmonics]
        )
        return {
            "intercept": trend_coefs[0],
            "slope": trend_coefs[1] / span,
            "changepoint_days": self.knots - self.first_day,
            "slope_changes": trend_coefs[2:] / span,
            "amplitudes": np.hypot(cos_coefs, sin_coefs),
            "phases": np.arctan2(sin_coefs, cos_coefs),
            "holiday_keys": list(self.holiday_keys),
            "holiday_effects": holiday_effects,
        }


def solve_lasso(
    gram: np.ndarray, moment: np.ndarray, penalty: np.ndarray, initial_coefs: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise b'Gb / 2 - m'b + sum(penalty * |b|) with an active-set method. Return b and whether it converged.

    Adjacent trend hinges are nearly collinear, which stalls coordinate descent but not the active-set method.
    """
    coefs = initial_coefs.copy()
    is_unpenalised = penalty == 0
    signs = np.where(is_unpenalised, 0, np.sign(initial_coefs))
    for _ in range(20 * len(initial_coefs)):
        active = np.flatnonzero(is_unpenalised | (signs != 0))
        candidate = np.zeros(len(initial_coefs))
        candidate[active] = np.linalg.solve(
            gram[active][:, active], (moment - penalty * signs)[active]
        )
        zero_crossings = np.flatnonzero(candidate * signs < 0)
        if len(zero_crossings):
            step_sizes = coefs[zero_crossings] / (coefs - candidate)[zero_crossings]
            first_crossing = zero_crossings[step_sizes.argmin()]
            coefs += step_sizes.min() * (candidate - coefs)
            coefs[first_crossing] = signs[first_crossing] = 0
            continue
        coefs = candidate
        neg_gradient = moment - gram @ candidate
        kkt_violation = np.abs(neg_gradient) - penalty * (1 + 1e-6) - 1e-10
        kkt_violation[active] = 0
        if kkt_violation.max() <= 0:
            return coefs, True
        signs[kkt_violation.argmax()] = np.sign(neg_gradient[kkt_violation.argmax()])
    return coefs, False


def find_posterior_mode(
    target: np.ndarray,
    trend: np.ndarray,
    additive: np.ndarray,
    multiplicative: np.ndarray,
    change_scale: float,
    n_observations: int | None = None,
) -> tuple[list[np.ndarray], float, bool]:
    """Find the posterior mode of target = trend * (1 + multiplicative) + additive.

    Returns the coefficients per feature matrix, the noise standard deviation, and whether the fit converged.

    Each matrix has one row per feature. The rows of `trend` are the intercept, time and one hinge per changepoint;
    hinges have a Laplace prior with scale `change_scale`. Each iteration solves the model linearised at the current
    coefficients, then re-estimates the noise variance, which sets the weight of the priors. Without multiplicative
    features, the columns may be a compressed form of a larger sample of `n_observations` with the same cross products.
    """
    n = n_observations or len(target)
    offsets = np.cumsum([len(trend), len(additive)])
    is_hinge = np.zeros(offsets[-1] + len(multiplicative), dtype=bool)
    is_hinge[2 : len(trend)] = True

    def residual(coefs: np.ndarray) -> np.ndarray:
        trend_coefs, additive_coefs, multiplicative_coefs = np.split(coefs, offsets)
        return (
            target
            - trend_coefs @ trend * (1 + multiplicative_coefs @ multiplicative)
            - additive_coefs @ additive
        )

    coefs, gram = np.zeros(len(is_hinge)), None
    variance = np.sum((target - trend[0] * (trend[0] @ target) / n) ** 2) / n
    for _ in range(_MAX_ITERATIONS):
        if gram is None or len(multiplicative):
            level = coefs[: offsets[0]] @ trend
            lift = coefs[offsets[1] :] @ multiplicative
            design = np.vstack([trend * (1 + lift), additive, multiplicative * level])
            gram = design @ design.T
            moment = design @ (target + level * lift)
        # A tiny ridge penalty on the hinges keeps them identifiable when several fall in the same gap in the data.
        ridge = np.where(is_hinge, 1e-9, variance / PRIOR_SCALE**2)
        penalty = np.where(is_hinge, variance / change_scale, 0)
        solution, is_solved = solve_lasso(gram + np.diag(ridge), moment, penalty, coefs)
        step = solution - coefs
        trials = [
            coefs + step_size * step
            for step_size in ((1, 0.5, 0.1) if len(multiplicative) else (1,))
        ]
        costs = [
            (np.sum(residual(trial) ** 2) + ridge @ trial**2) / 2
            + penalty @ np.abs(trial)
            for trial in trials
        ]
        coefs = trials[np.argmin(costs)]
        variance = max(np.sum(residual(coefs) ** 2) / n, 1e-10)
        if has_converged := is_solved and step @ gram @ step < 1e-4 * variance:
            break
    return (
        np.split(coefs, offsets),
        np.sqrt(np.sum(residual(coefs) ** 2) / n),
        has_converged,
    )
