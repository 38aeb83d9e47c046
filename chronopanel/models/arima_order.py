"""Seasonal ARIMA orders and the construction of lag polynomials from their coefficients."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np

# For each trend, maps term names to the powers of time added as regressors of the differenced series.
TRENDS = {"n": {}, "c": {"mean": 0}, "t": {"drift": 1}, "ct": {"mean": 0, "drift": 1}}

# Maximum squared modulus of an inverse autoregressive root.
_MAX_AR_MAGNITUDE = 1 - 1e-6

# Inverse roots with a modulus below this threshold are admissible even allowing for rounding error.
_MAX_INVERSE_ROOT = 1 - 1e-4


def _has_stable_roots(coefficients: np.ndarray) -> np.ndarray:
    """Check whether each polynomial's inverse roots all have a modulus below `_MAX_INVERSE_ROOT`.

    Uses the Schur-Cohn recursion. Each row holds the coefficients of one polynomial, starting at lag 1.
    """
    reduced = coefficients / _MAX_INVERSE_ROOT ** np.arange(
        1, coefficients.shape[1] + 1
    )
    is_stable = np.ones(len(reduced), dtype=bool)
    while reduced.shape[1]:
        is_stable &= np.abs(reduced[:, -1]) < _MAX_INVERSE_ROOT
        reflection = reduced[:, -1:] * is_stable[:, None]
        reduced = (reduced[:, :-1] - reflection * reduced[:, :-1][:, ::-1]) / (
            1 - reflection**2
        )
    return is_stable


@dataclass(frozen=True)
class ArimaOrder:
    """ARIMA(p, d, q)(seasonal_p, seasonal_d, seasonal_q) with a seasonal period of `period` rows.

    `trend` adds a constant ('c'), a linear trend ('t') or both ('ct') to the differenced series. Moving-average
    coefficients use the positive sign convention.
    """

    p: int
    d: int
    q: int
    seasonal_p: int = 0
    seasonal_d: int = 0
    seasonal_q: int = 0
    period: int = 0
    trend: Literal["n", "c", "t", "ct"] = "n"

    def __post_init__(self) -> None:
        seasonal = (self.seasonal_p, self.seasonal_d, self.seasonal_q)
        if min(self.p, self.d, self.q, *seasonal) < 0:
            raise ValueError("orders must not be negative")
        if any(seasonal) and self.period < 2:
            raise ValueError("a seasonal order needs a period of at least 2")
        if self.trend not in TRENDS:
            raise ValueError(
                f"unknown trend {self.trend!r}; choose from {list(TRENDS)}"
            )

    @property
    def sizes(self) -> dict[str, int]:
        """The number of coefficients in each polynomial."""
        return {
            "ar": self.p,
            "ma": self.q,
            "seasonal_ar": self.seasonal_p,
            "seasonal_ma": self.seasonal_q,
        }

    @property
    def terms(self) -> list[str]:
        """The names of the ARMA coefficients."""
        return [
            f"{kind}{lag}"
            for kind, size in self.sizes.items()
            for lag in range(1, size + 1)
        ]

    @property
    def difference_lags(self) -> list[int]:
        """The lags at which the series is differenced. Their sum is the number of rows lost to differencing."""
        return [1] * self.d + [self.period] * self.seasonal_d

    def contains(self, other: ArimaOrder) -> bool:
        """Return whether `other` is nested in this order, i.e. equal to it with some coefficients fixed at zero."""
        return other.difference_lags == self.difference_lags and set(
            other.terms
        ) <= set(self.terms)

    def admissible(self, coefficients: np.ndarray) -> np.ndarray:
        """Make each row stationary and invertible by reflecting roots, which preserves the shape of its spectrum."""
        coefficients, start = coefficients.copy(), 0
        for kind, size in self.sizes.items():
            poly_coefs = coefficients[:, start : start + size]
            start = start + size
            limit, sign = (_MAX_AR_MAGNITUDE, 1) if kind.endswith("ar") else (1.0, -1)
            if not size or np.abs(poly_coefs).sum(axis=1).max() < limit:
                continue
            rows = np.flatnonzero(~_has_stable_roots(-sign * poly_coefs))
            if not len(rows):
                continue
            companion = np.tile(np.eye(size, k=-1), (len(rows), 1, 1))
            companion[:, 0] = sign * poly_coefs[rows]
            roots = np.linalg.eigvals(companion)
            shrinkage = np.minimum(1, limit / np.abs(roots) ** 2)
            reflected = np.eye(1, size + 1, dtype=complex).repeat(len(rows), axis=0)
            for root in (roots * shrinkage).T:
                reflected[:, 1:] -= root[:, None] * reflected[:, :-1]
            needs_reflection = shrinkage.min(axis=1) < 1
            poly_coefs[rows[needs_reflection]] = (
                -sign * reflected[needs_reflection, 1:].real
            )
        return coefficients

    def polynomials(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the autoregressive and moving-average lag polynomials, each multiplied by its seasonal factor."""

        def multiply_factors(
            nonseasonal: np.ndarray, seasonal: np.ndarray
        ) -> np.ndarray:
            n_coefs = nonseasonal.shape[1] + 1
            result = np.zeros(
                (len(nonseasonal), n_coefs + seasonal.shape[1] * self.period)
            )
            result[:, 0], result[:, 1:n_coefs] = 1, nonseasonal
            factor = result[:, :n_coefs].copy()
            for lag, column in enumerate(seasonal.T, start=1):
                result[:, lag * self.period :][:, :n_coefs] += column[:, None] * factor
            return result

        nonseasonal = coefficients[:, : self.p + self.q]
        seasonal = coefficients[:, self.p + self.q :]
        return (
            multiply_factors(
                -nonseasonal[:, : self.p], -seasonal[:, : self.seasonal_p]
            ),
            multiply_factors(nonseasonal[:, self.p :], seasonal[:, self.seasonal_p :]),
        )
