"""In-memory least squares, run per series within a task by unit-root tests and autoregressions."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chronopanel.functions.values import CONSTANT_TOLERANCE


def varies(values: np.ndarray) -> bool:
    """Return whether the values differ by more than rounding error."""
    return bool(np.ptp(values) > CONSTANT_TOLERANCE * np.abs(values).max())


def lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Return the rows (x[t], x[t-1], ..., x[t-lags]) for every t with a full set of lags."""
    return sliding_window_view(values, lags + 1)[:, ::-1]


class LeastSquares:
    """Ordinary least squares regression of `target` on the columns of `design`, solved by QR decomposition.

    `scale` is the magnitude of the underlying series and sets the tolerance for rounding error. Pass the original row
    count as `rows` when the input represents a larger dataset with the same cross products, as an R factor does.
    """

    def __init__(
        self,
        design: np.ndarray,
        target: np.ndarray,
        scale: float,
        rows: int | None = None,
    ) -> None:
        self.rows = rows or len(design)
        self.terms = design.shape[1]
        r_factor = np.linalg.qr(np.column_stack([design, target]), mode="r")
        self._triangle = r_factor[: self.terms, :-1]
        self._projection = r_factor[:, -1]
        self._noise = CONSTANT_TOLERANCE * scale * np.sqrt(self.rows)

    @property
    def is_singular(self) -> bool:
        """Whether the columns are linearly dependent, or there are too few rows to tell."""
        return (
            self.rows <= self.terms
            or not (np.abs(np.diag(self._triangle)) > self._noise).all()
        )

    @property
    def is_degenerate(self) -> bool:
        """Whether the fit is singular or perfect, and so has no standard errors."""
        return self.is_singular or not abs(self._projection[-1]) > self._noise

    @property
    def nested_residual_sums(self) -> np.ndarray:
        """The residual sums of squares of the nested models that use only the first 0, 1, ... columns."""
        return np.cumsum(self._projection[::-1] ** 2)[::-1]

    @property
    def residual_variance(self) -> float:
        """The residual sum of squares divided by the degrees of freedom."""
        return self._projection[-1] ** 2 / (self.rows - self.terms)

    @property
    def estimates(self) -> np.ndarray:
        """The estimated coefficients."""
        return np.linalg.solve(self._triangle, self._projection[: self.terms])

    @property
    def std_errors(self) -> np.ndarray:
        """The standard errors of the coefficients."""
        return np.sqrt(self.residual_variance) * np.linalg.norm(
            np.linalg.inv(self._triangle), axis=1
        )


def regress_on_lags(values: np.ndarray, order: int) -> tuple[LeastSquares, np.ndarray]:
    """Regress the series, scaled to magnitude 1, on an intercept and `order` lags.

    Returns the fit and the multipliers that convert its coefficients back to the original scale.
    """
    scale = np.abs(values).max()
    lags = lag_matrix(values / scale, order)
    fit = LeastSquares(
        np.column_stack([np.ones(len(lags)), lags[:, 1:]]), lags[:, 0], scale=1.0
    )
    return fit, np.r_[scale, np.ones(order)]
