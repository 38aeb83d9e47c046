"""Newton's method for the few ARMA coefficients of a series, with derivatives by central differences."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np

# Maps points, one per row, to one result per point.
BatchFunction = Callable[[np.ndarray], np.ndarray]

# Finite-difference step size in each direction, as a fraction of a standard error.
_RESOLUTION = 2e-3
_SHORTEST_LOOK = 1e-13
_MAX_ITERATIONS = 200

# The search has converged when the predicted log-likelihood gain of another step is below this threshold.
_TOLERANCE = 1e-4


@cache
def _lower_triangle_indices(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.tril_indices(size, -1)


class SearchState(NamedTuple):
    """A point with its finite-difference directions (columns of `axes`) and step sizes, or a batch of these."""

    point: np.ndarray
    axes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def at(cls, point: np.ndarray) -> SearchState:
        """Create the initial state at `point`, using the coordinate axes and a default step size."""
        return cls(
            point,
            np.tile(np.identity(point.shape[-1]), (*point.shape[:-1], 1, 1)),
            np.full(point.shape, 1e-5),
        )

    def of(self, rows: int | np.ndarray) -> SearchState:
        """Select the given rows of a batch."""
        return SearchState(self.point[rows], self.axes[rows], self.lengths[rows])

    def stencil(self) -> np.ndarray:
        """Return the centre point, a forward step along each axis and pair of axes, and the matching backward steps."""
        centre = self.point[..., None, :]
        steps = (self.axes * self.lengths[..., None, :]).mT
        row_idx, col_idx = _lower_triangle_indices(self.point.shape[-1])
        offsets = np.concatenate(
            [steps, steps[..., row_idx, :] + steps[..., col_idx, :]], axis=-2
        )
        return np.concatenate([centre, centre + offsets, centre - offsets], axis=-2)

    def derivatives(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the gradient and Hessian along the axes from a function's values on the stencil."""
        size = self.point.shape[-1]
        deltas = values[..., 1:] - values[..., :1]
        half = values.shape[-1] // 2
        forward, backward, (row_idx, col_idx) = (
            deltas[..., :half],
            deltas[..., half:],
            _lower_triangle_indices(size),
        )
        second_diffs = forward + backward
        hessian = second_diffs[..., :size, None] * np.identity(size)
        mixed_diffs = (
            second_diffs[..., size:]
            - (second_diffs[..., row_idx] + second_diffs[..., col_idx])
        ) / 2
        hessian[..., row_idx, col_idx] = hessian[..., col_idx, row_idx] = mixed_diffs
        step_products = self.lengths[..., None] * self.lengths[..., None, :]
        return (forward - backward)[..., :size] / (
            2 * self.lengths
        ), hessian / step_products


def climb(
    loglik: BatchFunction, project: BatchFunction, start: SearchState
) -> tuple[SearchState, bool]:
    """Return a local maximum found from `start` and True, or the best point so far and False at the iteration limit."""
    batch = SearchState(*(array[None] for array in start))
    maxima, has_converged = maximise_batch(
        lambda _, points: loglik(points[0])[None], project, batch
    )
    return maxima.of(0), bool(has_converged[0])


def maximise_batch(
    loglik: Callable[[np.ndarray, np.ndarray], np.ndarray],
    project: BatchFunction,
    starts: SearchState,
) -> tuple[SearchState, np.ndarray]:
    """Run `climb` on a batch of independent objectives. `loglik` takes batch indices and a set of points for each.

    Near unit roots the curvature differs by ten orders of magnitude between directions, so each iteration takes finite
    differences along the principal axes from the previous iteration, with step sizes scaled to their curvature.
    """
    best, (batch_size, size) = (
        SearchState(*(array.copy() for array in starts)),
        starts.point.shape,
    )

    def project_batch(points: np.ndarray) -> np.ndarray:
        return project(points.reshape(-1, size)).reshape(points.shape)

    active = np.arange(batch_size if size else 0)
    for _ in range(_MAX_ITERATIONS):
        if not len(active):
            break
        current = best.of(active)
        values = loglik(active, project_batch(current.stencil()))
        # A noise-free series has no maximum, so its search stops at the limit of floating-point precision.
        is_valid = (current.lengths.min(axis=1) >= _SHORTEST_LOOK) & np.isfinite(
            values
        ).all(axis=1)
        active = active[is_valid]
        current = current.of(is_valid)
        values = values[is_valid]
        gradient, hessian = current.derivatives(values)
        is_well_scaled = (
            np.abs(hessian.diagonal(0, 1, 2) * current.lengths**2).max(axis=1)
            < (10 * _RESOLUTION) ** 2
        )
        curvatures, rotation = np.linalg.eigh(-hessian)
        slopes, scales, axes = (
            (gradient[:, None] @ rotation)[:, 0],
            1 / np.sqrt(np.abs(curvatures) + 4),
            current.axes @ rotation,
        )
        best.axes[active], best.lengths[active] = axes, _RESOLUTION * scales

        newton, damped = (
            slopes / (np.abs(curvatures) + np.abs(slopes) / max_step + 1e-6)
            for max_step in (1, 0.03)
        )
        is_concave = curvatures[:, 0] > 1
        saddle_escape = scales * np.eye(1, size)
        ascent_steps = [2 * newton, newton, newton / 2, newton / 5, damped]
        steps = (
            np.stack([*ascent_steps, -saddle_escape, saddle_escape], axis=1) @ axes.mT
        )
        has_converged = (
            is_well_scaled & is_concave & (np.vecdot(newton, slopes) / 2 < _TOLERANCE)
        )
        if has_converged.any():
            best.point[active[has_converged]] = project(
                (current.point + steps[:, 1])[has_converged]
            )
        is_stalled = ~has_converged
        step_groups = [
            (is_concave, steps[:, : len(ascent_steps)]),
            (~is_concave, steps),
        ]
        for step_scale, (in_group, group_steps) in product(
            (1, 1e-1, 1e-2, 1e-3), step_groups
        ):
            (rows,) = (is_stalled & in_group).nonzero()
            if len(rows):
                candidates = project_batch(
                    current.point[rows, None] + step_scale * group_steps[rows]
                )
                gains = loglik(active[rows], candidates) - values[rows, :1]
                gains[~np.isfinite(gains)] = -np.inf
                has_improved = gains.max(axis=1) > _TOLERANCE / 10
                best.point[active[rows[has_improved]]] = candidates[
                    has_improved, gains.argmax(axis=1)[has_improved]
                ]
                is_stalled[rows[has_improved]] = False
        active = active[~(has_converged | is_stalled & is_well_scaled)]
    return best, np.bincount(active, minlength=batch_size) == 0
