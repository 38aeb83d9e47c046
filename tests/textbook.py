"""Slow reference implementations of the statistical methods, written directly from their definitions.

They share no code with the library, and use dense matrices and plain loops where it uses recursions.
"""

import math

import numpy as np

QUADRATURE = np.polynomial.legendre.leggauss(400)


def acf(values: np.ndarray, max_lag: int) -> np.ndarray:
    centred = values - values.mean()
    return np.array(
        [centred[lag:] @ centred[: len(values) - lag] for lag in range(max_lag + 1)]
    ) / (centred @ centred)


def toeplitz(first_row: np.ndarray) -> np.ndarray:
    indices = np.arange(len(first_row))
    return first_row[np.abs(indices[:, None] - indices)]


def pacf(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Return partial autocorrelations from lag 1, as the last Yule-Walker coefficient of each order."""
    r = acf(values, max_lag)
    return np.array(
        [
            np.linalg.solve(toeplitz(r[:order]), r[1 : order + 1])[-1]
            for order in range(1, max_lag + 1)
        ]
    )


def ols(design: np.ndarray, target: np.ndarray):
    """Return the estimates, standard errors and residual sum of squares, or None for a singular design matrix."""
    estimates, _, rank, _ = np.linalg.lstsq(design, target, rcond=1e-11)
    if rank < design.shape[1]:
        return None
    rss = np.sum((target - design @ estimates) ** 2)
    unscaled_se = np.linalg.norm(np.linalg.pinv(design), axis=1)
    return estimates, unscaled_se * math.sqrt(rss / (len(target) - rank)), rss


def dickey_fuller(
    values: np.ndarray, lags: int, first_row: int, with_trend: bool = False
):
    """Return the lagged level's t-statistic and the residual sum of squares, or None for a singular or perfect fit."""
    diffs = np.diff(values, prepend=np.nan)
    rows = np.arange(first_row, len(values))
    regressors = [
        values[rows - 1],
        np.ones(len(rows)),
        *(diffs[rows - lag] for lag in range(1, lags + 1)),
    ]
    fit = ols(np.column_stack(regressors + [rows] * with_trend), diffs[rows])
    return None if fit is None or fit[2] < 1e-15 else (fit[0][0] / fit[1][0], fit[2])


def adf_by_aic(values: np.ndarray):
    """Return the AIC-selected lag, its ADF statistic and its AIC, or None if any fit is singular or perfect."""
    n = len(values)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    fits = [dickey_fuller(values, lags, max_lag + 1) for lags in range(max_lag + 1)]
    m = n - max_lag - 1
    if None in fits:
        return None
    aic = [
        m * (math.log(2 * math.pi * rss / m) + 1) + 2 * (lags + 2)
        for lags, (_, rss) in enumerate(fits)
    ]
    best_lag = int(np.argmin(aic))
    return best_lag, dickey_fuller(values, best_lag, best_lag + 1)[0], aic[best_lag]


def integrate_tail(density, start: float) -> float:
    """Integrate `density` from `start` to infinity using Gauss-Legendre quadrature."""
    nodes, weights = QUADRATURE
    unit_nodes = (nodes + 1) / 2
    offsets = (unit_nodes / (1 - unit_nodes)) ** 2
    jacobian = 2 * unit_nodes / (1 - unit_nodes) ** 3
    return float(np.sum(weights / 2 * jacobian * density(start + offsets)))


def chi_squared_sf(statistic: float, dof: int) -> float:
    half_dof = dof / 2
    return integrate_tail(
        lambda x: x ** (half_dof - 1)
        * np.exp(-x / 2)
        / 2**half_dof
        / math.gamma(half_dof),
        statistic,
    )


def student_t_two_sided_pvalue(t: float, dof: int) -> float:
    norm_const = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    return 2 * integrate_tail(
        lambda x: norm_const * (1 + x * x / dof) ** (-(dof + 1) / 2), abs(t)
    )


def ljung_box(errors: np.ndarray) -> float:
    n = len(errors)
    lags = math.ceil(math.log(len(errors)))
    return (
        n * (n + 2) * np.sum(acf(errors, lags)[1:] ** 2 / (n - np.arange(1, lags + 1)))
    )


def jarque_bera(errors: np.ndarray) -> float:
    z = (errors - errors.mean()) / errors.std()
    return len(z) / 6 * (np.mean(z**3) ** 2 + (np.mean(z**4) - 3) ** 2 / 4)


def arch(errors: np.ndarray) -> float:
    return (len(errors) - 1) * np.corrcoef(errors[1:] ** 2, errors[:-1] ** 2)[0, 1] ** 2


def loess(values: np.ndarray, span: int, degree: int, eval_points) -> np.ndarray:
    indices, smoothed = np.arange(len(values)), []
    for point in eval_points:
        distances = np.abs(indices - point)
        bandwidth = (
            np.sort(distances)[min(span, len(values)) - 1]
            + max(span - len(values), 0) // 2
        )
        weights = np.clip(1 - (distances / bandwidth) ** 3, 0, None) ** 3
        smoothed.append(
            np.polyfit(indices - point, values, degree, w=np.sqrt(weights))[-1]
        )
    return np.array(smoothed)


def stl(
    values: np.ndarray, period: int, trend_span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components from the full STL inner loop (Cleveland et al.).

    Uses a periodic seasonal window.
    """
    n, trend = len(values), np.zeros(len(values))
    for _ in range(2):
        cycle = np.empty(n + 2 * period)
        for phase in range(period):
            subseries = (values - trend)[phase::period]
            cycle[phase::period] = loess(
                subseries, 10 * n + 1, 0, range(-1, len(subseries) + 1)
            )
        low_pass = cycle
        for width in (period, period, 3):
            low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
        seasonal = cycle[period:-period] - loess(low_pass, period | 1, 1, range(n))
        trend = loess(values - seasonal, trend_span, 1, range(n))
    return trend, np.array([seasonal[i % period :: period].mean() for i in range(n)])


def arma_covariance(ar: np.ndarray, ma: np.ndarray, size: int) -> np.ndarray:
    """Return the covariance matrix of ar(B) w = ma(B) e with unit noise variance, via the Yule-Walker equations."""
    p, q = len(ar) - 1, len(ma) - 1
    psi = []
    for lag in range(q + 1):
        psi.append(
            ma[lag] - sum(ar[i] * psi[lag - i] for i in range(1, min(lag, p) + 1))
        )
    n_unknowns = max(p, q) + 1
    system = np.zeros((n_unknowns, n_unknowns))
    for lag in range(n_unknowns):
        for i in range(p + 1):
            system[lag, abs(lag - i)] += ar[i]
    moments = [
        sum(ma[j] * psi[j - lag] for j in range(lag, q + 1))
        for lag in range(n_unknowns)
    ]
    covariances = list(np.linalg.solve(system, moments))
    while len(covariances) < size:
        next_cov = -sum(ar[i] * covariances[-i] for i in range(1, p + 1))
        covariances.append(next_cov if abs(next_cov) > 1e-30 else 0.0)
    return toeplitz(np.array(covariances[:size]))


def arma_innovations(
    values: np.ndarray, ar, ma, sigma2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the standardised one-step prediction errors and the standard deviations used to scale them."""
    chol = np.linalg.cholesky(sigma2 * arma_covariance(ar, ma, len(values)))
    return np.linalg.solve(chol, values), chol.diagonal()


def arma_loglik(values: np.ndarray, ar, ma, sigma2: float) -> float:
    if sigma2 <= 0 or np.abs(np.roots(ar)).max(initial=0) >= 1:
        return -np.inf
    if len(values) > 450:
        return kalman_loglik(values, ar, ma, sigma2)
    errors, std_devs = arma_innovations(values, ar, ma, sigma2)
    return (
        -(len(values) * math.log(2 * math.pi) + errors @ errors) / 2
        - np.log(std_devs).sum()
    )


def kalman_loglik(
    values: np.ndarray, ar, ma, sigma2: float, block_size: int = 40
) -> float:
    """Compute `arma_loglik` in linear time with a Kalman filter that processes `block_size` values per update."""
    state_dim = max(len(ar) - 1, len(ma))
    transition = np.eye(state_dim, k=1)
    noise = math.sqrt(sigma2) * np.pad(ma, (0, state_dim - len(ma)))
    transition[: len(ar) - 1, 0] = -np.array(ar[1:])
    # Express a block's observations and final state as linear functions of its initial state and noise terms.
    state_map = np.eye(state_dim, state_dim + block_size)
    obs_rows = []
    for step in range(block_size):
        obs_rows.append(state_map[0])
        state_map = transition @ state_map
        state_map[:, state_dim + step] += noise
    state_coefs, noise_coefs = np.hsplit(np.vstack([*obs_rows, state_map]), [state_dim])

    stationary_cov = np.linalg.solve(
        np.eye(state_dim**2) - np.kron(transition, transition),
        np.outer(noise, noise).ravel(),
    )
    state = np.zeros(state_dim)
    state_cov = stationary_cov.reshape(state_dim, state_dim)
    noise_cov = noise_coefs @ noise_coefs.T
    loglik = 0.0
    for observed in np.split(values, range(block_size, len(values), block_size)):
        n = len(observed)
        mean = state_coefs @ state
        joint_cov = state_coefs @ state_cov @ state_coefs.T + noise_cov
        chol = np.linalg.cholesky(joint_cov[:n, :n])
        errors, *gain = np.linalg.solve(
            chol, np.column_stack([observed - mean[:n], joint_cov[:n, block_size:]])
        ).T
        state = mean[block_size:] + np.dot(gain, errors)
        state_cov = joint_cov[block_size:, block_size:] - np.inner(gain, gain)
        loglik -= (n * math.log(2 * math.pi) + errors @ errors) / 2 + np.log(
            chol.diagonal()
        ).sum()
    return loglik


def arima_forecast(
    values: np.ndarray, d: int, ar, ma, sigma2: float, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forecast means and standard deviations by conditioning the joint normal distribution on the history."""
    diffs = np.diff(values, d)
    n = len(diffs)
    covariance = sigma2 * arma_covariance(ar, ma, n + horizon)
    weights = np.linalg.solve(covariance[:n, :n], covariance[:n, n:])
    mean = diffs @ weights
    forecast_cov = covariance[n:, n:] - covariance[n:, :n] @ weights
    for diff_order in reversed(range(d)):
        mean = np.diff(values, diff_order)[-1] + mean.cumsum()
        forecast_cov = forecast_cov.cumsum(axis=0).cumsum(axis=1)
    return mean, np.sqrt(forecast_cov.diagonal())


def max_loglik_improvement(loglik, start: np.ndarray, evaluations: int = 400) -> float:
    """Return the increase in `loglik` found by a simplex search initialised in a small neighbourhood of `start`."""
    simplex = np.vstack(
        [start, start + np.diag(1e-3 * np.maximum(np.abs(start), 0.01))]
    )
    scores = np.array([loglik(vertex) for vertex in simplex])
    initial_score = scores[0]
    for _ in range(evaluations // 2):
        worst = scores.argmin()
        centroid = np.delete(simplex, worst, axis=0).mean(axis=0)
        reflected = 2 * centroid - simplex[worst]
        score = loglik(reflected)
        candidate = (
            2 * reflected - centroid
            if score > scores.max()
            else (centroid + simplex[worst]) / 2
        )
        simplex[worst], scores[worst] = max(
            (reflected, score),
            (candidate, loglik(candidate)),
            key=lambda entry: entry[1],
        )
    return scores.max() - initial_score


def fit_additive_map(
    days,
    values,
    holidays,
    knots,
    changepoint_scale: float,
    seasonalities=((365.25, 10), (7, 3)),
):
    """Fit an additive model and return a function that predicts its components from days and their holidays.

    The components are the trend, each of the `seasonalities` and the holiday effects.
    The posterior mode (MAP estimate) is found by iteratively reweighted ridge regression.
    """
    holiday_names = sorted({name for row in holidays for name in row})
    scale = np.abs(values).max()

    def build_design_blocks(eval_days, eval_holidays):
        def fourier_terms(period, order):
            return [
                trig(2 * np.pi * k * eval_days / period)
                for k in range(1, order + 1)
                for trig in (np.sin, np.cos)
            ]

        hinges = [
            np.maximum(eval_days - knot, 0) / np.ptp(days) for knot in [days[0], *knots]
        ]
        indicators = [
            np.array([float(name in row) for row in eval_holidays])
            for name in holiday_names
        ]
        return [
            [np.ones(len(eval_days)), *hinges],
            *(fourier_terms(*spec) for spec in seasonalities),
            [np.zeros(len(eval_days)), *indicators],
        ]

    design = np.vstack(
        [row for block in build_design_blocks(days, holidays) for row in block]
    )
    target = values / scale
    gram, moment = design @ design.T, design @ target
    changepoint_slice, coefficients, variance = (
        slice(2, 2 + len(knots)),
        np.ones(len(design)),
        target.var(),
    )
    for _ in range(1500):
        penalties = np.full(len(design), variance / 100)
        penalties[changepoint_slice] = (
            variance
            / changepoint_scale
            / (np.abs(coefficients[changepoint_slice]) + 1e-12)
        )
        coefficients = np.linalg.solve(gram + np.diag(penalties), moment)
        variance = (
            target @ target
            - 2 * moment @ coefficients
            + coefficients @ gram @ coefficients
        ) / len(target)

    def predict_components(eval_days, eval_holidays):
        weights = iter(coefficients * scale)
        return [
            sum(next(weights) * row for row in block)
            for block in build_design_blocks(eval_days, eval_holidays)
        ]

    return predict_components


def evenly_spaced_knots(days: np.ndarray, count: int) -> np.ndarray:
    return days[
        [round(j * (len(days) * 95 // 100 - 1) / count) for j in range(1, count + 1)]
    ]


def tree_gains(features: np.ndarray, target: np.ndarray, depth: int) -> np.ndarray:
    """Return each feature's total squared-error reduction in a regression tree built by exhaustive split search."""
    gains = np.zeros(features.shape[1])
    best_split = (1e-9, None, None)
    if depth == 0 or len(target) < 2:
        return gains
    for feature, column in enumerate(features.T):
        order = column.argsort()
        left_counts = np.arange(1, len(target))
        left_sums = np.cumsum(target[order] - target.mean())[:-1]
        gain = (
            left_sums**2
            * (1 / left_counts + 1 / left_counts[::-1])
            * (np.diff(column[order]) > 0)
        )
        if gain.max() > best_split[0]:
            best_split = gain.max(), feature, column <= column[order[gain.argmax()]]
    gain, feature, left_mask = best_split
    if feature is None:
        return gains
    gains[feature] = gain
    return gains + sum(
        tree_gains(features[mask], target[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )
