"""Compare batched ARIMA fits with the same series fitted individually."""

from datetime import date, timedelta

import numpy as np
import pytest
from numpy.testing import assert_allclose

from chronopanel.models.arima import Arima, predict_candidates
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.arima_series import ArimaFit
from chronopanel.models.arima_stack import ArimaStack
from chronopanel.operators.splits import WalkForward
from chronopanel.plans.series import SITE_DAYS

ORDERS = [
    ArimaOrder(0, 0, 0),
    ArimaOrder(2, 0, 0, trend="ct"),
    ArimaOrder(1, 1, 2),
    ArimaOrder(3, 2, 1),
    ArimaOrder(1, 1, 1, seasonal_p=1, period=7),
    ArimaOrder(0, 1, 1, seasonal_d=1, seasonal_q=1, period=4),
    ArimaOrder(1, 0, 0, seasonal_q=1, period=36, trend="c"),
]


def make_synthetic_series(
    length: int, horizon: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """Generate a random walk with noise and one regressor effect, returning the target and regressor matrix."""
    rng = np.random.default_rng(length)
    regressor = rng.normal(size=length + horizon)
    return (
        rng.normal(0, 0.5, length).cumsum()
        + rng.normal(size=length)
        + regressor[:length],
        regressor[None],
    )


@pytest.mark.parametrize("order", ORDERS)
def test_batch_fits_match_individual_fits_for_mixed_lengths(order):
    series = [
        make_synthetic_series(n + order.period, horizon=n % 5 + 1)
        for n in (25, 32, 63, 64, 65, 66, 150, 700)
    ]
    series.append((series[-1][0], np.ones((1, 703 + order.period))))
    for fit, inputs in zip(
        ArimaStack(order, series).fit(order, [None] * len(series)), series, strict=True
    ):
        expected = ArimaFit(order, *inputs)
        assert (fit.n_obs, fit.has_converged) == (
            expected.n_obs,
            expected.has_converged,
        )
        assert_allclose(fit.loglik, expected.loglik, atol=1e-6)
        assert_allclose(fit.estimates, expected.estimates, atol=1e-5)
        assert_allclose([fit.yhat, fit.deviation], expected.forecast(), atol=1e-5)


def test_likelihood_evaluation_count_is_independent_of_batch_size(monkeypatch):
    order = ArimaOrder(1, 1, 1)
    original_solve = ArimaStack._solve
    calls = []
    monkeypatch.setattr(
        ArimaStack,
        "_solve",
        lambda batch, *args: calls.append(batch) or original_solve(batch, *args),
    )
    small_batch, large_batch = (
        ArimaStack(order, [make_synthetic_series(200)] * count) for count in (1, 50)
    )
    small_batch.fit(order, [None])
    large_batch.fit(order, [None] * 50)
    assert calls.count(large_batch) == calls.count(small_batch) > 0


def test_failed_series_does_not_affect_rest_of_batch():
    order, (target, regressors) = ArimaOrder(1, 0, 1), make_synthetic_series(90)
    with np.errstate(all="ignore"):
        failed, fit = ArimaStack(
            order, [(target * 1e300, regressors), (target, regressors)]
        ).fit(order, [None] * 2)
    assert failed is None
    assert_allclose(
        fit.estimates, ArimaFit(order, target, regressors).estimates, atol=1e-6
    )


def test_candidates_warm_start_from_previous_fold_or_simpler_order(spark):
    start_date = date(2015, 1, 1)
    orders = [ArimaOrder(1, 1, 0), ArimaOrder(1, 1, 1)]
    series = {
        site: make_synthetic_series(70 + 4 * i, horizon=0)
        for i, site in enumerate([None, *range(11)])
    }
    rows = [
        (site, start_date + timedelta(day), y, x)
        for site, (target, (regressor,)) in series.items()
        for day, (y, x) in enumerate(zip(target.tolist(), regressor.tolist()))
    ]
    daily_df = spark.createDataFrame(
        rows[::-1], "site_id bigint, obs_date date, y double, x double"
    )
    candidates = [Arima(order, ("x",)) for order in orders]
    schedule = WalkForward(start_date + timedelta(64))
    predictions_df = predict_candidates(daily_df, SITE_DAYS, "y", candidates, schedule)
    actual = {tuple(row[:4]): row.yhat for row in predictions_df.collect()}
    expected = {}
    for site, (target, regressors) in series.items():
        fits = {}
        for n in range(65, len(target), 15):
            for order_idx, order in enumerate(orders):
                fits[order_idx] = ArimaFit(
                    order,
                    target[:n],
                    regressors[:, : n + 5],
                    fits.get(order_idx) or fits.get(0),
                )
                for day, yhat in enumerate(fits[order_idx].forecast()[0], start=n):
                    expected[
                        site,
                        order_idx,
                        start_date + timedelta(n - 1),
                        start_date + timedelta(day),
                    ] = yhat
    assert actual == pytest.approx(expected, abs=1e-5)
