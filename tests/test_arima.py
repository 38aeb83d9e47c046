"""Validate ARIMA and autoregression results against dense Gaussian reference formulas at the fitted parameters."""

import math
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from chronopanel import Panel
from chronopanel.jobs import backtests, forecasts, reports
from chronopanel.models import arima, newton
from chronopanel.models.arima import Arima
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.arima_series import ArimaFit
from chronopanel.plans import modelling, series_sql
from chronopanel.plans.series import FIRST_CUTOFF
from tests import textbook
from tests.comparison import to_pandas_groups, collect_by_key, run_sql

WEATHER_DAYS_SQL = """
SELECT site_id, obs_date,
    ln(avg(pm_centre) FILTER (isfinite(pm_centre) AND pm_centre > 0)) AS y,
    ln(avg(humidity) FILTER (isfinite(humidity) AND humidity > 0)) AS damp,
    avg(precip_cum) FILTER (isfinite(precip_cum) AND precip_cum <> 999990) AS rain
FROM daily_readings WHERE obs_date IS NOT NULL GROUP BY 1, 2
"""


def load_weather_days(data_dir: str, *required_columns: str) -> dict:
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    return to_pandas_groups(
        run_sql(f"{WEATHER_DAYS_SQL} HAVING {not_null_filter}", data_dir),
        "site_id",
        "obs_date",
    )


def split_folds(days: pd.DataFrame):
    """Yield the cutoff date, training set and test set of each walk-forward fold."""
    cutoff = FIRST_CUTOFF
    while cutoff < days.obs_date.max():
        is_test = (days.obs_date > cutoff) & (days.obs_date <= cutoff + timedelta(5))
        yield cutoff, days[days.obs_date <= cutoff], days[is_test]
        cutoff += timedelta(15)


def compute_error_metrics(actual: np.ndarray, predicted: np.ndarray) -> list[float]:
    errors = actual - predicted
    is_nonzero = actual != 0
    mape = (
        100 * np.abs(errors[is_nonzero] / actual[is_nonzero]).mean()
        if is_nonzero.any()
        else None
    )
    return [np.abs(errors).mean(), np.sqrt(np.mean(errors**2)), mape]


def is_fittable(values, min_rows: int) -> bool:
    return len(values) >= min_rows and np.ptp(np.asarray(values)) > 1e-9


def seasonal(coefficient: float, period: int) -> np.ndarray:
    return np.r_[1, np.zeros(period - 1), coefficient]


def assert_local_maximum(loglik, params) -> None:
    assert textbook.max_loglik_improvement(loglik, np.array(params, dtype=float)) < 0.1


def build_daily_model_args(train: pd.DataFrame, params) -> tuple:
    """Build the `textbook` function arguments for a two-regressor model with ARIMA(1,1,2) errors."""
    humidity_coef, rain_coef, ar1, ma1, ma2, sigma2 = params
    return (
        (train.y - humidity_coef * train.damp - rain_coef * train.rain).to_numpy(),
        [1, -ar1],
        [1, ma1, ma2],
        sigma2,
    )


def daily_loglik(train: pd.DataFrame, params) -> float:
    errors, *arma_args = build_daily_model_args(train, params)
    return textbook.arma_loglik(np.diff(errors), *arma_args)


def daily_forecast(
    train: pd.DataFrame, test: pd.DataFrame, params
) -> tuple[np.ndarray, np.ndarray]:
    errors, *arma_args = build_daily_model_args(train, params)
    mean, std = textbook.arima_forecast(errors, 1, *arma_args, len(test))
    return mean + test[["damp", "rain"]].to_numpy() @ params[:2], std


def build_weekly_polynomials(ar1: float, ma1: float, seasonal_ar1: float) -> tuple:
    return np.convolve([1, -ar1], seasonal(-seasonal_ar1, 4)), [1, ma1]


def test_kalman_loglik_matches_dense_loglik():
    model_args = (
        np.random.default_rng(0).normal(size=300),
        [1, -0.5, 0.2],
        [1, -0.7, -0.1],
        1.3,
    )
    assert_allclose(
        textbook.kalman_loglik(*model_args), textbook.arma_loglik(*model_args)
    )


def test_reports_not_converged_at_max_iterations(monkeypatch):
    fit_args = (
        Arima(ArimaOrder(1, 0, 1)),
        np.random.default_rng(0).normal(size=99).cumsum(),
        np.empty((0, 99)),
    )
    assert arima.try_fit(*fit_args)[0] == "ok"
    monkeypatch.setattr(newton, "_MAX_ITERATIONS", 1)
    assert arima.try_fit(*fit_args)[0] == "not_converged"


def test_recovers_true_parameters_from_simulated_data():
    rng = np.random.default_rng(3)
    noise = rng.normal(0, 2, 6000)
    regressor = rng.normal(size=6000)
    errors = np.zeros(6000)
    for t in range(8, 6000):
        errors[t] = (
            0.6 * errors[t - 1]
            + 0.4 * errors[t - 7]
            - 0.24 * errors[t - 8]
            + noise[t]
            + 0.3 * noise[t - 1]
        )
    order = ArimaOrder(1, 1, 1, seasonal_p=1, period=7, trend="c")
    fit = ArimaFit(order, np.cumsum(errors + 0.5) + 3 * regressor, regressor[None])
    assert (
        np.abs(fit.estimates - [0.5, 3, 0.6, 0.3, 0.4, 4]) < 3.5 * fit.std_errors()
    ).all()
    assert (fit.std_errors() < 0.2).all()


def test_constant_and_collinear_regressors_get_zero_coefficients():
    rng = np.random.default_rng(4)
    regressor = rng.normal(size=200)
    regressors = np.array([np.full(200, 5.0), regressor, 2 * regressor])
    fit = ArimaFit(ArimaOrder(1, 0, 0), regressor + rng.normal(0, 0.1, 200), regressors)
    assert_allclose(fit.estimates[:3], [0, 1, 0], rtol=0.05)
    assert list(np.isnan(fit.std_errors())) == [True, False, True, False, False]


@pytest.mark.parametrize(
    "order", [modelling.WEEKLY_ORDER, modelling.DAILY_ORDER, modelling.AIRLINE_ORDER]
)
@pytest.mark.parametrize(
    "pattern",
    [5 + 0.37 * np.arange(130), 3.0 + np.arange(130) % 2],
    ids=["line", "zigzag"],
)
def test_extrapolates_noise_free_series(order, pattern):
    with np.errstate(all="ignore"):
        mean, std = ArimaFit(order, pattern[:120], np.empty((0, 130))).forecast()
    assert_allclose([mean, std], [pattern[120:], np.zeros(10)], atol=0.01)


@pytest.mark.parametrize("bad", [{"p": -1}, {"seasonal_q": 1}, {"trend": "x"}])
def test_rejects_invalid_orders(bad):
    with pytest.raises(ValueError):
        ArimaOrder(**{"p": 1, "d": 0, "q": 0, **bad})


def test_invalid_series_report_status_without_affecting_others(spark):
    noise = np.random.default_rng(5).normal(size=40).tolist()
    series = {
        "ok": noise,
        "too_short": noise[:5],
        "constant": [2.0] * 40,
        "missing_values": [*noise[:9], None, *noise[9:]],
        "failed": [value * 1e300 for value in noise],
    }
    rows = [
        (name, time, value)
        for name, values in series.items()
        for time, value in enumerate(values)
    ]
    panel_df = spark.createDataFrame(rows, "name string, time int, y double")
    models = Arima(ArimaOrder(1, 0, 1)).fit(panel_df, Panel(("name",), "time"), "y")
    assert {row.name: row.status for row in models.summary().collect()} == {
        name: name for name in series
    }
    assert {row.name for row in models.coefficients().collect()} == {"ok"}


def test_weekly_arma_review(spark, data_dir):
    sql = f"""
        WITH {series_sql.DATED_READINGS},
        weeks AS (
            SELECT site_id, {series_sql.WEEK_END} AS obs_date, avg(pm_centre) AS x
            FROM dated WHERE isfinite(pm_centre) GROUP BY 1, 2
        )
        {series_sql.densify_query("weeks", days=7)}"""
    weeks = to_pandas_groups(run_sql(sql, data_dir), "site_id", "obs_date")
    results = collect_by_key(reports.weekly_arma_review(spark, data_dir), "site_id")
    assert results.keys() == weeks.keys()
    for site, row in results.items():
        values = weeks[site].x.interpolate().to_numpy()
        assert row.n == len(values)
        if not is_fittable(values, 52):
            assert row.status == ("too_short" if row.n < 52 else "constant") and set(
                row[3:]
            ) == {None}
            continue

        def build_model_args(params, values=values):
            return (
                values - params[0],
                np.r_[1, -params[1:5]],
                np.r_[1, params[5:9]],
                params[9],
            )

        fitted_args = build_model_args(np.array(row.params))
        assert_allclose(
            [row.loglik, row.aic],
            [textbook.arma_loglik(*fitted_args), 20 - 2 * row.loglik],
            atol=0.01,
        )
        assert_local_maximum(
            lambda params: textbook.arma_loglik(*build_model_args(params)), row.params
        )
        if ar_fit := textbook.ols(*build_lagged_design(values, 4)):
            (_, *ar_coefs), _, rss = ar_fit
            ar_loglik = textbook.arma_loglik(
                values - values.mean(), np.r_[1, -np.array(ar_coefs)], [1], rss / row.n
            )
            assert row.loglik >= ar_loglik
        errors, _ = textbook.arma_innovations(*fitted_args)
        expected = [
            statistic(errors)
            for statistic in (textbook.jarque_bera, textbook.ljung_box, textbook.arch)
        ]
        assert_allclose([row.jarque_bera, row.ljung_box, row.arch], expected, rtol=0.01)


def test_weekly_sarima_forecast(spark, data_dir):
    weeks = to_pandas_groups(
        run_sql(f"WITH {series_sql.WEEKLY_SERIES} FROM series", data_dir),
        "site_id",
        "obs_date",
    )
    results = to_pandas_groups(
        forecasts.weekly_sarima_forecast(spark, data_dir), "site_id", "step"
    )
    assert results.keys() == {
        site for site, rows in weeks.items() if is_fittable(rows.x, 30)
    }
    for site, rows in results.items():
        values = weeks[site].x.to_numpy()
        (params,) = (
            rows[["ar1", "ma1", "seasonal_ar1", "sigma2"]].drop_duplicates().to_numpy()
        )
        assert np.abs(params[:3]).max() <= 1
        assert list(rows.week_end) == [
            weeks[site].obs_date.max() + timedelta(weeks=step) for step in range(1, 101)
        ]

        def loglik(theta, values=values):
            return textbook.arma_loglik(
                np.diff(values), *build_weekly_polynomials(*theta[:3]), theta[3]
            )

        assert_local_maximum(loglik, params)
        ar1_grid, diffs = np.linspace(-0.95, 0.95, 39), np.diff(values)
        ar_logliks = [
            loglik([ar1, 0, 0, np.mean((diffs[1:] - ar1 * diffs[:-1]) ** 2)])
            for ar1 in ar1_grid
        ]
        assert loglik(params) >= max(ar_logliks)
        mean, std = textbook.arima_forecast(
            values, 1, *build_weekly_polynomials(*params[:3]), params[3], 100
        )
        expected = [mean, mean - 1.959964 * std, mean + 1.959964 * std]
        assert_allclose(
            [rows.yhat, rows.yhat_lower, rows.yhat_upper],
            expected,
            atol=1e-4 * values.std(),
        )


def test_weekly_sarimax_weather(spark, data_dir):
    weather_cols = [
        "dew_point",
        "humidity",
        "temperature",
        "wind_speed",
        "precip",
        "precip_cum",
    ]
    sql = f"""
        WITH {series_sql.WEEKLY_SERIES},
        weather AS (
            SELECT site_id, {series_sql.WEEK_END} AS obs_date, {series_sql.averages(weather_cols[:4], skip_faults=True)},
                sum(nullif({series_sql.finite_or_null("precip")}, 999990)) AS precip,
                max(nullif({series_sql.finite_or_null("precip_cum")}, 999990)) AS precip_cum
            FROM completed GROUP BY 1, 2
        )
        FROM series LEFT JOIN weather USING (site_id, obs_date)"""
    weeks = to_pandas_groups(run_sql(sql, data_dir), "site_id", "obs_date")
    results = to_pandas_groups(
        modelling.weekly_sarimax_weather(spark, data_dir), "site_id", "term"
    )
    assert results.keys() == {
        site for site, rows in weeks.items() if is_fittable(rows.x, 30)
    }
    for site, rows in results.items():
        diffs = np.diff(weeks[site][["x", *weather_cols]].fillna(0).to_numpy(), axis=0)

        def loglik(params, diffs=diffs):
            return textbook.arma_loglik(
                diffs @ np.r_[1, -params[:6]],
                *build_weekly_polynomials(*params[6:9]),
                params[9],
            )

        params = (
            rows.set_index("term")
            .estimate[[*weather_cols, "ar1", "ma1", "seasonal_ar1", "sigma2"]]
            .to_numpy()
        )
        n, max_ll = len(diffs), loglik(params)
        expected = [
            n + 1,
            max_ll,
            20 - 2 * max_ll,
            10 * math.log(n) - 2 * max_ll,
            20 * math.log(math.log(n)) - 2 * max_ll,
        ]
        assert_allclose(
            rows[["n_weeks", "loglik", "aic", "bic", "hqic"]],
            [expected] * 10,
            atol=1e-3,
        )
        assert_local_maximum(loglik, params)


def test_seasonal_arima_summary(spark, data_dir):
    months = to_pandas_groups(
        run_sql(f"WITH {series_sql.MONTHLY_SERIES} FROM months", data_dir),
        "route_name",
        "month_text",
    )
    results = to_pandas_groups(
        modelling.seasonal_arima_summary(spark, data_dir), "route_name", "term"
    )
    assert results.keys() == {
        route
        for route, rows in months.items()
        if is_fittable(rows.x, 48) and rows.x.min() > 0
    }
    for route, rows in results.items():
        diffs = np.log(months[route].x).diff().diff(12).dropna().to_numpy()

        def build_model_args(params, diffs=diffs):
            return (
                diffs,
                [1],
                np.convolve([1, params[0]], seasonal(params[1], 12)),
                math.exp(params[2]),
            )

        def loglik(params):
            return textbook.arma_loglik(*build_model_args(params))

        params, n_third = np.r_[rows.estimate, math.log(rows.sigma2[0])], round(
            len(diffs) / 3
        )
        assert (
            list(rows.term) == ["ma1", "seasonal_ma1"]
            and np.abs(rows.estimate).max() <= 1
        )
        assert_allclose(
            rows[["loglik", "aic"]],
            [[loglik(params), 6 - 2 * loglik(params)]] * 2,
            atol=1e-6,
        )
        assert_local_maximum(loglik, params)
        squared_errors = textbook.arma_innovations(*build_model_args(params))[0] ** 2
        assert_allclose(
            rows.variance_ratio,
            squared_errors[-n_third:].sum() / squared_errors[:n_third].sum(),
            rtol=1e-6,
        )
        if np.abs(rows.estimate).max() <= 0.95:
            steps = 1e-3 * np.identity(3)
            stencil = [(1, 1), (-1, -1), (1, -1), (-1, 1)]
            hessian = [
                [
                    sum(i * j * loglik(params + i * a + j * b) for i, j in stencil)
                    for a in steps
                ]
                for b in steps
            ]
            assert_allclose(
                rows.std_error,
                np.sqrt(np.linalg.inv(np.array(hessian) / -4e-6).diagonal()[:2]),
                rtol=0.01,
            )
            assert_allclose(
                rows.p_value,
                [
                    math.erfc(abs(z) / math.sqrt(2))
                    for z in rows.estimate / rows.std_error
                ],
            )


def test_arima_fitted_residuals(spark, data_dir):
    days = load_weather_days(data_dir, "y")
    results = to_pandas_groups(
        modelling.arima_fitted_residuals(spark, data_dir), "site_id", "obs_date"
    )
    assert results.keys() == {
        site for site, rows in days.items() if is_fittable(rows.y, 60)
    }
    for site, rows in results.items():
        diffs = np.diff(days[site].y)

        def build_model_args(params, diffs=diffs):
            return diffs, [1, -params[0]], [1, *params[1:3]], params[3]

        (params,) = rows[["ar1", "ma1", "ma2", "sigma2"]].drop_duplicates().to_numpy()
        errors, stds = textbook.arma_innovations(*build_model_args(params))
        assert_allclose(rows.observed, days[site].y, atol=1e-12)
        assert_allclose(rows.residual, np.r_[np.nan, errors * stds], atol=1e-6)
        assert_allclose(rows.fitted, rows.observed - rows.residual)
        assert_local_maximum(
            lambda params: textbook.arma_loglik(*build_model_args(params)), params
        )


def test_sarimax_holdout_forecast(spark, data_dir):
    days = load_weather_days(data_dir, "y", "damp", "rain")
    results = to_pandas_groups(
        forecasts.sarimax_holdout_forecast(spark, data_dir), "site_id", "step"
    )
    assert results.keys() == {
        site for site, rows in days.items() if is_fittable(rows.y[:-15], 60)
    }
    for site, rows in results.items():
        train, test, params = days[site][:-15], days[site][-15:], rows.params[0]
        mean, std = daily_forecast(train, test, params)
        assert list(rows.obs_date) == list(test.obs_date) and list(rows.step) == list(
            range(1, 16)
        )
        expected = np.exp(
            [test.y, mean, mean - 0.6744898 * std, mean + 0.6744898 * std]
        )
        assert_allclose(
            [rows.actual, rows.yhat, rows.yhat_lower, rows.yhat_upper],
            expected,
            rtol=1e-6,
        )
        assert (params[1] == 0) == (train.rain.nunique() == 1)
        assert_local_maximum(lambda params: daily_loglik(train, params), params)


def test_arima_residual_report(spark, awkward_dir, tmp_path):
    results = collect_by_key(
        reports.arima_residual_report(spark, awkward_dir, str(tmp_path)), "site_id"
    )
    days = load_weather_days(awkward_dir, "y", "damp", "rain")
    assert results.keys() == {
        site for site, rows in days.items() if is_fittable(rows.y, 60)
    }
    stored = to_pandas_groups(
        spark.read.parquet(str(tmp_path / "arima_residuals/residuals")),
        "site_id",
        "obs_date",
    )
    for site, row in results.items():
        fit = ArimaFit(
            ArimaOrder(1, 1, 2),
            days[site].y.to_numpy(),
            days[site][["damp", "rain"]].to_numpy().T,
        )
        regression_errors, *arma_args = build_daily_model_args(
            days[site], fit.estimates
        )
        errors, _ = textbook.arma_innovations(np.diff(regression_errors), *arma_args)
        assert_allclose(stored[site].standardised, errors, atol=0.01)
        expected = [
            statistic(errors)
            for statistic in (textbook.jarque_bera, textbook.ljung_box, textbook.arch)
        ]
        assert_allclose([row.jarque_bera, row.ljung_box, row.arch], expected, rtol=0.01)


def test_backtest_sarimax(spark, awkward_dir):
    results = collect_by_key(
        backtests.backtest_sarimax(spark, awkward_dir), "site_id", "test_start"
    )
    for site, days in load_weather_days(awkward_dir, "y", "damp", "rain").items():
        for cutoff, train, test in split_folds(days):
            row = results.pop((site, cutoff))
            assert (row.test_end, row.n_train, row.n_test) == (
                cutoff + timedelta(5),
                len(train),
                len(test),
            )
            if not len(test) or not is_fittable(train.y, 60):
                assert set(row[5:]) == {None}
                continue
            expected = compute_error_metrics(
                np.exp(test.y.to_numpy()),
                np.exp(daily_forecast(train, test, row.params)[0]),
            )
            assert_allclose([row.mae, row.rmse, row.mape], expected, rtol=1e-5)
            assert_local_maximum(lambda params: daily_loglik(train, params), row.params)
    assert not results


def test_backtest_named_runs(spark, awkward_dir):
    def build_run_spec(name: str, params) -> tuple:
        """Return the mean function, differencing order, AR and MA polynomials, and variance for a named run."""
        if name == "log_humidity":
            return (
                lambda days: params[0] * days.damp,
                1,
                [1, -params[1]],
                [1, *params[2:4]],
                params[4],
            )
        if name == "log_level":
            return (
                lambda days: params[0],
                0,
                [1, -params[1], -params[2]],
                [1],
                params[3],
            )
        return (
            lambda days: 0,
            1,
            np.convolve([1, -params[0]], seasonal(-params[2], 7)),
            [1, params[1]],
            params[3],
        )

    results = collect_by_key(
        backtests.backtest_named_runs(spark, awkward_dir),
        "run_name",
        "site_id",
        "test_start",
    )
    for site, days in load_weather_days(awkward_dir, "y", "damp").items():
        folds = [
            fold
            for fold in split_folds(days)
            if len(fold[2]) and is_fittable(fold[1].y, 60)
        ]
        for name, (cutoff, train, test) in product(backtests.ARIMA_RUNS, folds):
            row = results.pop((name, site, cutoff))
            is_raw = name == "raw_seasonal"
            values = np.exp(train.y) if is_raw else train.y
            mean_fn, d, *arma_args = build_run_spec(name, row.params)
            errors = (values - mean_fn(train)).to_numpy()
            predicted = (
                mean_fn(test)
                + textbook.arima_forecast(errors, d, *arma_args, len(test))[0]
            )
            expected = compute_error_metrics(
                np.exp(test.y.to_numpy()),
                np.array(predicted if is_raw else np.exp(predicted)),
            )
            assert row[3:5] == (len(train), len(test))
            assert_allclose(row[6:], expected, rtol=1e-5)

            def loglik(params, name=name, values=values, train=train):
                mean_fn, d, *arma_args = build_run_spec(name, params)
                return textbook.arma_loglik(
                    np.diff(values - mean_fn(train), d), *arma_args
                )

            if cutoff == folds[0][0]:
                assert_local_maximum(loglik, row.params)
    assert not results


def test_order_scores_match_random_walk_after_rerun(spark, awkward_dir, tmp_path):
    for _ in range(2):
        backtests.arima_order_search(
            spark, awkward_dir, str(tmp_path), max_order=(0, 1, 0)
        )
    stored = collect_by_key(
        spark.read.parquet(f"{tmp_path}/order_scores").where("d = 1"),
        "site_id",
        "cutoff_date",
    )
    for site, days in load_weather_days(awkward_dir, "y", "damp").items():
        for cutoff, train, test in split_folds(days):
            if len(test) and is_fittable(train.y, 60):
                (slope,), *_ = np.linalg.lstsq(
                    np.diff(train.damp)[:, None], np.diff(train.y)
                )
                predicted = train.y.iloc[-1] + slope * (
                    test.damp.to_numpy() - train.damp.iloc[-1]
                )
                assert_allclose(
                    stored.pop((site, cutoff))[2:5],
                    compute_error_metrics(np.exp(test.y.to_numpy()), np.exp(predicted)),
                )
    assert not stored


def test_arima_order_search(spark, awkward_dir):
    results = to_pandas_groups(
        backtests.arima_order_search(spark, awkward_dir), "site_id", "place"
    )
    for site, days in load_weather_days(awkward_dir, "y", "damp").items():
        days, zero_padding = days.assign(rain=0.0), ([1, 2, 2], 0)
        folds = [
            (train, test)
            for _, train, test in split_folds(days)
            if len(test) and is_fittable(train.y, 60)
        ]
        if not folds:
            continue
        rows = results.pop(site)
        assert (
            list(rows.place) == list(range(1, 37))
            and len(rows[["p", "d", "q"]].drop_duplicates()) == 36
        )
        assert (
            set(rows.n_folds) == {len(folds)} and rows.mean_mape.is_monotonic_increasing
        )
        # A pure AR likelihood is unimodal, so refitting each fold from scratch at a tight tolerance must agree.
        for row in rows[(rows.q == 0) & (rows.d > 0)].itertuples():
            mapes = []
            for train, test in folds:
                fit = ArimaFit(
                    ArimaOrder(row.p, row.d, 0),
                    train.y.to_numpy(),
                    np.r_[train.damp, test.damp][None],
                )
                mapes.append(
                    compute_error_metrics(
                        np.exp(test.y.to_numpy()), np.exp(fit.forecast()[0])
                    )[2]
                )
                if (row.p, row.d) == (1, 1):
                    assert_local_maximum(
                        lambda params, train=train: daily_loglik(
                            train, np.insert(params, *zero_padding)
                        ),
                        fit.estimates,
                    )
                    assert_allclose(
                        fit.forecast(),
                        daily_forecast(
                            train, test, np.insert(fit.estimates, *zero_padding)
                        ),
                    )
            assert_allclose(row.mean_mape, np.mean(mapes), rtol=0.01)
    assert not results


@pytest.mark.parametrize("d", [0, 1, 2])
def test_forecast_matches_reference_for_each_differencing_order(d):
    values = np.random.default_rng(d).normal(size=80).cumsum()
    fit = ArimaFit(ArimaOrder(2, d, 1), values, np.empty((0, 90)))
    ar1, ar2, ma1, sigma2 = fit.estimates
    expected = textbook.arima_forecast(values, d, [1, -ar1, -ar2], [1, ma1], sigma2, 10)
    assert_allclose(fit.forecast(), expected, atol=1e-7)


def build_lagged_design(
    values: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.arange(order, len(values))
    return (
        np.column_stack(
            [np.ones(len(idx)), *(values[idx - lag] for lag in range(1, order + 1))]
        ),
        values[idx],
    )


def test_autoregression_fit(spark, data_dir):
    series = to_pandas_groups(
        run_sql(f"WITH {series_sql.DAILY_SERIES} FROM series", data_dir),
        "site_id",
        "obs_date",
    )
    fits = {
        site: textbook.ols(*build_lagged_design(rows.x.to_numpy(), 4))
        for site, rows in series.items()
        if len(rows) >= 30
    }
    results = to_pandas_groups(
        modelling.autoregression_fit(spark, data_dir), "site_id", "term"
    )
    assert results.keys() == {site for site, fit in fits.items() if fit}
    for site, rows in results.items():
        rows = rows.set_index("term").loc[["const", "ar1", "ar2", "ar3", "ar4"]]
        estimates, std_errors, rss = fits[site]
        p_values = [math.erfc(abs(z) / math.sqrt(2)) for z in estimates / std_errors]
        expected = [estimates, std_errors, estimates / std_errors, p_values]
        assert_allclose(
            [rows.estimate, rows.std_error, rows.z, rows.p_value], expected, atol=1e-8
        )
        assert_allclose(
            rows[["n_obs", "sigma2"]],
            [[len(series[site]) - 4, rss / (len(series[site]) - 9)]] * 5,
        )


def test_backtest_autoregression(spark, data_dir):
    results = collect_by_key(
        modelling.backtest_autoregression(spark, data_dir),
        "site_id",
        "cutoff_date",
        "p",
    )
    daily_means = to_pandas_groups(
        run_sql(f"WITH {series_sql.NON_NULL_DAILY_MEANS} FROM valued", data_dir),
        "site_id",
        "obs_date",
    )
    for site, days in daily_means.items():
        for cutoff, train, test in split_folds(days):
            calendar = pd.date_range(days.obs_date.min(), cutoff).date
            history = (
                train.set_index("obs_date").x.reindex(calendar).interpolate().to_numpy()
            )
            for order in (1, 2, 3):
                row = results.pop((site, cutoff, order))
                expected = [None] * 3
                if (
                    len(test)
                    and len(history) >= 30
                    and (fit := textbook.ols(*build_lagged_design(history, order)))
                ):
                    extended = list(history)
                    for _ in range(5):
                        extended.append(fit[0] @ [1, *extended[: -order - 1 : -1]])
                    predicted = [
                        extended[len(history) - 1 + (day - cutoff).days]
                        for day in test.obs_date
                    ]
                    expected = compute_error_metrics(
                        test.x.to_numpy(), np.array(predicted)
                    )
                assert [row.n_test, row.mae, row.rmse, row.mape] == pytest.approx(
                    [len(test), *expected], abs=1e-7
                )
    assert not results
