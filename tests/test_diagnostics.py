"""Tests for the diagnostics that SQL cannot express, checked against reference implementations."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from chronopanel import Panel
from chronopanel.jobs import reports
from chronopanel.operators import stationarity
from chronopanel.plans import (
    diagnostics,
    evaluation,
    preparation,
    profiling,
    series_sql,
)
from chronopanel.plans.series import WEATHER
from tests import textbook
from tests.awkward_network import ORDINARY, STUCK
from tests.comparison import to_pandas_groups, collect_by_key, run_sql

# Monthly international airline passengers in thousands, 1949 to 1960 (Box and Jenkins, series G).
AIRLINE_PASSENGERS = """
    112 118 132 129 121 135 148 148 136 119 104 118
    115 126 141 135 125 149 170 170 158 133 114 140
    145 150 178 163 172 178 199 199 184 162 146 166
    171 180 193 181 183 218 230 242 209 191 172 194
    196 196 236 235 229 243 264 272 237 211 180 201
    204 188 235 227 234 264 302 293 259 229 203 229
    242 233 267 269 270 315 364 347 312 274 237 278
    284 277 317 313 318 374 413 405 355 306 271 306
    315 301 356 348 355 422 465 467 404 347 305 336
    340 318 362 348 363 435 491 505 404 359 310 337
    360 342 406 396 420 472 548 559 463 407 362 405
    417 391 419 461 472 535 622 606 508 461 390 432
"""


def load_values_by_key(
    with_clause: str,
    table: str,
    data_dir: str,
    keys,
    order_col: str,
    value_col: str = "x",
) -> dict:
    series = to_pandas_groups(
        run_sql(f"WITH {with_clause} SELECT * FROM {table}", data_dir), keys, order_col
    )
    return {key: rows[value_col].to_numpy() for key, rows in series.items()}


@pytest.fixture
def daily(data_dir):
    return load_values_by_key(
        series_sql.DAILY_SERIES, "series", data_dir, "site_id", "obs_date"
    )


@pytest.fixture
def monthly(data_dir):
    return load_values_by_key(
        series_sql.MONTHLY_SERIES, "months", data_dir, "route_name", "month_text"
    )


@pytest.fixture
def errors(data_dir):
    one_day_ahead = "scored WHERE lead_days = 1"
    return load_values_by_key(
        series_sql.SCORED_FORECASTS,
        one_day_ahead,
        data_dir,
        ["site_id", "model"],
        "target_date",
        "error",
    )


def varies(values: np.ndarray) -> bool:
    return np.ptp(values) > 1e-9


def test_adf_matches_known_result_for_airline_series(spark):
    rows = [
        ("airline", month, float(count))
        for month, count in enumerate(AIRLINE_PASSENGERS.split())
    ]
    series_df = spark.createDataFrame(rows, "name string, month int, passengers double")
    result = stationarity.adf(
        series_df, Panel(("name",), "month"), "passengers"
    ).first()
    assert (result.used_lag, result.n_obs) == (13, 130)
    assert_allclose(
        [result.statistic, result.p_value, result.aic],
        [0.8153688792, 0.9918802434, 996.6929308],
        1e-9,
    )
    assert_allclose(
        [result.crit_1, result.crit_5, result.crit_10],
        [-3.4816817173, -2.8840418343, -2.5787700592],
        1e-9,
    )


@pytest.mark.parametrize(
    ("statistic", "p_value"),
    [
        (-3.7843994631, 0.0030710232),
        (-10.3198298061, 3.0294e-18),
        (-27.07, 0),
        (2.75, 1),
    ],
)
def test_mackinnon_p_value_matches_known_values(statistic, p_value):
    assert_allclose(stationarity.mackinnon_p_value(statistic), p_value, rtol=1e-4)


def test_adf_test(spark, data_dir, monthly):
    results = collect_by_key(diagnostics.adf_test(spark, data_dir), "route_name")
    assert results.keys() == monthly.keys()
    for route, values in monthly.items():
        row = results[route]
        expected = textbook.adf_by_aic(values) if len(values) >= 24 else None
        assert row.n == len(values)
        if expected is None:
            assert set(row[2:]) == {None}
        else:
            assert_allclose([row.used_lag, row.statistic, row.aic], expected, atol=1e-7)


def test_adf_trend_test(spark, data_dir, monthly):
    results = collect_by_key(diagnostics.adf_trend_test(spark, data_dir), "route_name")
    assert results.keys() == monthly.keys()
    for route, values in monthly.items():
        row = results[route]
        lags = max(lag for lag in range(len(values)) if lag**3 <= len(values) - 1)
        expected = (
            textbook.dickey_fuller(values, lags, lags + 1, with_trend=True)
            if len(values) >= 12
            else None
        )
        assert (row.n, row.used_lag) == (len(values), lags)
        if expected is None:
            assert row.statistic is None and row.p_value is None
        else:
            assert_allclose(row.statistic, expected[0], atol=1e-7)
            assert 0.01 <= row.p_value <= 0.99
            assert (row.p_value < 0.05) == (row.statistic < -3.5) or abs(
                row.statistic + 3.5
            ) < 0.1


def test_partial_autocorrelation(spark, data_dir, daily):
    results = to_pandas_groups(
        diagnostics.partial_autocorrelation(spark, data_dir), "site_id", "lag_no"
    )
    diffs = {
        site: np.diff(values)
        for site, values in daily.items()
        if len(values) > 4 and varies(np.diff(values))
    }
    assert results.keys() == diffs.keys()
    for site, values in diffs.items():
        lags = min(50, len(values) // 2 - 1)
        assert list(results[site].lag_no) == list(range(1, lags + 1))
        assert_allclose(results[site].acf, textbook.acf(values, lags)[1:], atol=1e-9)
        assert_allclose(results[site].pacf, textbook.pacf(values, lags), atol=1e-9)
        assert_allclose(results[site].band, 1.96 / math.sqrt(len(values)))


def test_stl_decomposition(spark, data_dir, monthly):
    results = to_pandas_groups(
        diagnostics.stl_decomposition(spark, data_dir), "route_name", "month_text"
    )
    assert results.keys() == {
        route for route, values in monthly.items() if len(values) > 24
    }
    for route, components in results.items():
        trend, seasonal = textbook.stl(monthly[route], period=12, trend_span=19)
        assert_allclose(
            [components.trend, components.seasonal],
            [trend, seasonal],
            atol=1e-3 * monthly[route].std() + 1e-9,
        )
        assert_allclose(
            components.trend + components.seasonal + components.remainder,
            monthly[route],
            atol=1e-9,
        )
        assert list(components.seasonal[12:]) == list(components.seasonal[:-12])


def test_pearson_test(spark, data_dir):
    avg_exprs = series_sql.averages(["pm_centre", *WEATHER], skip_faults=True)
    sql = f"SELECT site_id, obs_date, {avg_exprs} FROM daily_readings WHERE obs_date IS NOT NULL GROUP BY 1, 2"
    daily_means = to_pandas_groups(run_sql(sql, data_dir), "site_id", "obs_date")
    results = collect_by_key(
        diagnostics.pearson_test(spark, data_dir), "site_id", "measure"
    )
    assert results.keys() == {
        (site, measure) for site in daily_means for measure in WEATHER
    }
    for (site, measure), row in results.items():
        x, y = daily_means[site][["pm_centre", measure]].dropna().to_numpy().T
        assert row.n == len(x)
        if len(x) < 3 or not varies(x) or not varies(y):
            assert (row.r, row.t_ratio, row.p_value) == (None, None, None)
        else:
            r = np.corrcoef(x, y)[0, 1]
            t = r * math.sqrt((len(x) - 2) / (1 - r * r))
            p_value = textbook.student_t_two_sided_pvalue(t, len(x) - 2)
            assert_allclose(
                [row.r, row.t_ratio, row.p_value], [r, t, p_value], atol=1e-8
            )


def test_series_analysis_report(spark, data_dir, daily):
    results = collect_by_key(reports.series_analysis_report(spark, data_dir), "site_id")
    observed = load_values_by_key(
        series_sql.NON_NULL_DAILY_MEANS, "valued", data_dir, "site_id", "obs_date"
    )
    assert results.keys() == daily.keys()
    for site, values in daily.items():
        row = results[site]
        status = (
            "too_short" if len(values) < 102 else "ok" if varies(values) else "constant"
        )
        assert (row.n, row.n_filled, row.status) == (
            len(values),
            len(values) - len(observed[site]),
            status,
        )
        if status != "ok":
            assert set(row[4:]) == {None}
            continue
        assert_allclose(
            [row.acf, row.pacf],
            [textbook.acf(values, 50)[1:], textbook.pacf(values, 50)],
            atol=1e-8,
        )
        assert_allclose(
            [row.last_mean, row.last_std],
            [values[-4:].mean(), values[-4:].std(ddof=1)],
            atol=1e-8,
        )
        lag, statistic, _ = textbook.adf_by_aic(values) or (None, None, None)
        assert (row.adf_lag, row.adf_statistic) == (
            lag,
            pytest.approx(statistic, abs=1e-7),
        )


def test_stationarity_review(spark, data_dir):
    columns = ", ".join(
        f"{series_sql.finite_or_null(name)} AS {name}"
        for name in ("pm_centre", "temperature")
    )
    sql = f"WITH {series_sql.DATED_READINGS} SELECT site_id, obs_date::TIMESTAMP AS day, {columns} FROM dated"
    expected = {
        (site, measure, grain): observed.resample(rule).mean().interpolate().to_numpy()
        for site, readings in to_pandas_groups(
            run_sql(sql, data_dir), "site_id", "day"
        ).items()
        for measure in ("pm_centre", "temperature")
        if len(observed := readings.set_index("day")[measure].dropna())
        for grain, rule in {"day": "D", "week": "W-MON", "month": "ME"}.items()
    }
    results = collect_by_key(
        reports.stationarity_review(spark, data_dir), "site_id", "measure", "grain"
    )
    assert results.keys() == expected.keys()
    for key, values in expected.items():
        row = results[key]
        status = (
            "too_short" if len(values) < 12 else "ok" if varies(values) else "constant"
        )
        assert (row.n, row.status) == (len(values), status)
        assert row.used_lag**3 <= row.n - 1 < (row.used_lag + 1) ** 3
        if status != "ok":
            assert (row.acf_1, row.adf_statistic) == (None, None)
            continue
        statistic, _ = textbook.dickey_fuller(
            values, row.used_lag, row.used_lag + 1, with_trend=True
        ) or (None, None)
        assert (row.acf_1, row.adf_statistic) == pytest.approx(
            (textbook.acf(values, 1)[1], statistic), abs=1e-7
        )


def test_weekly_identification_report(spark, awkward_dir, tmp_path):
    weekly = load_values_by_key(
        series_sql.WEEKLY_SERIES, "series", awkward_dir, "site_id", "obs_date"
    )
    results = collect_by_key(
        reports.weekly_identification_report(spark, awkward_dir, str(tmp_path)),
        "site_id",
    )
    acf_df = spark.read.parquet(
        str(tmp_path / "weekly_identification/change_autocorrelations")
    )
    assert {site: row.n for site, row in results.items()} == {
        site: len(values) for site, values in weekly.items()
    }
    assert results[STUCK][2:] == (None, None, None) and None not in results[ORDINARY]
    _, statistic, _ = textbook.adf_by_aic(weekly[ORDINARY])
    assert_allclose(
        results[ORDINARY].adf_p_value, stationarity.mackinnon_p_value(statistic)
    )
    assert_allclose(
        to_pandas_groups(acf_df, "site_id", "lag_no")[ORDINARY].acf,
        textbook.acf(np.diff(weekly[ORDINARY]), 50),
    )


def test_ljung_box_and_arch_tests(spark, data_dir, errors):
    ljung_box_rows = collect_by_key(
        evaluation.ljung_box_test(spark, data_dir), "site_id", "model"
    )
    arch_rows = collect_by_key(
        evaluation.arch_test(spark, data_dir), "site_id", "model"
    )
    assert ljung_box_rows.keys() == arch_rows.keys() == errors.keys()
    for key, values in errors.items():
        lags = math.ceil(math.log(len(values)))
        assert (ljung_box_rows[key].n, ljung_box_rows[key].n_lags) == (
            len(values),
            lags,
        )
        cases = [
            (ljung_box_rows[key], textbook.ljung_box, lags),
            (arch_rows[key], textbook.arch, 1),
        ]
        for row, statistic_fn, dof in cases:
            if len(values) < 4 or not varies(values):
                assert (row.statistic, row.p_value) == (None, None)
            else:
                expected = statistic_fn(values), textbook.chi_squared_sf(
                    statistic_fn(values), dof
                )
                assert_allclose([row.statistic, row.p_value], expected, atol=1e-7)


def test_residual_quantiles(spark, data_dir, errors):
    results = to_pandas_groups(
        evaluation.residual_quantiles(spark, data_dir), ["site_id", "model"], "place"
    )
    assert results.keys() == {
        key for key, values in errors.items() if len(values) >= 4 and varies(values)
    }
    for key, qq_points in results.items():
        values, ranks = errors[key], np.arange(1, len(errors[key]) + 1)
        assert list(qq_points.place) == list(ranks)
        assert_allclose(
            qq_points.sample_quantile,
            np.sort(values - values.mean()) / values.std(ddof=1),
            atol=1e-9,
        )
        assert_allclose(
            qq_points.normal_quantile,
            [NormalDist().inv_cdf(r / (len(values) + 1)) for r in ranks],
            atol=1e-9,
        )


def test_yeo_johnson_transform(spark, data_dir):
    def transform(x, power):
        exponent = np.where(x >= 0, power, 2 - power)
        return np.sign(x) * ((1 + np.abs(x)) ** exponent - 1) / exponent

    def loglik(x, power):
        return (power - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x))) - len(
            x
        ) / 2 * np.log(transform(x, power).var())

    observed = load_values_by_key(
        series_sql.NON_NULL_DAILY_MEANS, "valued", data_dir, "site_id", "obs_date"
    )
    results = to_pandas_groups(
        preparation.yeo_johnson_transform(spark, data_dir), "site_id", "obs_date"
    )
    assert results.keys() == observed.keys()
    for site, values in observed.items():
        rows = results[site]
        assert_allclose(rows.pm_centre, values)
        if len(set(values.round(9))) < 3:
            assert rows.best_lambda.isna().all() and rows.transformed.isna().all()
            continue
        (best,) = rows.best_lambda.unique()
        candidates = [
            power
            for power in (best - 1e-4, best + 1e-4, *np.arange(-2.95, 5, 0.1))
            if -3 <= power <= 5
        ]
        assert loglik(values, best) >= max(
            loglik(values, power) for power in candidates
        )
        assert_allclose(rows.transformed, transform(values, best), atol=1e-9)


def test_seasonal_bootstrap_band(spark, data_dir):
    sql = f"WITH {series_sql.NON_NULL_DAILY_MEANS} SELECT *, year(obs_date) AS y, month(obs_date) AS m FROM valued"
    months = to_pandas_groups(run_sql(sql, data_dir), ["site_id", "y", "m"], "obs_date")
    bands = collect_by_key(
        profiling.seasonal_bootstrap_band(spark, data_dir),
        "site_id",
        "obs_year",
        "obs_month",
    )
    assert bands.keys() == months.keys()
    assert bands == collect_by_key(
        profiling.seasonal_bootstrap_band(spark, data_dir),
        "site_id",
        "obs_year",
        "obs_month",
    )
    rng, is_close = np.random.default_rng(1), []
    for key, row in bands.items():
        values = months[key].x.to_numpy()
        assert (row.n_days, row.mean) == (len(values), pytest.approx(values.mean()))
        assert (
            values.min() - 1e-9 <= row.band_low <= row.band_high <= values.max() + 1e-9
        )
        percentiles = np.percentile(
            rng.choice(values, (10_000, len(values))).mean(axis=1), [1, 5, 95, 99]
        )
        bounds = percentiles + [-1e-9, 1e-9, -1e-9, 1e-9]
        is_close.append(
            bounds[0] <= row.band_low <= bounds[1]
            and bounds[2] <= row.band_high <= bounds[3]
        )
    assert np.mean(is_close) >= 0.98


def test_approximate_profile(spark, data_dir):
    measures = ["pm_centre", "humidity", "temperature", "wind_speed"]
    finite_cte = f"usable AS (FROM ({series_sql.unpivot_query('hourly_readings', 'site_id', measures)}) WHERE isfinite(x))"
    expected = load_values_by_key(
        finite_cte, "usable", data_dir, ["site_id", "measure"], "x"
    )
    results = collect_by_key(
        profiling.approximate_profile(spark, data_dir), "site_id", "measure"
    )
    assert results.keys() == expected.keys()
    for key, values in expected.items():
        row = results[key]
        n = len(values)
        n_distinct = pd.Series(values).nunique()
        assert (row.n, row.min_value, row.max_value) == (n, values[0], values[-1])
        assert abs(row.approx_distinct - n_distinct) <= max(0.05 * n_distinct, 2)
        for probability, quantile in zip(
            (0.25, 0.5, 0.75, 0.95), (row.p25, row.p50, row.p75, row.p95)
        ):
            assert (values < quantile).sum() <= (probability + 0.01) * n + 1
            assert (values <= quantile).sum() >= (probability - 0.01) * n - 1
