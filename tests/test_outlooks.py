"""Test stored models, future weather, interventions and period backtests against dense-matrix Gaussian references."""

import math
import shutil
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from chronopanel.jobs import backtests, effects, forecasts, outlooks
from chronopanel.models import arima_series, arma_likelihood
from chronopanel.models.arima import Arima
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.arima_store import StoredArimaModels, fit_model_table
from chronopanel.operators.future_regressors import with_usual_regressors
from chronopanel.operators.gaps import append_future_periods
from chronopanel.plans import series_sql
from chronopanel.plans.series import FIRST_CUTOFF, SITE_DAYS, non_null_daily_means
from chronopanel.session import create_small_dataframe
from chronopanel.sources.storage import materialize
from chronopanel.sources.tables import DAILY_READINGS, INTERVENTIONS
from tests import awkward_network as network
from tests import textbook
from tests.comparison import assert_same_rows, to_pandas_groups, collect_by_key, run_sql
from tests.test_arima import (
    assert_local_maximum,
    daily_forecast,
    is_fittable,
    compute_error_metrics,
    seasonal,
    load_weather_days,
)


def write_synthetic_network(folder, awkward_dir, columns_by_site: dict) -> str:
    """Write each site's columns as daily readings ending on `network.END_DATE`, and copy the lookup tables."""
    rows = [
        {"site_id": site, "obs_date": network.END_DATE - timedelta(days_back), **values}
        for site, columns in columns_by_site.items()
        for days_back, values in enumerate(
            reversed(pd.DataFrame(columns).to_dict("records"))
        )
    ]
    network.write_rows(folder / "daily_readings.parquet", DAILY_READINGS, rows)
    for table in ("sites", "holiday_dates"):
        shutil.copy(f"{awkward_dir}/{table}.parquet", folder)
    return str(folder)


def test_arima_filter_applies_fixed_parameters_without_optimising(monkeypatch):
    monkeypatch.delattr(arima_series, "climb")
    values, regressor = np.random.default_rng(0).normal(size=(2, 100)).cumsum(axis=1)
    order = ArimaOrder(1, 1, 1, seasonal_p=1, period=4)
    params = np.array([2.0, 0.5, -0.3, 0.4, 1.5])
    arima_filter = arima_series.ArimaFilter(
        order, (values + 2 * regressor)[:90], regressor[None], params
    )
    model = np.convolve([1, -0.5], seasonal(-0.4, 4)), [1, -0.3], 1.5
    innovations, std_errors = textbook.arma_innovations(np.diff(values[:90]), *model)
    assert_allclose(
        np.array(arima_filter.one_step_errors())[:, 1:],
        [innovations * std_errors, std_errors],
        atol=1e-9,
    )
    means, std_errors = textbook.arima_forecast(values[:90], 1, *model, 10)
    assert_allclose(
        arima_filter.forecast(), [means + 2 * regressor[90:], std_errors], atol=1e-9
    )


def test_new_session_forecasts_from_stored_models_without_refitting(
    spark, awkward_dir, tmp_path
):
    train_df = DAILY_READINGS.read(spark, awkward_dir).where(
        f"obs_date <= '{FIRST_CUTOFF}'"
    )
    train_df.write.parquet(DAILY_READINGS.path(str(tmp_path)))
    stored_models = collect_by_key(
        outlooks.store_arima_models(spark, str(tmp_path), str(tmp_path)), "site_id"
    )
    forecast_df = outlooks.forecast_from_stored_models(
        spark.newSession(), awkward_dir, str(tmp_path)
    )
    assert_same_rows(
        outlooks.stored_model_forecast(spark, awkward_dir).drop("params"),
        forecast_df.drop("params"),
    )

    results = to_pandas_groups(forecast_df, "site_id", "obs_date")
    for site, days in load_weather_days(awkward_dir, "y").items():
        y = days.y.to_numpy()
        n_train = sum(days.obs_date <= FIRST_CUTOFF)
        if not is_fittable(y[:n_train], 60):
            continue
        rows, (ar1, ma1, ma2, sigma2) = results.pop(site), stored_models[site].params
        model, steps = ([1, -ar1], [1, ma1, ma2], sigma2), range(1, 16)
        assert all(list(params) == stored_models[site].params for params in rows.params)
        assert list(rows.obs_date) == [
            *days.obs_date[n_train:],
            *(days.obs_date.max() + timedelta(n) for n in steps),
        ]
        assert list(rows.step) == [0] * (len(y) - n_train) + [*steps]
        innovations, std_errors = np.array(
            textbook.arma_innovations(np.diff(y), *model)
        )[:, n_train - 1 :]
        means, forecast_std_errors = textbook.arima_forecast(y, 1, *model, 15)
        assert_allclose(
            rows.expected,
            np.r_[y[n_train:] - innovations * std_errors, means],
            atol=1e-6,
        )
        assert_allclose(
            rows.std_error, np.r_[std_errors, forecast_std_errors], atol=1e-6
        )
        assert_allclose(
            rows.residual, np.r_[innovations * std_errors, [np.nan] * 15], atol=1e-6
        )
        assert_allclose(
            rows.yhat_upper, np.exp(rows.expected + 0.67449 * rows.std_error), rtol=1e-5
        )
    assert not results
    sites_without_model = dict(
        spark.read.parquet(f"{tmp_path}/stored_arima/sites_without_model").collect()
    )
    untrained_sites = dict.fromkeys(
        [network.UNDATED, network.DEAD, network.LATE], "no_training_values"
    )
    assert sites_without_model == {
        network.STUCK: "constant",
        network.ONE_DAY: "too_short",
        **untrained_sites,
    }


def test_model_table_supports_mixed_arima_orders(spark, awkward_dir):
    orders = {
        network.ORDINARY: ArimaOrder(2, 0, 0, trend="ct"),
        network.NO_COUNTRY: ArimaOrder(0, 1, 1, 1, 1, 0, 7),
    }
    df = materialize(
        append_future_periods(
            non_null_daily_means(DAILY_READINGS.read(spark, awkward_dir)), SITE_DAYS, 3
        )
    )
    fit_args = [
        (Arima(order), df.where(f"site_id = {site}"), SITE_DAYS, "pm_centre")
        for site, order in orders.items()
    ]
    first_df, second_df = (
        fit_model_table(*args, network.END_DATE) for args in fit_args
    )
    forecast_df = (
        StoredArimaModels(first_df.union(second_df), SITE_DAYS)
        .follow(df, "pm_centre")
        .select("expected", "upper")
    )
    expected = [
        row
        for args in fit_args
        for row in Arima.predict(*args).select("yhat", "yhat_upper").collect()
    ]
    assert_allclose(sorted(forecast_df.collect()), sorted(expected))


def test_model_is_stale_after_variance_or_level_shift(spark, awkward_dir, tmp_path):
    noise = np.random.default_rng(1).normal(0, 0.1, 600)
    is_new = np.arange(600) >= 540
    log_values = {1: noise, 2: noise * (1 + 2 * is_new), 3: noise + 0.2 * is_new}
    data_dir = write_synthetic_network(
        tmp_path,
        awkward_dir,
        {site: {"pm_centre": np.exp(3 + y)} for site, y in log_values.items()},
    )
    drift_df = outlooks.stored_model_drift(spark, data_dir).select(
        "site_id", "n_new_days", "is_stale"
    )
    assert sorted(drift_df.collect()) == [(1, 60, False), (2, 60, True), (3, 60, True)]


def test_refresh_refits_only_stale_missing_or_expired_models(
    spark, awkward_dir, tmp_path
):
    noise = np.random.default_rng(1).normal(0, 0.1, 600)
    log_values = {
        1: noise,
        2: noise * (1 + 2 * (np.arange(600) >= 540)),
        3: noise[-90:],
        4: noise[-20:],
    }
    data_dir = write_synthetic_network(
        tmp_path,
        awkward_dir,
        {site: {"pm_centre": np.exp(3 + y)} for site, y in log_values.items()},
    )
    job_args = (spark, data_dir, str(tmp_path))
    models_path = f"{tmp_path}/stored_arima/models"
    initial = collect_by_key(
        outlooks.store_arima_models(*job_args, order=(1, 0, 0), trend="c"), "site_id"
    )

    refreshed = collect_by_key(outlooks.refresh_stored_models(*job_args), "site_id")
    expected = {
        2: ("stale", "ok", 2),
        3: ("no_model", "ok", 2),
        4: ("no_model", "too_short", None),
    }
    assert {site: row[1:4] for site, row in refreshed.items()} == expected
    for site in (2, 3):
        y, row = 3 + log_values[site], refreshed[site]
        assert row.train_end == network.END_DATE
        assert_local_maximum(
            lambda params, y=y: textbook.arma_loglik(
                y - params[0], [1, -params[1]], [1], params[2]
            ),
            row.params,
        )

    results = to_pandas_groups(
        outlooks.forecast_from_stored_models(*job_args), "site_id", "obs_date"
    )
    actual = {site: (len(rows), list(rows.params[0])) for site, rows in results.items()}
    assert actual == {
        1: (75, initial[1].params),
        2: (15, refreshed[2].params),
        3: (15, refreshed[3].params),
    }
    assert [
        row.site_id for row in outlooks.refresh_stored_models(*job_args).collect()
    ] == [4]
    assert collect_by_key(
        outlooks.refresh_stored_models(*job_args, max_new_days=59), "site_id"
    )[1][1:4] == ("old", "ok", 3)
    versions_df = spark.read.parquet(models_path).select("site_id", "version")
    assert sorted(versions_df.collect()) == [
        (1, 1),
        (1, 3),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
    ]


def test_failed_fit_does_not_replace_valid_model(spark):
    rows = [(1, 1, [0.1]), (1, 2, [0.2]), (1, 2, [0.2]), (1, 3, None), (2, 1, None)]
    versions_df = create_small_dataframe(
        spark, rows, "site_id bigint, version int, params array<double>"
    )
    latest_models = StoredArimaModels.newest(
        versions_df.selectExpr("*", "date'2015-01-01' AS train_end"), SITE_DAYS
    )
    assert sorted(latest_models.table.drop("train_end").collect()) == [
        (1, 2, [0.2]),
        (2, 1, None),
    ]


def test_stored_models_are_backtested_only_out_of_sample(spark, awkward_dir, tmp_path):
    y = 3 + np.random.default_rng(6).normal(0, 0.1, 300).cumsum()
    job_args = (
        spark,
        write_synthetic_network(tmp_path, awkward_dir, {1: {"pm_centre": np.exp(y)}}),
        str(tmp_path),
    )
    models_df = outlooks.store_arima_models(
        *job_args, order=(1, 1, 0), train_end=FIRST_CUTOFF + timedelta(20)
    )
    ar1, sigma2 = models_df.first().params
    ranking = collect_by_key(outlooks.backtest_stored_models(*job_args), "model")
    means = [
        textbook.arima_forecast(y[:n_train], 1, [1, -ar1], [1], sigma2, 15)[0]
        for n_train in (270, 285)
    ]
    assert ranking["STORED"].n_cases == ranking["REFITTED"].n_cases == 30
    assert_allclose(
        ranking["STORED"][3:5],
        compute_error_metrics(np.exp(y[270:]), np.exp(np.concatenate(means)))[::2],
        rtol=1e-7,
    )
    assert ranking["STORED"].mape != ranking["REFITTED"].mape


def test_future_regressors_are_imputed_only_from_complete_training_rows(spark):
    rows = [
        (1, date(2013, 5, 1), 1.0, 10.0, 1.0),
        (1, date(2014, 5, 1), 1.0, 20.0, 3.0),
        (1, date(2014, 5, 2), 1.0, 999.0, None),
        (1, date(2014, 5, 3), 1.0, 60.0, 5.0),
        (1, date(2015, 5, 1), None, 999.0, 999.0),
        (1, date(2015, 5, 2), None, None, None),
        (2, date(2015, 5, 1), None, 999.0, 999.0),
    ]
    df = create_small_dataframe(
        spark, rows, "site_id bigint, obs_date date, y double, a double, b double"
    )
    actual = sorted(with_usual_regressors(df, SITE_DAYS, "y", ["a", "b"]).collect())
    assert actual[:4] == rows[:4] and [row[3:] for row in actual[4:]] == [
        (15, 2),
        (30, 3),
        (None, None),
    ]


def test_weather_source_backtest_matches_outlook_issued_at_cutoff(
    spark, awkward_dir, tmp_path
):
    rng = np.random.default_rng(7)
    humidity = rng.uniform(40, 90, 900)
    rain = rng.exponential(1, 900)
    pollution = np.exp(np.log(humidity) - 0.1 * rain + rng.normal(0, 0.02, 900))
    columns = pd.DataFrame(
        {"pm_centre": pollution, "humidity": humidity, "precip_cum": rain}
    )
    data_dir = write_synthetic_network(
        tmp_path, awkward_dir, {1: columns, 2: columns[-200:]}
    )
    ranking = collect_by_key(
        outlooks.backtest_weather_sources(spark, data_dir, str(tmp_path)),
        "site_id",
        "model",
    )
    assert len(ranking) == 8 and {row.n_cases for row in ranking.values()} == {60}
    assert all(
        row.mape < 3 if model == "OBSERVED_WEATHER" else row.mape > 15
        for (_, model), row in ranking.items()
    )

    history_df = DAILY_READINGS.read(spark, data_dir).where(
        f"obs_date <= '{FIRST_CUTOFF}'"
    )
    history_df.write.parquet(DAILY_READINGS.path(f"{tmp_path}/past"))
    folds_df = spark.read.parquet(f"{tmp_path}/weather_sources/fold_predictions")
    first_fold_df = folds_df.where(
        f"model = 'USUAL_WEATHER' AND cutoff_date = '{FIRST_CUTOFF}'"
    )
    outlook_df = outlooks.sarimax_weather_outlook(spark, f"{tmp_path}/past")
    backtest_yhat, outlook_yhat = (
        df.orderBy(*SITE_DAYS.index).select("yhat").collect()
        for df in (first_fold_df, outlook_df)
    )
    assert len(outlook_yhat) == 30
    assert_allclose(backtest_yhat, outlook_yhat, rtol=1e-4)

    outlooks.expected_weather(spark, f"{tmp_path}/past", str(tmp_path))
    outlook_df = outlooks.sarimax_weather_outlook(
        spark, f"{tmp_path}/past", weather_path=f"{tmp_path}/expected_weather"
    )
    first_fold_df = folds_df.where(
        f"model = 'EXPECTED_WEATHER' AND cutoff_date = '{FIRST_CUTOFF}'"
    )
    backtest_yhat, outlook_yhat = (
        df.orderBy(*SITE_DAYS.index).select("yhat").collect()
        for df in (first_fold_df, outlook_df)
    )
    assert_allclose(backtest_yhat, outlook_yhat, rtol=1e-4)


@pytest.mark.parametrize(
    "job",
    [
        outlooks.refresh_stored_models,
        outlooks.backtest_stored_models,
        outlooks.backtest_weather_sources,
    ],
)
def test_refresh_and_backtest_jobs_return_no_rows_for_empty_input(
    spark, awkward_dir, tmp_path, job
):
    assert job(spark, write_synthetic_network(tmp_path, awkward_dir, {})).count() == 0


def test_future_weather_uses_first_available_source(spark, awkward_dir, tmp_path):
    rng = np.random.default_rng(2)
    humidity = rng.uniform(40, 90, 803)
    rain = rng.exponential(1, 803)
    pollution = np.exp(np.log(humidity) - 0.1 * rain + rng.normal(0, 0.05, 803))
    pollution[-3:], rain[-2] = np.nan, 999_990
    columns = pd.DataFrame(
        {"pm_centre": pollution, "humidity": humidity, "precip_cum": rain}
    )
    data_dir = write_synthetic_network(
        tmp_path, awkward_dir, {1: columns, 2: columns[-103:]}
    )
    supplied_humidity = [(0, 10.0), (0, 30.0), (1, -5.0), (2, None), (3, 99.0)]
    rows = [
        {"site_id": 1, "obs_date": network.END_DATE + timedelta(n), "humidity": x}
        for n, x in supplied_humidity
    ]
    network.write_rows(
        tmp_path / "weather",
        DAILY_READINGS,
        [{**row, "precip_cum": 0.5} for row in rows],
    )

    job_args = spark, data_dir, str(tmp_path)
    results = to_pandas_groups(
        outlooks.sarimax_weather_outlook(*job_args, weather_path=f"{tmp_path}/weather"),
        "site_id",
        "step",
    )
    first_sources = [
        "reported",
        "calendar_day",
        "supplied",
        "calendar_day",
        "calendar_day",
        "supplied",
    ]
    assert list(results[1].weather_source) == first_sources + ["calendar_day"] * 9
    assert (
        list(results[2].weather_source)
        == ["reported", "site_mean", "reported"] + ["site_mean"] * 12
    )
    assert_allclose(
        results[1].humidity[:3], [humidity[-3], humidity[[-367, -732]].mean(), 20]
    )
    assert_allclose(
        results[2].precip_cum[:3], [rain[-3], rain[-103:-3].mean(), rain[-1]]
    )
    for site, train in load_weather_days(data_dir, "y", "damp", "rain").items():
        rows = results[site].assign(
            damp=np.log(results[site].humidity), rain=results[site].precip_cum
        )
        means, std_errors = daily_forecast(train, rows, rows.params[0])
        assert_allclose(
            [rows.yhat, rows.yhat_lower],
            np.exp([means, means - 0.67449 * std_errors]),
            rtol=1e-5,
        )

    additive_df = outlooks.sarimax_weather_outlook(
        *job_args, model="additive", weather_path=f"{tmp_path}/weather"
    )
    by_step = collect_by_key(additive_df, "step")
    assert len(by_step) == 15 and by_step[6].yhat / by_step[3].yhat == pytest.approx(
        99 / 20, rel=0.1
    )


@pytest.mark.parametrize("model", ["SARIMAX", "ADDITIVE"])
@pytest.mark.parametrize("change", ["humidity=0", "humidity*-1", "precip_cum=nan"])
def test_rejects_scenario_outside_model_domain(spark, tiny_dir, model, change):
    with pytest.raises(ValueError, match="above zero"):
        forecasts.weather_scenario_forecast(
            spark, tiny_dir, model=model, scenarios=(f"odd:{change}",)
        )


def test_selects_best_model_per_site(spark, awkward_dir, tmp_path):
    rng = np.random.default_rng(3)
    days = np.arange(915)
    weekly = 3 + np.sin(2 * np.pi * days / 7)
    random_walk = 3 + rng.normal(0, 0.002, 900).cumsum() + (days[:900] > 830)
    log_values = {
        1: weekly[:900] + rng.normal(0, 0.02, 900),
        2: random_walk,
        3: random_walk[-150:],
        4: random_walk[-20:],
    }
    data_dir = write_synthetic_network(
        tmp_path,
        awkward_dir,
        {site: {"pm_centre": np.exp(y)} for site, y in log_values.items()},
    )
    results = to_pandas_groups(
        outlooks.best_model_forecast(spark, data_dir, str(tmp_path)), "site_id", "step"
    )
    assert {site: set(rows.model) for site, rows in results.items()} == {
        1: {"ADDITIVE"},
        2: {"SARIMA"},
        3: {"SARIMA"},
    }
    assert_allclose(
        np.log([results[1].yhat, results[2].yhat]),
        [weekly[900:], [random_walk[-1]] * 15],
        atol=0.05,
    )
    assert spark.read.parquet(f"{tmp_path}/best_model/unranked_sites").collect() == [
        (4,)
    ]


def test_interventions_are_jointly_estimated_by_generalised_least_squares(
    spark, awkward_dir, tmp_path
):
    rng = np.random.default_rng(4)
    days = np.arange(300)
    design = np.column_stack(
        [rng.normal(4, 0.2, 300), days >= 100, days == 200, days >= 200]
    )
    y = design @ [0.5, -0.3, 0.8, 0.1] + rng.normal(0, 0.05, 300)
    columns = {
        "pm_centre": np.exp(y),
        "humidity": np.exp(design[:, 0]),
        "precip_cum": 0.0,
    }
    data_dir = write_synthetic_network(tmp_path, awkward_dir, {1: columns, 2: columns})
    first_date = date(2015, 3, 7)
    interventions = [
        (-5, "step"),
        (100, " Step"),
        (100, "step"),
        (200, "impulse"),
        (200, "step"),
        (201, "step"),
        (9, "audit"),
    ]
    rows = [
        {"site_id": 1, "start_date": first_date + timedelta(day), "effect_kind": kind}
        for day, kind in interventions
    ]
    network.write_rows(tmp_path / "interventions.parquet", INTERVENTIONS, rows)

    actual = (
        effects.intervention_effects(spark, data_dir)
        .orderBy("start_date", "effect_kind")
        .toPandas()
    )
    assert list(actual.is_estimable) == [False, True, True, True, False]
    assert actual[~actual.is_estimable].iloc[:, 4:].isna().all(axis=None)
    actual = actual[actual.is_estimable]
    humidity_coef, rain_coef, ar1, ma1, ma2, sigma2 = actual.params[1]
    cholesky_factor = np.linalg.cholesky(
        sigma2 * textbook.arma_covariance([1, -ar1], [1, ma1, ma2], 299)
    )
    whitened_x, whitened_y = (
        np.linalg.solve(cholesky_factor, np.diff(array, axis=0))
        for array in (design, y)
    )
    assert_allclose(
        [humidity_coef, *actual.estimate, rain_coef],
        [*np.linalg.lstsq(whitened_x, whitened_y)[0], 0],
        atol=1e-6,
    )
    assert_allclose(
        actual.std_error,
        np.sqrt(np.linalg.inv(whitened_x.T @ whitened_x).diagonal())[1:],
        rtol=1e-5,
    )
    assert_allclose(
        actual.p_value,
        [math.erfc(abs(z) / 2**0.5) for z in actual.estimate / actual.std_error],
        atol=1e-12,
    )
    assert_allclose(np.log1p(actual.effect_pct / 100), [-0.3, 0.8, 0.1], atol=0.12)


def test_filtered_and_tabulated_likelihoods_match_with_many_regressors(monkeypatch):
    columns = np.random.default_rng(5).normal(size=(40, 300))
    polynomials = np.array([[1, -0.5]]), np.array([[1, 0.3]])
    filtered = arma_likelihood.ArmaLikelihood(columns).profile(*polynomials)
    monkeypatch.setattr(arma_likelihood, "_MAX_TABULATED", 40)
    for actual, expected in zip(
        filtered, arma_likelihood.ArmaLikelihood(columns).profile(*polynomials)
    ):
        assert_allclose(actual, expected, atol=1e-9)


def test_weekly_and_monthly_backtests_fill_gaps_per_fold(spark, awkward_dir):
    results = collect_by_key(
        backtests.backtest_weeks_months(spark, awkward_dir),
        "site_id",
        "freq",
        "test_start",
    )
    sites = to_pandas_groups(
        run_sql(f"WITH {series_sql.NON_NULL_DAILY_MEANS} FROM valued", awkward_dir),
        "site_id",
        "obs_date",
    )
    for frequency, rule, season in (("week", "W-MON", 4), ("month", "ME", 12)):
        period_ends = pd.date_range("2014-01-01", periods=150, freq=rule)
        for site, days in sites.items():
            resampled = (
                days.x.set_axis(pd.to_datetime(days.obs_date)).resample(rule).mean()
            )
            for cutoff, test_end in zip(period_ends[::15], period_ends[5::15]):
                train, test = (
                    resampled[:cutoff].interpolate().to_numpy(),
                    resampled[cutoff:test_end][1:].to_numpy(),
                )
                if not is_fittable(train, 30) or np.isnan(test).all():
                    continue
                row = results.pop((site, frequency, cutoff.date()))
                is_observed = ~np.isnan(test)
                assert (row.test_end, row.n_train, row.n_test) == (
                    test_end.date(),
                    len(train),
                    is_observed.sum(),
                )

                def build_model(params, season=season):
                    return (
                        np.convolve([1, -params[0]], seasonal(-params[2], season)),
                        [1, params[1]],
                        params[3],
                    )

                means, _ = textbook.arima_forecast(
                    train, 1, *build_model(row.params), len(test)
                )
                assert_allclose(
                    row[-3:],
                    compute_error_metrics(test[is_observed], means[is_observed]),
                    rtol=1e-3,
                )
                if site == network.NO_COUNTRY:
                    assert_local_maximum(
                        lambda params, y=train: textbook.arma_loglik(
                            np.diff(y), *build_model(params)
                        ),
                        row.params,
                    )
    assert not results


def test_monthly_additive_backtest_is_idempotent(spark, awkward_dir, tmp_path):
    for name in ("additive", "Prophet"):
        folds = backtests.backtest_periods(
            spark, awkward_dir, str(tmp_path), frequency="month", model=name
        ).collect()
    stored_df = spark.read.parquet(f"{tmp_path}/period_folds/freq=month/model=ADDITIVE")
    assert stored_df.count() == sum(fold.n_test for fold in folds) > 0
    assert all(fold.mape < 10 for fold in folds if fold.site_id == network.ORDINARY)
