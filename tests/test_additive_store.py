"""Tests that persisted additive models forecast synthetic series in a new session using only new data."""

from datetime import date, timedelta

import numpy as np
import pytest
from numpy.testing import assert_allclose

from chronopanel.jobs import outlooks
from chronopanel.models.additive import AdditiveSpec, AdditiveModels
from chronopanel.models.additive_series import Seasonality
from chronopanel.models.additive_store import StoredAdditiveModels
from chronopanel.plans.series import FIRST_CUTOFF, SITE_WEEKS
from chronopanel.sources.tables import DAILY_READINGS
from tests import awkward_network as network
from tests.comparison import to_pandas_groups
from tests.test_outlooks import write_synthetic_network


def test_settings_round_trip_and_incomplete_table_is_rejected(spark, tmp_path):
    spec = AdditiveSpec(
        3,
        0.5,
        "flag",
        (date(2012, 2, 29),),
        0.2,
        (Seasonality("lunar", 29.5, 2),),
        "days",
        ("a",),
        "events",
    )
    stored = StoredAdditiveModels(
        AdditiveModels(spec, SITE_WEEKS, spark.range(2)), FIRST_CUTOFF, ("a",)
    )
    for _ in range(2):
        reloaded = stored.write(f"{tmp_path}/models")
    assert (
        reloaded.models.model,
        reloaded.models.panel,
        reloaded.models.table.count(),
    ) == (spec, SITE_WEEKS, 2)
    assert (reloaded.train_end, reloaded.logged) == (FIRST_CUTOFF, ("a",))
    stored.models.stored(f"{tmp_path}/models")
    with pytest.raises(ValueError, match="no complete table"):
        StoredAdditiveModels.read(spark, f"{tmp_path}/models")


def test_new_session_predicts_without_history_or_refitting(
    spark, awkward_dir, tmp_path, monkeypatch
):
    days = np.arange(905)
    log_y_true = 3 + days / 2000 + 0.5 * np.sin(2 * np.pi * days / 7)
    values = np.exp(log_y_true[:900] + np.random.default_rng(0).normal(0, 0.01, 900))
    # Site 1 doubles after the training cutoff, which must not leak into its model. Site 2 closes before the cutoff.
    values_by_site = {
        1: values * (1 + (days[:900] >= 840)),
        2: np.where(days[:900] < 800, values, np.nan),
        3: values[-90:],
    }
    data_dirs = {}
    for name, start in (("whole", 0), ("new", -60)):
        (tmp_path / name).mkdir()
        columns = {site: {"pm_centre": y[start:]} for site, y in values_by_site.items()}
        data_dirs[name] = write_synthetic_network(tmp_path / name, awkward_dir, columns)
    outlooks.store_additive_models(spark, data_dirs["whole"], str(tmp_path))

    monkeypatch.delattr(AdditiveSpec, "fit")
    forecast_df = outlooks.stored_additive_forecast(
        spark.newSession(), data_dirs["new"], str(tmp_path), horizon=5
    )
    results = to_pandas_groups(forecast_df, "site_id", "obs_date")
    assert {site: list(rows.step) for site, rows in results.items()} == {
        1: [0] * 60 + [*range(1, 6)],
        2: [*range(1, 6)],
    }
    assert results[2].obs_date[0] == network.END_DATE - timedelta(99)
    assert_allclose(results[1].actual, np.r_[2 * values[840:], [np.nan] * 5])
    assert_allclose(
        np.log(np.r_[results[1].yhat, results[2].yhat]),
        np.r_[log_y_true[840:], log_y_true[800:805]],
        atol=0.02,
    )
    assert_allclose(
        results[1][["trend", "yearly", "weekly", "holidays"]].sum(axis=1),
        np.log(results[1].yhat),
    )
    assert_allclose(
        np.log(results[2].yhat_upper / results[2].yhat), 1.2816 * 0.01, rtol=0.1
    )
    assert spark.read.parquet(
        f"{tmp_path}/stored_additive/sites_without_model"
    ).collect() == [(3,)]


def test_stored_regressor_effects_apply_to_supplied_weather(
    spark, awkward_dir, tmp_path
):
    rng = np.random.default_rng(1)
    humidity = rng.uniform(40, 90, 900)
    columns = {
        "pm_centre": humidity * np.exp(rng.normal(0, 0.01, 900)),
        "humidity": humidity,
    }
    job_args = (
        spark,
        write_synthetic_network(tmp_path, awkward_dir, {1: columns}),
        str(tmp_path),
    )
    weather_rows = [
        {"site_id": 1, "obs_date": network.END_DATE + timedelta(1), "humidity": 50.0}
    ]
    network.write_rows(tmp_path / "weather", DAILY_READINGS, weather_rows)
    outlooks.store_additive_models(
        *job_args, regressors=("humidity",), logged=("pm_centre", "humidity")
    )
    forecast_df = outlooks.stored_additive_forecast(
        *job_args, horizon=2, weather_path=f"{tmp_path}/weather"
    )
    rows = to_pandas_groups(forecast_df, "site_id", "obs_date")[1]
    assert list(rows.weather_source[-2:]) == ["supplied", "calendar_day"]
    assert_allclose(
        rows.yhat, [*humidity[840:], 50, humidity[[-364, -729]].mean()], rtol=0.02
    )


@pytest.mark.parametrize(
    "job", [outlooks.stored_additive_forecast, outlooks.expected_weather]
)
def test_empty_readings_produce_no_forecasts(spark, awkward_dir, tmp_path, job):
    assert job(spark, write_synthetic_network(tmp_path, awkward_dir, {})).count() == 0
