"""Tests for the additive (trend, seasonality, holiday) model against a reference solver and known synthetic effects."""

import shutil
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from chronopanel import Panel
from chronopanel.jobs import backtests, effects, forecasts
from chronopanel.models.additive import AdditiveSpec
from chronopanel.plans import features_sql, modelling
from chronopanel.sources.tables import DAILY_READINGS
from tests import textbook
from tests.awkward_network import write_rows
from tests.comparison import to_pandas_groups, collect_by_key, run_sql
from tests.test_arima import split_folds, is_fittable, compute_error_metrics


def site_days(
    data_dir: str, value_expr: str = "avg(pm_centre)", filter_expr: str = "true"
) -> dict:
    sql = f"""
        SELECT *, obs_date - DATE '1970-01-01' AS day
        FROM (
            SELECT site_id, obs_date, {value_expr} AS x
            FROM daily_readings WHERE isfinite(pm_centre) AND {filter_expr} GROUP BY ALL
        ) JOIN ({features_sql.HOLIDAY_FEATURES}) USING (site_id, obs_date)"""
    return to_pandas_groups(run_sql(sql, data_dir), "site_id", "obs_date")


def reference_components(
    train: pd.DataFrame,
    test: pd.DataFrame,
    n_changepoints: int,
    changepoint_prior_scale: float,
) -> np.ndarray:
    days = train.day.to_numpy()
    knots = textbook.evenly_spaced_knots(days, n_changepoints)
    predict = textbook.fit_additive_map(
        days, train.x.to_numpy(), train.holiday_names, knots, changepoint_prior_scale
    )
    return np.array(predict(test.day.to_numpy(), test.holiday_names))


def test_recovers_synthetic_effects(spark):
    rng = np.random.default_rng(1)
    days = np.arange(1500)
    wind = rng.normal(0, 1, 1500)
    is_holiday = days % 100 == 0
    is_closed = days % 90 == 7
    trend = 100 + 0.05 * days - 0.1 * np.maximum(days - 700, 0)
    y_true = (
        trend * (1 - 0.1 * wind - 0.3 * is_closed)
        + 8 * np.sin(2 * np.pi * days / 7)
        + 20 * is_holiday
    )
    rows = pd.DataFrame(
        {
            "name": "planted",
            "day": [date(2010, 1, 1) + timedelta(int(day)) for day in days],
            "y": np.where(days < 1400, y_true + rng.normal(0, 1, 1500), None),
            "wind": wind,
            "feasts": [["feast"] * bool(flag) for flag in is_holiday],
            "closures": [["closed"] * bool(flag) for flag in is_closed],
            "bends": days == 700,
        }
    )
    schema = "name string, day date, y double, wind double, feasts array<string>, closures array<string>, bends boolean"
    series_df = spark.createDataFrame(rows.to_dict("records"), schema)
    spec = AdditiveSpec(
        changepoint_flag="bends",
        holidays="feasts",
        regressors=("wind",),
        events="closures",
        allow_drift=True,
    )
    models = spec.fit(series_df, Panel(("name",), "day"), "y")
    terms = (
        models.contributions(series_df)
        .toPandas()
        .pivot(index="day", columns="term", values="contribution")
    )
    assert_allclose(
        terms.sum(axis=1), models.explain(series_df).orderBy("day").toPandas().yhat
    )
    assert_allclose(terms.closed, np.where(is_closed, -0.3 * trend, np.nan), atol=1.5)
    assert_allclose(terms.wind, -0.1 * wind * trend, atol=1.5)

    (changepoint,), (holiday,) = (
        models.changepoints().collect(),
        models.holiday_effects().collect(),
    )
    assert (changepoint.changepoint_date, changepoint.is_given) == (rows.day[700], True)
    assert_allclose(
        [changepoint.slope_before, changepoint.slope_change, holiday.effect],
        [0.05, -0.1, 20],
        rtol=0.05,
    )
    future = to_pandas_groups(models.explain(series_df), "name", "day")["planted"][
        1400:
    ]
    assert_allclose(future.yhat, y_true[1400:], atol=1.0)
    assert (future.yhat_upper - future.yhat_lower).is_monotonic_increasing


def test_additive_holdout_forecast(spark, data_dir):
    days = site_days(data_dir)
    results = to_pandas_groups(
        forecasts.additive_holdout_forecast(spark, data_dir), "site_id", "obs_date"
    )
    assert results.keys() == {
        site for site, rows in days.items() if is_fittable(rows.x[:-15], 730)
    }
    for site, rows in results.items():
        train, test = days[site][:-15], days[site][-15:]
        expected = reference_components(train, days[site], 20, 0.05).sum(axis=0)
        assert list(rows.obs_date) == list(test.obs_date)
        assert_allclose(
            [rows.actual, rows.yhat],
            [test.x, expected[-15:]],
            atol=0.002 * train.x.std(),
        )
        half_width = 1.281552 * np.std(train.x - expected[:-15])
        assert_allclose(
            [rows.yhat - rows.yhat_lower, rows.yhat_upper - rows.yhat],
            half_width,
            rtol=0.001,
        )


def test_forecast_components(spark, data_dir):
    days = site_days(data_dir)
    results = to_pandas_groups(
        forecasts.forecast_components(spark, data_dir), "site_id", "obs_date"
    )
    assert results.keys() == {
        site for site, rows in days.items() if is_fittable(rows.x, 730)
    }
    for site, rows in results.items():
        components = [rows.trend, rows.yearly, rows.weekly, rows.holidays]
        assert_allclose(
            components,
            reference_components(days[site], days[site], 20, 0.05),
            atol=0.005 * days[site].x.std(),
        )
        totals = [days[site].x, sum(components[1:]), sum(components)]
        assert_allclose(
            [rows.actual, rows.additive_terms, rows.yhat], totals, atol=1e-9
        )
        assert rows.weekly.nunique() == 7
        assert list(rows.holidays != 0) == [
            len(names) > 0 for names in days[site].holiday_names
        ]


def test_backtest_additive(spark, data_dir):
    results = collect_by_key(
        backtests.backtest_additive(spark, data_dir), "site_id", "test_start"
    )
    for site, days in site_days(
        data_dir, "ln(avg(pm_centre))", "pm_centre > 0"
    ).items():
        for cutoff, train, test in split_folds(days):
            row = results.pop((site, cutoff))
            assert (row.test_end, row.n, row.n_test) == (
                cutoff + timedelta(5),
                len(train),
                len(test),
            )
            if not len(test) or not is_fittable(train.x, 730):
                assert set(row[5:]) == {None}
                continue
            expected = reference_components(train, test, 30, 0.5).sum(axis=0)
            assert_allclose(row.predictions, expected, atol=0.005 * train.x.std())
            assert_allclose(
                [row.mae, row.rmse, row.mape],
                compute_error_metrics(
                    np.exp(test.x.to_numpy()), np.exp(row.predictions)
                ),
            )
    assert not results


def test_trend_changepoints(spark, data_dir):
    days = site_days(data_dir)
    steps = run_sql(
        "FROM interventions WHERE lower(trim(effect_kind)) = 'step' AND start_date IS NOT NULL",
        data_dir,
    )
    results = to_pandas_groups(
        modelling.trend_changepoints(spark, data_dir), "site_id", "changepoint_date"
    )
    assert results.keys() == {
        site for site, rows in days.items() if is_fittable(rows.x, 730)
    }
    for site, rows in results.items():
        observed_days, values = days[site].day.to_numpy(), days[site].x.to_numpy()
        start_days = {
            (step["start_date"] - date(1970, 1, 1)).days
            for step in steps.to_pylist()
            if step["site_id"] == site
        }
        explicit_knots = sorted(
            start
            for start in start_days
            if observed_days[0] < start < observed_days[-1]
        )
        knots = (
            np.array(explicit_knots)
            if explicit_knots
            else textbook.evenly_spaced_knots(observed_days, 10)
        )
        assert [(day - date(1970, 1, 1)).days for day in rows.changepoint_date] == list(
            knots
        )
        assert set(rows.is_given) == {bool(explicit_knots)}
        trend, *_ = textbook.fit_additive_map(
            observed_days, values, [[]] * len(observed_days), knots, 0.05
        )(knots, [[]] * len(knots))
        assert_allclose(rows.trend, trend, atol=0.005 * values.std())
        slope_after = (rows.slope_before + rows.slope_change)[:-1]
        assert_allclose(slope_after, rows.slope_before[1:], atol=1e-10)
        assert_allclose(slope_after, np.diff(rows.trend) / np.diff(knots), atol=1e-10)


@pytest.mark.parametrize(
    ("grain", "rule"), [("day", "D"), ("week", "W-MON"), ("month", "ME")]
)
def test_outlook_extrapolates_trend_and_seasonality(
    spark, awkward_dir, tmp_path, grain, rule
):
    dates = pd.date_range("2011-11-01", "2016-12-31")
    steps = np.arange(len(dates))
    y_true = pd.Series(
        50 + steps / 100 + 10 * np.sin(2 * np.pi * steps / 365.25), dates
    )
    history = y_true[:"2015-11-30"]
    noisy_history = history + np.random.default_rng(2).normal(0, 0.5, len(history))
    shutil.copytree(awkward_dir, tmp_path, dirs_exist_ok=True)
    rows = [
        {"site_id": 404, "obs_date": day.date(), "pm_centre": value}
        for day, value in noisy_history.items()
    ]
    write_rows(tmp_path / "daily_readings.parquet", DAILY_READINGS, rows)

    outlook = to_pandas_groups(
        forecasts.additive_outlook(spark, str(tmp_path), grain=grain, periods=6),
        "site_id",
        "step",
    )[404]
    expected = y_true["2015-12-01":].resample(rule).mean()[:6]
    assert list(outlook.obs_date) == list(expected.index.date)
    assert_allclose(outlook.yhat, expected, atol=0.3)


def test_weather_and_interventions_improve_holdout_forecast(spark, data_dir):
    baseline = forecasts.additive_holdout_forecast(spark, data_dir).toPandas()
    with_regressors = forecasts.additive_regressor_forecast(spark, data_dir).toPandas()
    joined = baseline.merge(
        with_regressors,
        on=["site_id", "obs_date"],
        suffixes=("_plain", ""),
        validate="1:1",
    )
    assert len(joined) == len(baseline) == len(with_regressors)
    assert_allclose(
        joined.yhat,
        joined.trend * (1 + joined.multiplicative_terms) + joined.additive_terms,
    )
    assert ((joined.yhat_lower < joined.yhat) & (joined.yhat < joined.yhat_upper)).all()
    assert (joined.actual - joined.yhat).abs().mean() < (
        joined.actual - joined.yhat_plain
    ).abs().mean()


def test_holiday_contributions(spark, awkward_dir):
    results = to_pandas_groups(
        effects.holiday_contributions(spark, awkward_dir, horizon=130),
        "site_id",
        "holiday_date",
    )
    ((site, rows),) = results.items()
    days = site_days(awkward_dir)[site]
    expected_holidays = days.explode("holiday_names").dropna(subset="holiday_names")
    past = rows[~rows.is_future]
    assert set(zip(past.holiday_date, past.holiday_name)) == set(
        zip(expected_holidays.obs_date, expected_holidays.holiday_names)
    )
    assert (rows.is_future == (rows.holiday_date > days.obs_date.max())).all()

    expected = reference_components(
        days, days.set_index("obs_date").loc[past.holiday_date], 20, 0.05
    )
    assert_allclose(
        [past.holidays, past.yhat],
        [expected[-1], expected.sum(axis=0)],
        atol=0.01 * days.x.std(),
    )
    # Two of the three holidays always fall on the same date, so they split that date's effect equally.
    assert_allclose(
        rows.effect,
        rows.holidays / np.where(rows.holiday_name == "Labour", 1, 2),
        rtol=1e-6,
    )


def test_terms_sum_to_components_and_trend_interval_widens(spark, awkward_dir):
    terms = effects.term_contributions(spark, awkward_dir).toPandas()
    totals = (
        forecasts.forecast_components(spark, awkward_dir)
        .orderBy("site_id", "obs_date")
        .toPandas()
    )
    by_kind = terms[~terms.is_future].pivot_table(
        "contribution", ["site_id", "obs_date"], "kind", "sum", fill_value=0
    )
    expected = [totals.holidays, totals.yearly + totals.weekly, totals.trend]
    assert_allclose(by_kind[["holiday", "season", "trend"]].T, expected, atol=1e-6)
    trend = (
        terms[terms.kind == "trend"]
        .sort_values("obs_date")
        .eval("width = upper - lower")
    )
    assert (trend.width[~trend.is_future] == 0).all() and trend.groupby(
        "site_id"
    ).width.is_monotonic_increasing.all()
    assert set(trend.groupby("site_id").is_future.sum()) == {15}
