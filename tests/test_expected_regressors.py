"""Tests for forecasting regressors from their own history, checked against hand-computed values."""

from datetime import date, timedelta

import pytest

from chronopanel.operators.future_regressors import with_expected_regressors
from chronopanel.plans.series import SITE_DAYS
from chronopanel.session import create_small_dataframe

SCHEMA = "site_id bigint, obs_date date, y double, x double"


def test_forecast_decays_to_seasonal_mean(spark):
    def make_rows(site, history, future_days):
        days = {day: (1.0, x) for day, x in history.items()} | dict.fromkeys(
            future_days, (None, 999.0)
        )
        return [
            (site, date(2015, 1, 1) + timedelta(day), *values)
            for day, values in days.items()
        ]

    rows = [
        # Anomalies of -2, -2, 2 and 2 give an AR(1) coefficient of 1/3. The decay also applies over missing days.
        *make_rows(1, {0: 8.0, 1: 8.0, 2: 12.0, 3: 12.0}, [4, 6]),
        # Negatively autocorrelated anomalies do not carry over into the forecast.
        *make_rows(2, {0: 8.0, 1: 12.0, 2: 8.0, 3: 12.0}, [4]),
        # Seasonal windows wrap around the year boundary in both directions. Empty windows use the overall mean.
        *make_rows(3, {-364: 4.0, -180: 30.0, -3: 2.0}, [-1, 3, 90]),
        *make_rows(4, {0: 5.0, 1: 5.0, 2: None}, [3]),
        *make_rows(5, {0: None}, [1]),
    ]
    actual = sorted(
        with_expected_regressors(
            create_small_dataframe(spark, rows, SCHEMA), SITE_DAYS, "y", ["x"]
        ).collect()
    )
    assert [row for row in actual if row.y] == [row for row in rows if row[2]]
    assert [row.x for row in actual if not row.y] == pytest.approx(
        [10 + 2 / 3, 10 + 2 / 27, 10, 3, 3, 12, 5, None]
    )


def test_all_regressors_share_one_shuffle(spark):
    df = create_small_dataframe(
        spark, [(1, date(2015, 1, 1), 1.0, 1.0)], SCHEMA
    ).selectExpr("*", "x + 1 AS z")
    plan = (
        with_expected_regressors(df, SITE_DAYS, "y", ["x", "z"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
    with pytest.raises(ValueError, match="half a year"):
        with_expected_regressors(df, SITE_DAYS, "y", ["x"], reach=183)
