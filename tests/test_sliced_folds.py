"""Tests for models that slice walk-forward folds from a single copy of each series."""

from datetime import date

import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from chronopanel.models.additive import WEEKLY, AdditiveSpec
from chronopanel.models.arima import Arima
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.validation import (
    FORECAST_COLUMNS,
    predict_folds,
    predict_test_rows,
)
from chronopanel.operators.splits import WalkForward
from chronopanel.plans.series import SITE_DAYS, SITE_FOLDS
from tests.comparison import collect_by_key

# The test windows of adjacent folds overlap, and the first fold has too few training rows to fit.
SCHEDULE = WalkForward(date(2015, 1, 20), step=25, horizon=30)


@pytest.fixture(scope="module")
def days(spark):
    """Build twelve series of different lengths, with gaps. Site 0 is constant, and site 1 has one null value."""
    site = F.col("id") % 12
    day = F.floor(F.col("id") / 12).cast("int")
    x = F.sin(F.col("id") / 31) + 3
    y = F.when(site == 0, 1.0).when(
        (site != 1) | (day != 60), 2 * x + F.sin(day / 9) + F.sin(F.col("id") ** 2)
    )
    df = spark.range(1200).filter((day < 100 - 2 * site) & (day % 17 != site))
    return df.select(
        site.alias("site_id"),
        F.date_add(F.lit(date(2015, 1, 1)), day).alias("obs_date"),
        x.alias("x"),
        y.alias("y"),
        F.when(day % 10 == 0, F.array(F.lit("market day"))).alias("holiday_names"),
    )


def assert_sliced_forecasts_match(df, model, monkeypatch) -> None:
    folds_df = SCHEDULE.tested_folds(df, SITE_DAYS)
    expected = collect_by_key(
        predict_test_rows(folds_df, SITE_FOLDS, "y", model), *SITE_FOLDS.index
    )
    monkeypatch.delattr(WalkForward, "tested_folds")
    actual = collect_by_key(
        predict_folds(df, SITE_DAYS, "y", model, SCHEDULE), *SITE_FOLDS.index
    )
    assert len(actual) > 400 and actual.keys() == expected.keys()
    assert all(
        actual[key].asDict().keys() == expected[key].asDict().keys() for key in actual
    )
    for column in FORECAST_COLUMNS:
        assert_allclose(
            [actual[key][column] for key in actual],
            [expected[key][column] for key in actual],
            rtol=1e-6,
        )


def test_arima_predicts_folds_without_replicating_series(days, monkeypatch):
    assert_sliced_forecasts_match(days, Arima(ArimaOrder(1, 1, 1), ("x",)), monkeypatch)


def test_additive_model_predicts_folds_without_replicating_series(days, monkeypatch):
    model = AdditiveSpec(
        seasons=(WEEKLY,), holidays="holiday_names", regressors=("x",), min_rows=30
    )
    assert_sliced_forecasts_match(days, model, monkeypatch)
