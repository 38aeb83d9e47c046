"""Unit tests for column functions and operators, covering options and edge cases that no query exercises."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from chronopanel import DAY, MONTH, WEEK, Panel
from chronopanel.functions import dates, values
from chronopanel.operators import profile, residuals, splits, transform
from chronopanel.operators.autocorrelation import correlogram
from chronopanel.operators.correlation import (
    correlation_significance,
    cross_correlation,
)
from chronopanel.operators.decompose import with_centred_trend
from chronopanel.operators.gaps import densify, fill_gaps, interpolate
from chronopanel.operators.rollup import rollup
from chronopanel.operators.scoring import format_score_label
from tests import textbook
from tests.comparison import to_pandas_groups, collect_by_key

PANEL = Panel(("name",), "day")
START_DATE = date(2015, 1, 1)
VALUES_WITH_GAPS = [None, 1.0, None, None, 4.0, None]


def daily(spark, **series):
    rows = [
        (name, START_DATE + timedelta(i), x)
        for name, xs in series.items()
        for i, x in enumerate(xs)
    ]
    return spark.createDataFrame(rows, "name string, day date, x double")


def collect_ordered(df, column="x"):
    return [
        row.result
        for row in df.withColumn("result", values.as_column(column))
        .orderBy("name", "day")
        .collect()
    ]


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_panel_requires_keys():
    with pytest.raises(ValueError):
        Panel((), "day")


@pytest.mark.parametrize(
    ("grain", "ends"),
    [
        (DAY, [date(1969, 12, 30), date(1969, 12, 31)]),
        (WEEK, [date(1970, 1, 5), date(1970, 1, 12)]),
        (MONTH, [date(1969, 12, 31), date(1970, 1, 31)]),
    ],
)
def test_grains_work_across_unix_epoch(spark, grain, ends):
    day = F.lit(date(1969, 12, 30))
    assert evaluate(spark, grain.period_end(day), grain.shift(day, 1)) == ends


def test_parses_date_strings(spark):
    date_strings = ["1/2/2010", "01/02/2010", "30/02/2010", "2010"]
    assert (
        evaluate(spark, *[dates.parse_date(F.lit(text)) for text in date_strings])
        == [date(2010, 2, 1)] * 2 + [None] * 2
    )
    assert evaluate(
        spark, dates.split_date(F.lit("2010-02-03")), dates.split_date(F.lit("2010-x"))
    ) == [
        (2010, 2, 3),
        (2010, None, None),
    ]


def test_week_numbers_map_to_sundays(spark):
    weeks = [
        dates.week_to_date(F.lit(year), F.lit(week))
        for year, week in [(2010, 1), (2010, 53), (2013, 1)]
    ]
    assert evaluate(spark, *weeks) == [
        date(2010, 1, 10),
        date(2011, 1, 9),
        date(2013, 1, 13),
    ]


def test_iso_weeks_end_on_sunday(spark):
    df = spark.range(0, 5000, 3).select(
        F.date_add(F.lit(date(2008, 1, 1)), F.col("id").cast("int")).alias("day")
    )
    for day, sunday in df.select(
        "day", dates.iso_week_end(dates.iso_year("day"), F.weekofyear("day"))
    ).collect():
        assert sunday == date.fromisocalendar(*day.isocalendar()[:2], 7)


def test_weekday_label_optionally_maps_weekend_to_friday(spark):
    sunday = F.lit(date(2015, 11, 1))
    labels = dates.weekday_label(sunday), dates.weekday_label(sunday, fold_weekend=True)
    assert evaluate(spark, *labels) == ["07. Sunday", "05. Friday"]


def test_value_functions(spark):
    flags = [
        values.presence_flag(F.lit(x).cast("double"))
        for x in (0.1, 0, -1, None, math.nan)
    ]
    assert evaluate(spark, *flags) == [1, 0, 0, 0, 0]
    assert evaluate(
        spark, values.shifted_sqrt(F.lit(-1), 50), values.shifted_sqrt(F.lit(-51), 50)
    ) == [7, None]
    assert evaluate(
        spark, values.inverse_offset_log(values.offset_log(F.lit(3), 1), 1)
    ) == [pytest.approx(3)]
    transformed = [
        values.yeo_johnson(F.lit(x), F.lit(power))
        for x, power in [(3, 0), (-3, 2), (3, 0.5), (-3, 1)]
    ]
    assert evaluate(spark, *transformed) == pytest.approx(
        [math.log(4), -math.log(4), 2, -3]
    )


def test_score_labels_round_half_to_even(spark):
    scores_df = spark.createDataFrame(
        [(12.5, 31.125), (13.5, None)], "mae double, mape double"
    )
    assert [row[0] for row in scores_df.select(format_score_label()).collect()] == [
        "MAE:12 MAPE:31.12",
        "MAE:14 MAPE:n/a",
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.floats(-1e3, 1e3), min_size=1, max_size=12),
        min_size=1,
        max_size=25,
    )
)
def test_interpolation_matches_pandas(spark, series):
    series_by_name = {f"s{i:02d}": xs for i, xs in enumerate(series)}
    actual = collect_ordered(interpolate(daily(spark, **series_by_name), PANEL, ["x"]))
    expected = np.concatenate(
        [pd.Series(xs, dtype=float).interpolate() for xs in series]
    )
    assert_allclose(np.array(actual, dtype=float), expected, atol=1e-9)


def test_gap_filling_at_series_boundaries(spark):
    df = daily(spark, a=VALUES_WITH_GAPS)
    assert collect_ordered(interpolate(df, PANEL, ["x"], hold_start=True)) == [
        1,
        1,
        2,
        3,
        4,
        4,
    ]
    assert collect_ordered(fill_gaps(df, PANEL, "x")) == [1, 2, 3, 4]
    with_end_df = df.withColumn("end", F.lit(START_DATE + timedelta(6)))
    assert collect_ordered(fill_gaps(with_end_df, PANEL, "x", through="end")) == [
        1,
        2,
        3,
        4,
        4,
        4,
    ]


def test_monthly_series_are_densified_by_month(spark):
    monthly_df = spark.createDataFrame(
        [("a", date(2015, 12, 31)), ("a", date(2016, 3, 31))], "name string, day date"
    )
    dense_df = densify(monthly_df, Panel(("name",), "day", MONTH))
    assert collect_ordered(dense_df.where("is_added"), "day") == [
        date(2016, 1, 31),
        date(2016, 2, 29),
    ]


def test_relative_change_and_rolling_mean_with_nulls(spark):
    df = daily(spark, a=VALUES_WITH_GAPS)
    assert collect_ordered(df, transform.relative_change("x", PANEL.forward)) == [
        None,
        None,
        0,
        0,
        3,
        0,
    ]
    assert (
        collect_ordered(df, transform.rolling_mean("x", PANEL.forward, 2)) == [None] * 6
    )


@pytest.mark.parametrize(
    ("stages", "expected"),
    [
        ({}, [0, 1, None, 7]),
        ({"zeros_are_missing": True}, [None, 1, None, 7]),
        ({"fill_missing": True}, [0, 1, 4, 7]),
        ({"log": True}, [0, math.log(2), None, math.log(8)]),
        ({"detrend": True, "lag": 2}, [None, None, None, 6]),
        ({"smooth": True}, [None, 0.5, None, None]),
        ({"fill_missing": True, "smooth": True, "smoothing_rows": 3}, [5 / 3, 4]),
    ],
)
def test_transform_stages_can_be_enabled_independently(spark, stages, expected):
    transformed_df = transform.transform_series(
        daily(spark, a=[0.0, 1.0, None, 7.0]), PANEL, "x", **stages
    )
    assert collect_ordered(transformed_df) == pytest.approx(expected)


def test_invalid_arguments_fail_fast(spark):
    df = daily(spark, a=[1.0])
    with pytest.raises(ValueError, match="accumulation_rows"):
        transform.transform_series(df, PANEL, "x", accumulate=True)
    with pytest.raises(ValueError, match="median"):
        rollup(df, ["name"], {"x": "median"})
    with pytest.raises(ValueError):
        splits.WalkForward(START_DATE, step=0)


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 2), (0, -2), (-2, None), (1, 3), (-9, 9)]
)
def test_slice_series_matches_python_slicing(spark, start, stop):
    series = {"a": [1.0, 2.0, 3.0, 4.0, 5.0], "b": [6.0]}
    sliced_df = splits.slice_series(daily(spark, **series), PANEL, start, stop)
    assert (
        collect_ordered(sliced_df) == series["a"][start:stop] + series["b"][start:stop]
    )


def test_split_by_fraction_avoids_floating_point_error(spark):
    assert (
        collect_ordered(
            daily(spark, a=[0.0] * 90), splits.split_by_fraction(PANEL, 0.7)
        ).count("train")
        == 63
    )


def test_folds_support_end_date_and_row_based_horizon(spark):
    df = daily(spark, a=[0.0, 1.0, 2.0, None, 4.0, 5.0, 6.0, 7.0]).dropna()
    schedule = splits.WalkForward(
        START_DATE + timedelta(2), step=2, horizon=2, end=START_DATE + timedelta(4)
    )
    assert collect_ordered(schedule.folds(df, PANEL).where("split = 'test'")) == [4]
    assert collect_ordered(
        schedule.folds(df, PANEL, test_by_rows=True).where("split = 'test'")
    ) == [2, 4]


@pytest.mark.parametrize(
    ("step", "horizon", "end"), [(1, 1, None), (2, 7, None), (5, 2, 21), (3, 3, 0)]
)
def test_walk_forward_methods_match_reference_row_counts(spark, step, horizon, end):
    observed_days = {"a": [0, 1, 2, 5, 6, 7, 30, 31], "b": [12], "c": [0, 3]}
    values = {
        name: [float(day) if day in days else None for day in range(32)]
        for name, days in observed_days.items()
    }
    df = daily(spark, **values).dropna()
    schedule = splits.WalkForward(
        START_DATE + timedelta(3),
        step,
        horizon,
        end if end is None else START_DATE + timedelta(end),
    )
    expected = {
        (name, START_DATE + timedelta(cutoff)): (
            sum(day <= cutoff for day in days),
            sum(0 < day - cutoff <= horizon for day in days),
        )
        for name, days in observed_days.items()
        for cutoff in range(3, min(days[-1], 99 if end is None else end), step)
    }

    def count_splits(folds_df):
        counts_df = folds_df.groupBy("name", "cutoff_date").agg(
            *(F.count_if(F.col("split") == s) for s in ("train", "test"))
        )
        return {row[:2]: row[2:] for row in counts_df.collect()}

    assert {
        row[:2]: row[2:4] for row in schedule.sizes(df, PANEL).collect()
    } == expected
    assert count_splits(schedule.folds(df, PANEL)) == {
        fold: n for fold, n in expected.items() if any(n)
    }
    assert count_splits(schedule.tested_folds(df, PANEL)) == {
        fold: n for fold, n in expected.items() if n[1]
    }
    assert count_splits(schedule.test_rows(df, PANEL)) == {
        fold: (0, n[1]) for fold, n in expected.items() if n[1]
    }


@pytest.mark.parametrize("period", [2, 3, 4, 12, 17])
def test_outlier_affects_only_trend_windows_containing_it(spark, period):
    linear_trend = [50.3 + i for i in range(60)]
    df = daily(spark, a=[1e12, *linear_trend[1:]], b=[3.4e38, *linear_trend[1:]])
    half_window = period // 2
    rows = with_centred_trend(df, PANEL, "x", period).collect()
    assert all(
        (row.trend is None) == (not half_window <= row.pos < 60 - half_window)
        for row in rows
    )
    assert all(
        abs(row.trend - linear_trend[row.pos]) < 1e-10
        for row in rows
        if half_window < row.pos < 60 - half_window
    )


def test_profile_handles_degenerate_columns(spark):
    rows = [
        (1.0, 0.1, None, 0.0),
        (2.0, 0.1, math.nan, -0.0),
        (4.0, 0.1, math.inf, 5.0),
        (10.0, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "plain double, flat double, empty double, signed double"
    )
    result = collect_by_key(profile.exact_profile(df, df.columns), "measure")
    assert (result["plain"].p25, result["plain"].p50, result["plain"].p75) == (
        1.75,
        3,
        5.5,
    )
    assert (result["flat"].std, result["flat"].skewness, result["flat"].kurtosis) == (
        0,
        None,
        None,
    )
    assert result["empty"][1:] == (0, 4, 0, 0, *[None] * 11)
    assert (
        result["signed"].n_distinct,
        result["signed"].n_zero,
        result["signed"].kurtosis,
    ) == (2, 2, None)
    assert profile.exact_profile(df.limit(0), df.columns).where("n = 0").count() == 4
    assert evaluate(spark, profile.duplicate_row_count(df.union(df.limit(3)))) == [3]


def test_perfect_correlation_has_null_t_statistic(spark):
    df = daily(spark, a=[1.0, 2.0, 4.0]).withColumn("y", F.col("x") * -3)
    assert correlation_significance(df, PANEL, "x", "y").first()[1:] == (
        3,
        pytest.approx(-1),
        None,
        0,
    )


def test_cross_correlation_peaks_at_known_lag(spark):
    df = daily(spark, a=np.random.default_rng(0).normal(size=303).tolist())
    lagged_df = df.withColumn("echo", F.lag("x", 3).over(PANEL.forward))
    correlations = cross_correlation(lagged_df, PANEL, "echo", "x").toPandas()
    assert list(correlations.lag_no) == list(range(-30, 31))
    assert correlations.lag_no[correlations.correlation.idxmax()] == 3


def test_decimal_series_are_analysed_as_doubles(spark):
    df = daily(spark, a=[1.5, 4.0, 2.25, 8.0, 3.0])
    decimal_df = df.withColumn("x", F.col("x").cast("decimal(9, 2)"))
    assert (
        correlogram(decimal_df, PANEL, "x").collect()
        == correlogram(df, PANEL, "x").collect()
    )


def test_arch_test_with_multiple_lags(spark):
    noise = np.random.default_rng(0).normal(size=100)
    squares = noise**2
    *_, rss = textbook.ols(
        np.column_stack([np.ones(98), squares[1:-1], squares[:-2]]), squares[2:]
    )
    statistic = 98 - rss / squares[2:].var()
    results = collect_by_key(
        residuals.arch(
            daily(spark, a=noise.tolist(), b=[1.0, -1.0] * 9), PANEL, "x", lags=2
        ),
        "name",
    )
    assert_allclose(
        [results["a"].statistic, results["a"].p_value],
        [statistic, math.exp(-statistic / 2)],
    )
    assert results["b"][1:] == (18, None, None, None)


def test_correlogram_and_ljung_box_options(spark):
    noise = np.random.default_rng(0).normal(size=100)
    df = daily(spark, a=noise.tolist())
    acf = textbook.acf(noise, 20)
    adjusted = to_pandas_groups(
        correlogram(df, PANEL, "x", adjusted=True), "name", "lag_no"
    )["a"]
    assert_allclose(adjusted.acf, acf * 100 / (100 - np.arange(21)))
    statistic = residuals.ljung_box(df, PANEL, "x", lags=20).first().statistic
    assert_allclose(
        statistic, 100 * 102 * np.sum(acf[1:] ** 2 / (100 - np.arange(1, 21)))
    )
