"""Test queries on small synthetic datasets against hand-computed results or known simulated effects."""

import math
import shutil
from datetime import date, timedelta

import numpy as np
import pytest
from numpy.testing import assert_allclose

from chronopanel import cli
from chronopanel.jobs import exports, forecasts, reports
from chronopanel.plans import (
    diagnostics,
    evaluation,
    features,
    preparation,
    profiling,
    readings,
)
from chronopanel.sources.tables import (
    DAILY_READINGS,
    HOLIDAY_DATES,
    HOURLY_READINGS,
    INTERVENTIONS,
    ISSUED_FORECASTS,
    MONTHLY_COUNTS,
    SITES,
    UPLOAD_LINES,
)
from chronopanel.streaming.readings import stream_sliding_bands
from tests.awkward_network import write_rows
from tests.comparison import to_pandas_groups, collect_by_key

START_DATE = date(2010, 1, 4)


def write_daily_table(directory, **columns) -> str:
    records = (dict(zip(columns, values)) for values in zip(*columns.values()))
    rows = [
        {"site_id": 1, "obs_date": START_DATE + timedelta(i), **record}
        for i, record in enumerate(records)
    ]
    write_rows(directory / "daily_readings.parquet", DAILY_READINGS, rows)
    return str(directory)


def write_hourly_table(directory, records: list[tuple[int, int, float]]) -> str:
    """Write hourly readings from (site ID, day offset from START_DATE, pollution value) tuples."""
    dated_records = (
        (site, START_DATE + timedelta(offset), value) for site, offset, value in records
    )
    rows = [
        {
            "site_id": site,
            "obs_year": day.year,
            "obs_month": day.month,
            "obs_day": day.day,
            "pm_centre": value,
        }
        for site, day, value in dated_records
    ]
    write_rows(directory / "hourly_readings.parquet", HOURLY_READINGS, rows)
    return str(directory)


@pytest.fixture(scope="module")
def one_site(tmp_path_factory):
    """Write a single-site dataset with daily readings, five hourly readings and four forecasts.

    The daily means start on a Monday and are 1, 3, missing, 7, 5 and 39.
    """
    data_path = tmp_path_factory.mktemp("one_site")
    daily_data = [(0, 1), (1, 2), (1, 4), (3, 7), (4, 5), (5, 39)]
    hourly_data = [(4, 2, None), (4, 0, None), (5, 6, None), (5, 8, None), (5, None, 4)]
    forecast_data = [("a", 1, 9), ("A", 1, 4), ("A", 4, 8), ("B", 1, 0)]
    year_month = {"obs_year": 2010, "obs_month": 1}
    tables = {
        DAILY_READINGS: [
            {"obs_date": START_DATE + timedelta(day), "pm_centre": value}
            for day, value in daily_data
        ],
        HOURLY_READINGS: [
            {
                "reading_id": i,
                **year_month,
                "obs_day": day,
                "obs_hour": i,
                "pm_centre": value,
                "pm_park": backup,
            }
            for i, (day, value, backup) in enumerate(hourly_data)
        ],
        ISSUED_FORECASTS: [
            {"forecast_id": i, "model_type": model, "yhat": yhat}
            | {
                "cutoff_date": START_DATE + timedelta(day - 1),
                "target_date": START_DATE + timedelta(day),
            }
            for i, (model, day, yhat) in enumerate(forecast_data)
        ],
        SITES: [{"country_code": "XA"}],
        HOLIDAY_DATES: [
            {
                "country_code": code,
                "holiday_date": START_DATE + timedelta(day),
                "holiday_name": name,
            }
            for code, day, name in [
                ("XA", 1, "b"),
                ("XA", 1, "a"),
                ("XA", 2, "c"),
                ("xa", 3, "d"),
            ]
        ],
        INTERVENTIONS: [
            {
                "intervention_id": i,
                "effect_kind": kind,
                "start_date": START_DATE + timedelta(day),
            }
            for i, (kind, day) in enumerate(
                [(" Step", 2), ("impulse", 4), ("audit", 0)]
            )
        ],
        MONTHLY_COUNTS: [
            {"route_name": "r", "month_text": text, "passengers": count}
            for text, count in [
                ("2010-11", 1),
                ("2010-11", 2),
                ("2010-13", 9),
                ("2011-01", 3),
                ("2011-02", 4),
            ]
        ],
    }
    for table, rows in tables.items():
        write_rows(
            data_path / f"{table.name}.parquet",
            table,
            [{"site_id": 1, **row} for row in rows],
        )
    return str(data_path)


MAIN_MEASURE_FILTER = "measure = 'pm_centre'"

# Each case is (query, row filter, sort column, expected values by column).
EXPECTED_RESULTS = [
    (
        preparation.densify_days,
        "true",
        "obs_date",
        {"n_rows": [1, 2, 0, 1, 1, 1], "pm_centre": [1, 3, None, 7, 5, 39]},
    ),
    (
        preparation.differences_and_changes,
        "true",
        "obs_date",
        {
            "diff_1": [None, 2, None, None, -2, 34],
            "rel_change": [None, 2, 0, 4 / 3, -2 / 7, 6.8],
        },
    ),
    (
        preparation.monday_alignment,
        "true",
        "week_end",
        {"week_mean": [1, 13.5], "monday_value": [1, None]},
    ),
    (
        preparation.fallback_rollups,
        "grain <> 'week'",
        "period_key",
        {"pm_final": [1, 6, 4], "n_backup": [0, 1, 1]},
    ),
    (
        readings.interpolate_readings,
        "true",
        "reading_id",
        {"repaired": [2, 4, 6, 8, 8]},
    ),
    (
        readings.rolling_statistics,
        "true",
        "reading_id",
        {"rolling_sum": [None, None, None, 16, None]},
    ),
    (
        features.future_frame,
        "step = 2",
        "freq",
        {"period_end": [date(2010, 1, 11), date(2010, 3, 31), date(2010, 1, 25)]},
    ),
    (
        profiling.missing_counts,
        MAIN_MEASURE_FILTER,
        "measure",
        {"n_missing": [1], "n_zero": [1], "missing_share": [0.2]},
    ),
    (
        profiling.series_checks,
        "true",
        "site_id",
        {"n_days": [5], "n_absent": [1], "n_repeated": [1]},
    ),
    (
        profiling.histograms,
        MAIN_MEASURE_FILTER,
        "bin_no",
        {"n_days": [2, 2, 0, 0, 0, 0, 0, 0, 0, 1]},
    ),
    (
        profiling.box_statistics,
        "group_kind = 'year'",
        "site_id",
        {"q1": [3], "median": [5], "whisker_high": [7]},
    ),
    (
        profiling.box_outliers,
        "true",
        "obs_date",
        {"day_value": [39], "fence_low": [-3], "fence_high": [13]},
    ),
    (
        profiling.volatility_bands,
        MAIN_MEASURE_FILTER,
        "measure",
        {"mean": [4], "band_high": [4 + 2 * math.sqrt(18)]},
    ),
    (
        profiling.column_top_values,
        f"{MAIN_MEASURE_FILTER} AND list_name = 'largest'",
        "place",
        {"measured": [8, 6, 2, 0]},
    ),
    (
        exports.monthly_rollup_export,
        "true",
        "site_id",
        {"pm_south": [0], "log_pm_centre": [math.log(4)]},
    ),
    (
        diagnostics.autocorrelation,
        "lag_no IN (1, 5)",
        "lag_no",
        {"acf": [-17 / 1030, -261 / 1030]},
    ),
    (
        diagnostics.periodogram,
        "k = 3",
        "k",
        {"period_days": [2], "density": [38**2 / 6]},
    ),
    (
        evaluation.forecast_actual_join,
        "true",
        "forecast_id",
        {"forecast_id": [1, 2, 3], "error": [-1, -3, 3]},
    ),
    (
        evaluation.forecast_accuracy,
        "true",
        "model",
        {"rmse": [math.sqrt(5), 3], "mape": [140 / 3, 100]},
    ),
    (evaluation.directional_accuracy, "true", "model", {"mda": [0.5, 0]}),
    (
        evaluation.model_leaderboard,
        "true",
        "place",
        {"model": ["A", "B"], "n_cases": [1, 1], "mae": [1, 3]},
    ),
    (
        evaluation.history_with_forecast,
        "origin = 'forecast'",
        "model",
        {"model": ["A", "B"], "pm_centre": [8, 0]},
    ),
    (features.holiday_features, "true", "obs_date", {"is_holiday": [0, 1, 0, 0, 0]}),
    (
        features.intervention_regressors,
        "effect_kind = 'step'",
        "obs_date",
        {"regressor": [0, 0, 1, 1, 1]},
    ),
    (
        features.intervention_regressors,
        "effect_kind <> 'step'",
        "obs_date",
        {"regressor": [0, 0, 0, 1, 0]},
    ),
    (
        exports.weekly_modelling_table,
        "true",
        "week_end",
        {"precip": [0, 0], "log_pm_centre": [0, math.log(13.5)]},
    ),
    (
        preparation.regular_series_index,
        "true",
        "pos",
        {
            "passengers": [1.5, 3, 4],
            "cycle_year": [2010, 2010, 2011],
            "phase": [11, 12, 1],
        },
    ),
]


@pytest.mark.parametrize(
    ("query", "chosen", "order", "expected"),
    EXPECTED_RESULTS,
    ids=[case[0].__name__ for case in EXPECTED_RESULTS],
)
def test_query_matches_hand_computed_values(
    spark, one_site, query, chosen, order, expected
):
    result = query(spark, one_site).where(chosen).toArrow().sort_by(order)
    for column, values in expected.items():
        assert result[column].to_pylist() == pytest.approx(values), column


def test_kpss_on_alternating_series(spark, tmp_path):
    # Half of the twelve partial sums are 1 and half are 0, and the long-run variance over eight lags is 1/9.
    (row,) = diagnostics.kpss_test(
        spark, write_daily_table(tmp_path, pm_centre=[6.0, 4.0] * 6)
    ).collect()
    assert row[1:] == pytest.approx((12, 8, 6 * 9 / 144, 0.1 - 0.05 * 0.028 / 0.116))


def test_residual_density_with_symmetric_unit_errors(spark, tmp_path):
    date_pairs = [
        {
            "cutoff_date": START_DATE + timedelta(i - 1),
            "target_date": START_DATE + timedelta(i),
        }
        for i in range(4)
    ]
    forecast_rows = [
        {"site_id": 1, "model_type": "a", "yhat": 5, **dates} for dates in date_pairs
    ]
    write_rows(tmp_path / "issued_forecasts.parquet", ISSUED_FORECASTS, forecast_rows)
    rows = collect_by_key(
        evaluation.residual_density(
            spark, write_daily_table(tmp_path, pm_centre=[6.0, 4.0] * 2)
        ),
        "grid_no",
    )
    assert {grid_no: row.n_in_bin for grid_no, row in rows.items() if row.n_in_bin} == {
        -3: 2,
        3: 2,
    }
    assert rows[0].kernel_density == pytest.approx(
        4**0.2 * math.exp(-0.75 * 4**0.4 / 2) / math.sqrt(2 * math.pi)
    )


def test_exploration_report_writes_auxiliary_tables(spark, one_site, tmp_path):
    def read_column(table, column):
        return [
            row[column]
            for row in spark.read.parquet(f"{tmp_path}/exploration/{table}")
            .where(MAIN_MEASURE_FILTER)
            .collect()
        ]

    # The hourly readings cover two days, with daily means of 1 and 7.
    reports.exploration_report(spark, one_site, str(tmp_path))
    assert (
        read_column("missing_counts", "n_missing"),
        read_column("monthly_bands", "mean"),
    ) == ([1], [4])
    assert (
        read_column("periodograms", "density") == pytest.approx([18])
        and read_column("decompositions", "trend") == []
    )
    assert len(read_column("histograms", "bin_no")) == 10 and set(
        read_column("box_plots", "median")
    ) == {1, 4, 7}


def test_day_first_dates(spark, tmp_path):
    parsed_date = date(2012, 4, 3)
    invalid_dates = (
        "04/13/2012",
        "30/02/2012",
        "3/4/12",
        "1/1/0000",
        "2012-4-3",
        "3/4/2012 9:00",
    )
    expected = {
        "03/04/2012;1": ("03/04/2012", "day_first", parsed_date),
        ' "3/4/2012"\r': ("3/4/2012", "day_first", parsed_date),
        "2012-04-03;;": ("2012-04-03", "iso", parsed_date),
        '" 3/4/2012";': (" 3/4/2012", "unreadable", None),
        **{
            text: (text, "unreadable", None)
            for text in (*invalid_dates, "3/4/2012\n", '"', "", None)
        },
    }
    lines = [
        {"line_id": i, "line_no": i + 1, "line_text": text}
        for i, text in enumerate(["header", *expected])
    ]
    write_rows(tmp_path / "upload_lines.parquet", UPLOAD_LINES, lines)
    rows = readings.day_first_dates(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row[2:] for row in rows] == list(expected.values())


def test_series_slices_skip_null_and_nan_values(spark, tmp_path):
    data_path = write_daily_table(
        tmp_path, pm_centre=[10.0, None, 20.0, math.nan, 30.0, 40.0]
    )
    slices = to_pandas_groups(
        features.series_slices(spark, data_path, head=2, tail=9, held_out=1),
        "slice_name",
        "pos",
    )
    values = {name: list(rows.pm_centre) for name, rows in slices.items()}
    assert values == {
        "head": [10, 20],
        "tail": [10, 20, 30, 40],
        "all_but_last": [10, 20, 30],
    }


def test_spearman_ranks_pairwise_complete_rows_and_averages_ties(spark, tmp_path):
    data_path = write_daily_table(
        tmp_path, humidity=[1.0, 2.0, 3.0, 9.0], precip=[0.0, None, 0.0, 6.0]
    )
    correlations = collect_by_key(
        profiling.correlation_matrix(spark, data_path), "measure_a", "measure_b"
    )
    assert correlations["humidity", "precip"][2:] == pytest.approx(
        (3, 28 / math.sqrt(832), math.sqrt(3) / 2)
    )
    assert correlations["humidity", "pm_park"][2:] == (0, None, None)


def test_sliding_bands_are_numerically_stable_for_large_values(spark, tmp_path):
    data_path = write_hourly_table(
        tmp_path, [(1, 0, 1e9 + 1), (1, 0, 1e9 + 3), (1, 1, 1e9 + 5)]
    )
    rows = (
        stream_sliding_bands(spark, data_path, window_days=2)
        .orderBy("window_end")
        .collect()
    )
    assert [(row.n, row.mean - 1e9, row.std) for row in rows] == [
        (2, 2, math.sqrt(2)),
        (3, 3, 2),
        (1, 5, None),
    ]


def test_weekly_report_recovers_simulated_seasonality(spark, tmp_path):
    seasonality = np.random.default_rng(0).normal(0, 5, 52)
    weekly_means = 50 + 0.1 * np.arange(130) + np.resize(seasonality, 130)
    # Weeks run from Tuesday to Monday, with one reading on the first day and one on the last.
    rows = [
        (1, 7 * week - offset, value + offset - 3)
        for week, value in enumerate(weekly_means)
        for offset in (0, 6)
    ]
    data_path = write_hourly_table(
        tmp_path,
        [*rows, (2, 0, 1.0), (2, 7 * 103, 1.0), (3, 0, 1.0), (3, 7 * 102, 2.0)],
    )
    report = collect_by_key(
        reports.weekly_series_report(spark, data_path, data_path), "site_id"
    )
    assert report[1][1:4] == (130, 0, "ok")
    assert_allclose(report[1].seasonal, seasonality - seasonality.mean(), atol=1e-9)
    centred = weekly_means - weekly_means.mean()
    assert_allclose(
        report[1].acf,
        [centred[lag:] @ centred[:-lag] / (centred @ centred) for lag in range(1, 51)],
    )
    assert report[2][1:] == (104, 102, "constant", *[None] * 4)
    assert report[3][1:] == (103, 101, "too_short", *[None] * 4)
    output_path = f"{data_path}/series_report/pm_centre/week"
    assert spark.read.parquet(f"{output_path}/unfit_series").collect() == [
        (3, "too_short")
    ]
    profiles = collect_by_key(
        spark.read.parquet(f"{output_path}/week_profiles"),
        "site_id",
        "obs_year",
        "period_no",
    )
    assert_allclose(
        [profiles[1, 2010, week].mean for week in range(1, 53)], weekly_means[:52]
    )


def test_analysis_and_seasonality_reports_accept_grain_cli_option(spark, tmp_path):
    data_path = write_daily_table(
        tmp_path,
        humidity=[float((START_DATE + timedelta(i)).month) for i in range(1090)],
    )
    for report in ("series_analysis_report", "seasonality_report"):
        cli.main(
            [
                report,
                data_path,
                data_path,
                "--measure",
                "humidity",
                "--grain",
                "month",
                "--max-lag",
                "12",
            ]
        )
    (analysis,) = spark.read.parquet(
        f"{data_path}/results/series_analysis_report"
    ).collect()
    assert (analysis.n, analysis.acf[11], analysis.last_mean) == pytest.approx(
        (36, 2 / 3, 10.5)
    )
    months = spark.read.parquet(f"{data_path}/results/seasonality_report").toPandas()
    assert_allclose(months.add_seasonal, months.observed - 6.5, atol=1e-9)


@pytest.fixture
def planted_weather(awkward_dir, tmp_path):
    """Write a dataset where pollution is proportional to humidity squared and falls about 5% per millimetre of rain."""
    shutil.copytree(awkward_dir, tmp_path, dirs_exist_ok=True)
    rng = np.random.default_rng(0)
    humidity = rng.uniform(50, 70, 800)
    rain = np.r_[rng.uniform(0, 3, 785), [2.0] * 15]
    pollution = humidity**2 / 50 * np.exp(-0.05 * rain + rng.normal(0, 0.005, 800))
    return write_daily_table(
        tmp_path, pm_centre=pollution, humidity=humidity, precip_cum=rain
    )


@pytest.mark.parametrize("model", ["sarimax", "additive"])
def test_scenarios_shift_forecasts_by_simulated_effects(spark, planted_weather, model):
    scenarios = (*forecasts.WEATHER_SCENARIOS, "same:humidity*1")
    result_df = forecasts.weather_scenario_forecast(
        spark, planted_weather, model=model, scenarios=scenarios
    )
    by_scenario = to_pandas_groups(result_df, "scenario", "obs_date")
    baseline = by_scenario["baseline"]
    forecast_cols = ["yhat", "yhat_lower", "yhat_upper"]
    assert (
        by_scenario["same"][forecast_cols].equals(baseline[forecast_cols])
        and not baseline.change_pct.any()
    )
    for name, ratio in {
        "less_humid": 0.81,
        "no_rain": math.exp(0.1),
        "both": 0.81 * math.exp(0.1),
    }.items():
        assert_allclose(
            by_scenario[name].change_pct, [100 * (ratio - 1)] * 15, atol=0.2
        )
        assert_allclose(
            by_scenario[name][forecast_cols],
            ratio * baseline[forecast_cols],
            rtol=0.002,
        )


def test_baseline_matches_holdout_forecast_and_invalid_scenarios_raise(
    spark, awkward_dir
):
    forecast_cols = ["yhat", "yhat_lower", "yhat_upper"]
    key_cols = ["site_id", "obs_date"]
    baseline_df = forecasts.weather_scenario_forecast(spark, awkward_dir).where(
        "scenario = 'baseline'"
    )
    holdout_df = forecasts.sarimax_holdout_forecast(spark, awkward_dir)
    assert_allclose(
        *(
            df.orderBy(key_cols).select(forecast_cols).collect()
            for df in (baseline_df, holdout_df)
        ),
        rtol=1e-6,
    )
    for scenario in ("baseline:humidity*2", "windy:wind_speed*2", "vague"):
        with pytest.raises(ValueError, match="scenario"):
            forecasts.weather_scenario_forecast(
                spark, awkward_dir, scenarios=(scenario,)
            )


def test_additive_job_accepts_changepoint_dates_and_regressors(
    spark, planted_weather, tmp_path
):
    days = np.arange(900)
    wind = np.random.default_rng(0).uniform(0, 10, 900)
    # The trend changes after the last of the default, evenly spaced changepoints.
    pollution = (100 + 2 * np.maximum(days - 865, 0)) * (1.5 - 0.1 * wind) + np.cos(
        days**2
    ) / 10
    data_path = write_daily_table(tmp_path, pm_centre=pollution, wind_speed=wind)
    changepoint = str(START_DATE + timedelta(865))
    cli.main(
        [
            "additive_holdout_forecast",
            data_path,
            data_path,
            "--changepoint-dates",
            changepoint,
            "--regressors",
            "wind_speed",
        ]
    )
    predictions = spark.read.parquet(
        f"{data_path}/additive_holdout/predictions"
    ).toPandas()
    assert set(predictions.fit_status) == {"ok"}
    assert_allclose(predictions.yhat, predictions.actual, atol=1)
