"""Tests for the global models trained across all sites: the LSTM and the random forest."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from chronopanel import Panel
from chronopanel.models.forest import feature_importance
from chronopanel.plans import features, modelling, series_sql
from chronopanel.plans.series import SEQUENCE_FEATURES, WEATHER
from chronopanel.sources.tables import DAILY_READINGS
from tests import textbook
from tests.awkward_network import write_rows
from tests.comparison import to_pandas_groups, collect_by_key, run_sql

WAVE_PANEL = Panel(("name",), "day")


def reference_lstm(weights: np.ndarray, window: np.ndarray, units: int) -> float:
    gate_weights = weights[: -units - 1].reshape(4 * units, -1)
    output_weights = weights[-units - 1 :]
    hidden = cell = np.zeros(units)
    for row in window:
        input_gate, forget_gate, output_gate, candidate = np.split(
            gate_weights @ np.r_[hidden, row, 1], 4
        )
        cell = cell / (1 + np.exp(-forget_gate)) + np.tanh(candidate) / (
            1 + np.exp(-input_gate)
        )
        hidden = np.tanh(cell) / (1 + np.exp(-output_gate))
    return output_weights @ np.r_[hidden, 1]


def load_standardised_days(data_dir: str) -> dict:
    measures = [
        name for name in (*SEQUENCE_FEATURES, "pm_centre") if name != "obs_month"
    ]
    sql = f"""
        WITH days AS (
            SELECT site_id, obs_date, {series_sql.averages(measures, skip_faults=True)}
            FROM daily_readings WHERE obs_date IS NOT NULL GROUP BY 1, 2
        )
        SELECT *, month(obs_date) AS obs_month FROM ({series_sql.densify_query("days")})"""
    result = {}
    for site, days in to_pandas_groups(
        run_sql(sql, data_dir), "site_id", "obs_date"
    ).items():
        if len(days) > 1100:
            filled = days.set_index("obs_date")[
                [*SEQUENCE_FEATURES, "pm_centre"]
            ].interpolate(limit_direction="both")
            train_std = filled[:1031].std(ddof=0)
            result[site] = (
                (filled - filled[:1031].mean()) / train_std.where(train_std > 1e-10)
            ).fillna(0)
    return result


def test_sequence_windows(spark, awkward_dir):
    sort_keys = [("site_id", "ascending"), ("window_no", "ascending")]
    windows = features.sequence_windows(spark, awkward_dir).toArrow().sort_by(sort_keys)
    inputs = (
        windows["inputs"]
        .combine_chunks()
        .flatten()
        .flatten()
        .to_numpy()
        .reshape(-1, 166, 6)
    )
    starts = [
        (site, days, i)
        for site, days in load_standardised_days(awkward_dir).items()
        for i in range(len(days) - 1100)
    ]
    assert_allclose(
        inputs,
        [days.to_numpy()[i : i + 991 : 6, :6] for _, days, i in starts],
        atol=1e-9,
    )
    assert_allclose(
        windows["label"],
        [days.pm_centre.iloc[i + 1100] for _, days, i in starts],
        atol=1e-9,
    )
    assert [
        tuple(row.values())
        for row in windows.drop_columns(["inputs", "label"]).to_pylist()
    ] == [
        (
            site,
            i,
            days.index[i],
            days.index[i + 1100],
            "train" if i < 1031 else "validation",
        )
        for site, days, i in starts
    ]


def test_forest_recovers_known_feature_importances(spark):
    df = spark.range(4000).select(
        *[
            F.randn(seed).alias(name)
            for seed, name in enumerate(["a", "b", "c"], start=10)
        ]
    )
    train_df = df.withColumn("y", F.signum("a") + 2 * F.signum("c"))
    result = collect_by_key(
        feature_importance(train_df, "y", ["a", "b", "c"], trees=20), "place"
    )
    assert [result[rank].feature for rank in (1, 2, 3)] == ["c", "a", "b"]
    assert_allclose(
        [result[rank].importance for rank in (1, 2, 3)], [0.8, 0.2, 0], atol=0.03
    )


def test_single_tree_forest_uses_bootstrap_sample_and_reaches_max_depth(spark):
    bit_cols = [
        (F.floor(F.col("id") / 2**bit) % 2).cast("double").alias(name)
        for bit, name in enumerate("abcde")
    ]
    df = (
        spark.range(32_000)
        .select(bit_cols)
        .withColumn("y", F.expr("5 * a + 4 * b + 3 * c + 2 * d + e"))
    )
    first, second = (
        [
            row.importance
            for row in sorted(
                feature_importance(df, "y", list("abcde"), trees=1, seed=seed).collect()
            )
        ]
        for seed in (0, 1)
    )
    assert first != second
    assert_allclose([first, second], [np.array([25, 16, 9, 4, 1]) / 55] * 2, atol=0.02)
    assert min(first) > 0.015


def test_forest_is_numerically_stable_with_large_target_offset(spark):
    bit_cols = [
        (F.floor(F.col("id") / 2**bit) % 2).cast("double").alias(name)
        for bit, name in enumerate("abc")
    ]
    df = spark.range(4000).select(bit_cols).withColumn("y", F.expr("1e10 + a + 2 * c"))
    result = sorted(
        feature_importance(df, "y", list("abc"), trees=5, max_depth=3).collect()
    )
    assert_allclose([row.importance for row in result], [0.2, 0, 0.8], atol=0.02)


@pytest.mark.parametrize(
    "rows",
    [[], [(0.1, 1.0, 2.0), (0.1, 3.0, 4.0)] * 3, [(1.0, 5.0, 5.0), (2.0, 5.0, 5.0)]],
)
def test_forest_importance_is_zero_without_valid_split(spark, rows):
    result_df = feature_importance(
        spark.createDataFrame(rows, "y double, b double, a double"), "y", ["b", "a"]
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ("a", len(rows), 0, 1),
        ("b", len(rows), 0, 2),
    ]


def test_weather_importance(spark, data_dir):
    valid_filter = " AND ".join(
        f"isfinite({name}) AND {name} <> 999990" for name in ("pm_centre", *WEATHER)
    )
    rows = run_sql(f"FROM daily_readings WHERE {valid_filter}", data_dir).to_pandas()
    samples = (
        rows.sample(frac=1, replace=True, random_state=seed) for seed in range(30)
    )
    gains = [
        textbook.tree_gains(
            sample[list(WEATHER)].to_numpy(), sample.pm_centre.to_numpy(), 5
        )
        for sample in samples
    ]

    first, second = (
        collect_by_key(modelling.weather_importance(spark, data_dir), "feature")
        for _ in range(2)
    )
    assert first == second
    assert {row.n_rows for row in first.values()} == {len(rows)}
    importances = [first[feature].importance for feature in WEATHER]
    assert sum(importances) == pytest.approx(1)
    assert_allclose(
        importances, np.mean([gain / gain.sum() for gain in gains], axis=0), atol=0.04
    )
