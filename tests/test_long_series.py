"""Tests that tiled computations on raw readings match whole-series reference results, regardless of tile size."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from chronopanel.operators import long_diagnostics
from chronopanel.operators.long_series import LongSeries
from chronopanel.operators.per_series import to_single_row
from chronopanel.plans import series_sql
from tests import textbook
from tests.comparison import to_pandas_groups, collect_by_key, run_sql

COMPONENTS = ["trend", "yearly", "weekly", "daily", "holidays"]


def load_site_readings(data_dir: str) -> dict:
    sql = f"""
        WITH {series_sql.TIMED_READINGS}
        SELECT *, row_number() OVER (ORDER BY obs_time, reading_id) AS place FROM (
            SELECT DISTINCT site_id, reading_id, obs_time, pm_centre AS x, wind_speed FROM timed WHERE isfinite(x)
        )"""
    return to_pandas_groups(run_sql(sql, data_dir), "site_id", "place")


def test_tiles_contain_only_lookback_rows_followed_by_own_rows(spark):
    lengths = {"long": 1000, "just divided": 8, "whole": 7, "single": 1}
    pdf = pd.DataFrame(
        [(name, i, i * 1.0) for name, n in lengths.items() for i in range(n)],
        columns=[*"ktx"],
    )
    series = LongSeries.of(
        spark.createDataFrame(pa.table(pdf)).repartition(3),
        ["k"],
        ["t"],
        ["x"],
        tile_rows=7,
    )

    def describe_tile(tile):
        return to_single_row(
            {
                "x": tile.values["x"],
                "lead": tile.lead,
                "n": tile.n,
                "mean": tile.means["x"],
            }
        )

    tiles_df = series.map_tiles(
        ["x"], 10, describe_tile, "x array<double>, lead int, n int, mean double"
    )
    assert sorted(tiles_df.collect()) == sorted(
        (
            name,
            start // 7,
            list(range(max(start - 10, 0), min(start + 7, n))),
            min(start, 10),
            n,
            (n - 1) / 2,
        )
        for name, n in lengths.items()
        for start in range(0, n, 7)
    )


def reference_kpss(x: np.ndarray) -> tuple[float, float]:
    residuals = x - x.mean()
    n = len(x)
    lags = int(np.ceil(12 * (len(x) / 100) ** 0.25))
    weighted_autocovs = [
        (1 - lag / (lags + 1)) * residuals[lag:] @ residuals[:-lag]
        for lag in range(1, lags + 1)
    ]
    statistic = np.sum(np.cumsum(residuals) ** 2) / (
        n * (residuals @ residuals + 2 * sum(weighted_autocovs))
    )
    return statistic, np.interp(
        statistic, [0.347, 0.463, 0.574, 0.739], [0.1, 0.05, 0.025, 0.01]
    )


def test_kpss_matches_reference_when_lags_exceed_tile_size(spark):
    noise = np.random.default_rng(0).normal(size=400)
    values = {
        f"slope {slope}": noise + slope * np.arange(400) / 4000
        for slope in range(-6, 7)
    }
    values |= {"short": noise[:11], "flat": np.full(50, 0.1), "single": noise[:1]}
    pdf = pd.DataFrame(
        [(name, *row) for name, x in values.items() for row in enumerate(x)],
        columns=[*"ktx"],
    )
    series = LongSeries.of(
        spark.createDataFrame(pa.table(pdf)), ["k"], ["t"], ["x"], tile_rows=7
    )
    results = collect_by_key(long_diagnostics.kpss(series, "x"), "k")
    assert sum(0.01 < (row.p_value or 0) < 0.1 for row in results.values()) >= 2
    for name, x in values.items():
        assert results[name][-2:] == (
            pytest.approx(reference_kpss(x)) if "slope" in name else (None, None)
        )
