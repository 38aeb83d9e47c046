"""Check that readings are shuffled only once and that tasks stay balanced when the data is skewed by a hot site."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from chronopanel import session
from chronopanel.jobs import reports
from chronopanel.operators.blocks import BLOCK_COLUMN
from chronopanel.operators.gaps import count_periods
from chronopanel.operators.rollup import means
from chronopanel.plans import series
from chronopanel.plans.features import sequence_windows
from chronopanel.sources.storage import write_tables
from chronopanel.sources.tables import DAILY_READINGS, HOURLY_READINGS
from tests.awkward_network import write_rows
from tests.comparison import assert_same_rows

DAYS = [date(2015, 1, 1) + timedelta(i) for i in range(10)]


@pytest.fixture
def daily_dir(tmp_path):
    """Write synthetic daily readings with gaps and invalid values for a hot site, a null site ID and regular sites."""
    values = [1.0, None, 4.0, float("nan"), float("inf"), 999990.0, 9.0]
    rows_per_day = {0: 30, None: 2, **dict.fromkeys(range(1, 20), 1)}
    rows = [
        {
            "site_id": site,
            "obs_date": day,
            "season": row_idx % 4,
            "pm_centre": values[(day_idx + row_idx) % len(values)],
        }
        for site, n_rows in rows_per_day.items()
        for day_idx, day in enumerate([*DAYS[:3], *DAYS[5:], None])
        for row_idx in range(n_rows)
    ]
    write_rows(tmp_path / "daily_readings.parquet", DAILY_READINGS, rows)
    return str(tmp_path)


@pytest.fixture
def hourly_dir(tmp_path):
    """Write hourly readings similar to `daily_dir`, with exact duplicates, shared or null IDs, and invalid dates."""
    hours_per_day = {0: 24, None: 2, **dict.fromkeys(range(1, 6), 1)}
    keys = [
        (site, day, hour)
        for site, n in hours_per_day.items()
        for day in (1, 2, 3, 6, 7, 9, 32)
        for hour in range(n)
    ]
    rows = [
        {
            "reading_id": i if i % 11 else None,
            "site_id": site,
            **{"obs_year": 2015, "obs_month": 1, "obs_day": day, "obs_hour": hour},
            "pm_centre": float(i**2 % 17) if i % 9 else float("nan"),
            "wind_speed": float(i % 5) if i % 4 else None,
        }
        for i, (site, day, hour) in enumerate(keys)
    ]
    conflicting_rows = [{**row, "wind_speed": 7.0} for row in rows[::6]]
    write_rows(
        tmp_path / "hourly_readings.parquet",
        HOURLY_READINGS,
        [*rows, *conflicting_rows, *rows[::2]],
    )
    return str(tmp_path)


def shuffle_keys(df) -> list[str]:
    """Return the hash partitioning keys of each shuffle, using the final adaptive plan if the query has run."""
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_sequence_windows_shuffle_readings_once(spark, daily_dir):
    windows_df = sequence_windows(spark, daily_dir)
    windows_df.collect()
    assert [keys for keys in shuffle_keys(windows_df) if "site_id" in keys] == [
        "site_id"
    ]


@pytest.mark.parametrize("most_rows", [0, 10, 100, 1000])
def test_preaggregation_preserves_daily_means_and_bounds_rows_per_site(
    spark, daily_dir, monkeypatch, most_rows
):
    monkeypatch.setattr(series, "CROWDED_SITE_ROWS", most_rows)
    daily_df = DAILY_READINGS.read(spark, daily_dir)
    measures = ["season", "pm_centre", "humidity"]
    preaggregated_df = series.preaggregate_hot_sites(daily_df, measures)
    assert_same_rows(
        series.aggregate_daily(preaggregated_df, means(measures)),
        series.aggregate_daily(daily_df, means(measures)),
    )
    assert preaggregated_df.groupBy("site_id").count().agg(F.max("count")).first()[
        0
    ] <= max(most_rows, len(DAYS))


def capture_exploration_tables(spark, data_dir, monkeypatch) -> dict:
    """Run the exploration report and return the DataFrames it passes to `write_tables`, keyed by table name."""
    captured = {}

    def capture_and_write(output_dir, tables):
        captured.update(tables)
        return write_tables(output_dir, tables)

    monkeypatch.setattr(reports, "write_tables", capture_and_write)
    reports.exploration_report(spark, data_dir, period=4)
    return captured


def test_exploration_report_tables_do_not_reshuffle_series(
    spark, hourly_dir, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    tables = capture_exploration_tables(spark, hourly_dir, monkeypatch)
    assert len(tables) == 7 and not any(map(shuffle_keys, tables.values()))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_exploration_report_is_independent_of_hot_site_threshold(
    spark, hourly_dir, monkeypatch
):
    expected = capture_exploration_tables(spark, hourly_dir, monkeypatch)
    summary_rows = expected["description"].filter("measure = 'pm_centre'").collect()
    assert {
        row.site_id: row.n_days + row.n_missing_days for row in summary_rows
    } == dict.fromkeys([None, *range(6)], 6)
    monkeypatch.setattr(series, "CROWDED_SITE_ROWS", 15)
    for name, table in capture_exploration_tables(
        spark, hourly_dir, monkeypatch
    ).items():
        assert_same_rows(table, expected[name])


def test_count_periods_includes_gaps_and_ignores_duplicates(spark, daily_dir):
    daily_df = DAILY_READINGS.read(spark, daily_dir)
    assert count_periods(daily_df, series.SITE_DAYS) == 21 * len(DAYS)
    assert count_periods(daily_df.filter("obs_date IS NULL"), series.SITE_DAYS) == 0


@pytest.mark.parametrize("block_rows", [1, 20, 100_000])
def test_blockwise_deduplication_removes_only_duplicates(spark, hourly_dir, block_rows):
    hourly_df = HOURLY_READINGS.read(spark, hourly_dir)
    measures = ["pm_centre", "wind_speed"]
    blockwise_df = series.deduplicate_readings(hourly_df, measures, block_rows).drop(
        BLOCK_COLUMN
    )
    assert_same_rows(blockwise_df, series.deduplicate_readings(hourly_df, measures))
    assert series.deduplicate_readings(
        hourly_df.limit(0), measures, block_rows
    ).isEmpty()
