"""Tests that the partition count scales with the row count, so that task size stays bounded."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from chronopanel import Panel, session
from chronopanel.jobs.ingest import hourly_file_ingest
from chronopanel.jobs.reports import exploration_report
from chronopanel.models.additive_readings import pool_readings
from chronopanel.operators.long_diagnostics import adf
from chronopanel.operators.long_series import LongSeries
from chronopanel.plans.diagnostics import decompose_additive
from chronopanel.plans.series import deduplicate_readings
from chronopanel.sources.tables import DAILY_READINGS, HOURLY_READINGS
from tests.awkward_network import write_rows

SITES = 60
DAYS = [date(2015, 1, 1) + timedelta(offset) for offset in range(10)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)


@pytest.fixture
def hourly_dir(tmp_path):
    times = [
        {
            "obs_year": day.year,
            "obs_month": day.month,
            "obs_day": day.day,
            "obs_hour": 0,
        }
        for day in DAYS
    ]
    rows = [
        {
            "reading_id": 100 * site + index,
            "site_id": site,
            "pm_centre": float(index),
            **time,
        }
        for site in range(SITES)
        for index, time in enumerate(times)
    ]
    write_rows(tmp_path / "hourly_readings.parquet", HOURLY_READINGS, rows)
    return str(tmp_path)


def get_max_partition_size(df) -> int:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts()
        .max()
    )


def test_decomposition_sizes_partitions_by_row_count(spark, tmp_path):
    rows = [
        {"site_id": site, "obs_date": day, "pm_centre": float(day.day)}
        for site in range(SITES)
        for day in DAYS
    ]
    write_rows(tmp_path / "daily_readings.parquet", DAILY_READINGS, rows)
    components_df = decompose_additive(spark, str(tmp_path), period=4)
    assert components_df.count() == len(rows)
    assert get_max_partition_size(components_df) <= 70


def test_adf_uses_bounded_partitions_and_one_python_operator_per_stage(spark, capsys):
    skewed_key = F.when(F.col("id") < 500, -1).otherwise(F.floor(F.col("id") / 25))
    df = spark.range(2000).select(
        skewed_key.alias("k"), "id", F.sin(F.col("id") ** 2).alias("x")
    )
    series = LongSeries.of(df, ["k"], ["id"], ["x"], tile_rows=50)
    assert (
        get_max_partition_size(
            series.map_tiles(["x"], 0, lambda tile: tile.values, "x double")
        )
        <= 400
    )
    adf(series, "x").explain()
    assert "InArrow InArrow" not in " ".join(
        re.findall("InArrow|Exchange", capsys.readouterr().out)
    )


def test_exploration_report_sizes_partitions_by_gap_filled_row_count(
    spark, hourly_dir, tmp_path
):
    assert (
        exploration_report(spark, hourly_dir, str(tmp_path), period=4).count()
        == 5 * SITES
    )
    for table in ("decompositions", "periodograms"):
        assert len(list((tmp_path / "exploration" / table).glob("*.parquet"))) >= 6


def test_deduplication_and_pooling_share_one_shuffle_with_bounded_partitions(
    spark, hourly_dir, capsys
):
    duplicated_df = HOURLY_READINGS.read(spark, hourly_dir).withColumn(
        "copy", F.explode(F.lit([1, 2]))
    )
    pooled_df = pool_readings(
        deduplicate_readings(duplicated_df, ["pm_centre"]),
        Panel(("site_id",), "hour_no"),
        "pm_centre",
    )
    pooled_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [row.n_readings for row in pooled_df.collect()] == [1] * SITES * len(DAYS)
    assert get_max_partition_size(pooled_df) <= 100


def test_ingest_repartitions_by_reading_id_before_aggregating(
    spark, hourly_dir, capsys
):
    report_df = hourly_file_ingest(spark, hourly_dir)
    report_df.explain()
    pre_aggregation_plan = capsys.readouterr().out.rpartition("HashAggregate")[2]
    (n_partitions,) = re.findall(
        r"hashpartitioning\(reading_id#\w+, (\d+)\)", pre_aggregation_plan
    )
    assert int(n_partitions) >= 6
    assert [(row.n_rows, row.n_ids) for row in report_df.collect()] == [
        (len(DAYS), len(DAYS))
    ] * SITES
