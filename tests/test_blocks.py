"""Test that splitting long series into blocks mitigates key skew without changing results."""

import pytest
from pyspark.sql import functions as F

from chronopanel.operators.blocks import (
    BLOCK_COLUMN,
    split_into_blocks,
    with_running_totals,
)
from chronopanel.operators.correlation import correlate_pairs
from chronopanel.operators.profile import exact_profile
from chronopanel.operators.skew import skew_join
from chronopanel.plans import profiling_sql, readings, readings_sql
from chronopanel.session import setting
from chronopanel.sources.tables import (
    DAILY_MEASURES,
    DAILY_READINGS,
    HOURLY_MEASURES,
    HOURLY_READINGS,
)
from tests.comparison import assert_same_rows, run_sql


def test_hot_key_with_single_timestamp_is_split_into_ordered_blocks(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(300_000).select(key.alias("key"), F.lit(0).alias("time"), "id")
    blocks_df = split_into_blocks(df, ["key"], ["time", "id"], block_rows=1000).rows
    agg_exprs = (
        F.count("*").alias("n"),
        F.min("id").alias("low"),
        F.max("id").alias("high"),
    )
    block_stats = (
        blocks_df.groupBy("key", BLOCK_COLUMN)
        .agg(*agg_exprs)
        .toPandas()
        .sort_values(BLOCK_COLUMN)
    )
    hot_key_stats = block_stats[block_stats.key == -1]
    assert (
        block_stats.n.sum() == 300_000
        and block_stats.n.max() < 10_000
        and len(hot_key_stats) > 50
    )
    assert (hot_key_stats.high.to_numpy()[:-1] < hot_key_stats.low.to_numpy()[1:]).all()


@pytest.mark.parametrize("block_rows", [1, 7, 10**9])
def test_running_totals(spark, block_rows):
    df = spark.range(1, 500).select(F.lit("only").alias("key"), "id")
    totals_df = with_running_totals(
        split_into_blocks(df, ["key"], ["id"], block_rows), {"total": "id"}
    )
    assert {(row.id, row.total) for row in totals_df.collect()} == {
        (n, n * (n + 1) // 2) for n in range(1, 500)
    }


@pytest.mark.parametrize("block_rows", [1, 3, 200])
def test_interpolation_across_block_boundaries(spark, awkward_dir, block_rows):
    interpolated_df = readings.interpolate_readings(
        spark, awkward_dir, block_rows=block_rows
    )
    assert_same_rows(
        interpolated_df, run_sql(readings_sql.INTERPOLATE_READINGS, awkward_dir)
    )


@pytest.mark.parametrize("block_rows", [1, 3, 200])
def test_rolling_windows_across_block_boundaries(spark, awkward_dir, block_rows):
    rolling_df = readings.rolling_statistics(spark, awkward_dir, block_rows=block_rows)
    assert_same_rows(rolling_df, run_sql(readings_sql.ROLLING_STATISTICS, awkward_dir))


def test_exact_quantiles_across_block_boundaries(spark, awkward_dir):
    profile_df = exact_profile(
        HOURLY_READINGS.read(spark, awkward_dir), HOURLY_MEASURES, block_rows=10
    )
    assert_same_rows(
        profile_df,
        run_sql(profiling_sql.COLUMN_PROFILE, awkward_dir).drop_columns(
            "n_duplicate_rows"
        ),
    )


def test_ranks_across_block_boundaries(spark, awkward_dir):
    correlations_df = correlate_pairs(
        DAILY_READINGS.read(spark, awkward_dir), DAILY_MEASURES, block_rows=10
    )
    assert_same_rows(
        correlations_df, run_sql(profiling_sql.CORRELATION_MATRIX, awkward_dir)
    )


def test_ranks_zero_inflated_measure_without_aqe(spark):
    rain = F.when(F.col("id") % 10 == 0, F.col("id") % 97).otherwise(0)
    df = spark.range(20_000).select(
        rain.alias("rain"), F.when(F.col("id") % 7 > 0, F.col("id") % 50).alias("x")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            (row,) = correlate_pairs(df, df.columns, max_broadcast_ranks=0).collect()
    non_null = df.toPandas().dropna()
    assert row[2:] == pytest.approx(
        (len(non_null), non_null.corr().rain.x, non_null.rank().corr().rain.x)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn(
        "key", F.greatest(F.col("id") - 18_000, F.lit(0))
    )
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            joined = (
                skew_join(skewed_df, lookup_df, ["key"], "id", "left")
                .withColumn("task", F.spark_partition_id())
                .toPandas()
            )
    assert (len(joined), (joined.value == -joined.key).sum()) == (20_000, 19_000)
    assert joined.task.value_counts().max() < 7000
