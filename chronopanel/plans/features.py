"""Queries that prepare training and inference data: splits, folds, regressors and sliding windows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.values import presence_flag
from chronopanel.operators import splits
from chronopanel.operators.gaps import extend
from chronopanel.operators.regressors import (
    fixed_in_test,
    intervention_dummies,
    scaled_in_test,
)
from chronopanel.operators.reshape import stack_variants
from chronopanel.operators.rollup import means
from chronopanel.operators.sequences import WindowLayout, cut_windows
from chronopanel.panel import DAY, MONTH, WEEK, Panel, grain_from_column
from chronopanel.plans.series import (
    FIRST_CUTOFF,
    SEQUENCE_FEATURES,
    SITE_DAYS,
    TARGET,
    aggregate_daily,
    sequence_features,
    site_days,
    non_null_daily_means,
    with_site_holidays,
    nullify_fault_codes,
)
from chronopanel.sources.tables import DAILY_READINGS, INTERVENTIONS


def series_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each non-null daily mean 'train' or 'test' by holdout size, position, fraction and date."""
    return non_null_daily_means(DAILY_READINGS.read(spark, data_dir)).withColumns(
        {
            "pos": SITE_DAYS.position,
            "by_holdout": splits.split_by_holdout(SITE_DAYS, 15),
            "by_position": splits.split_by_position(
                SITE_DAYS, WindowLayout().training_rows
            ),
            "by_fraction": splits.split_by_fraction(SITE_DAYS, 0.7),
            "by_date": splits.split_by_date(SITE_DAYS, FIRST_CUTOFF),
        }
    )


def series_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    head: int = 5,
    tail: int = 365,
    held_out: int = 15,
) -> DataFrame:
    """Slice each site's daily series into head, tail, all but the holdout, and the training windows' label range."""
    if min(tail, held_out) < 1:
        raise ValueError("tail and held_out must be at least 1")
    layout = WindowLayout()
    slices = {
        "head": (0, head),
        "tail": (-tail, None),
        "all_but_last": (0, -held_out),
        "middle": (layout.label_offset, layout.label_offset + layout.training_rows),
    }
    sliced_df = splits.explode_named_slices(
        non_null_daily_means(DAILY_READINGS.read(spark, data_dir)), SITE_DAYS, slices
    )
    return sliced_df.select("site_id", "slice_name", "obs_date", "pos", TARGET)


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_CUTOFF,
    step: int = 15,
    horizon: int = 5,
) -> DataFrame:
    """Return the train and test rows of each expanding-window walk-forward validation fold."""
    daily_df = non_null_daily_means(DAILY_READINGS.read(spark, data_dir))
    folds = splits.WalkForward(start, step, horizon).folds(daily_df, SITE_DAYS)
    return folds.select(
        "site_id", "fold_no", "cutoff_date", "obs_date", "split", TARGET
    )


def regressor_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    test_days: int = 15,
    humidity_factor: float = 0.9,
) -> DataFrame:
    """Build weather regressors and a what-if scenario for the test period, with scaled humidity and no rain."""
    measures = ["humidity", "precip", "precip_cum"]
    daily_df = aggregate_daily(
        nullify_fault_codes(DAILY_READINGS.read(spark, data_dir), measures),
        means(measures),
    )
    return daily_df.withColumn(
        "split", splits.split_by_holdout(SITE_DAYS, test_days)
    ).select(
        *SITE_DAYS.index,
        "split",
        presence_flag("precip").alias("rain_flag"),
        F.log("humidity").alias("log_humidity"),
        "precip_cum",
        F.log(scaled_in_test("humidity", humidity_factor)).alias(
            "scenario_log_humidity"
        ),
        fixed_in_test("precip_cum", 0.0).alias("scenario_precip_cum"),
    )


def intervention_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each dated intervention as a daily step or impulse dummy variable for its site."""
    daily_df = site_days(DAILY_READINGS.read(spark, data_dir))
    dummies = intervention_dummies(
        daily_df, SITE_DAYS, INTERVENTIONS.read(spark, data_dir)
    )
    return dummies.select(
        "intervention_id", "obs_date", "site_id", "effect_kind", "regressor"
    )


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add public holiday names and a holiday flag to each site's dates, based on the site's country."""
    daily_df = site_days(DAILY_READINGS.read(spark, data_dir))
    enriched_df = with_site_holidays(daily_df, data_dir)
    return enriched_df.withColumn("is_holiday", presence_flag(F.size("holiday_names")))


def future_frame(spark: SparkSession, data_dir: str, *, periods: int = 15) -> DataFrame:
    """Return each site's observed days, weeks and months, extended by `periods` future periods at each grain."""
    grains = (DAY, WEEK, MONTH)
    panel = Panel(("site_id", "freq"), "period_end", grain_from_column("freq", grains))
    period_ends = stack_variants(
        "freq",
        {grain.name: {"period_end": grain.period_end("obs_date")} for grain in grains},
    )
    daily_df = site_days(DAILY_READINGS.read(spark, data_dir)).repartition("site_id")
    return extend(daily_df.select("site_id", period_ends).distinct(), panel, periods)


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled sliding windows of standardised daily features for a sequence model."""
    layout = WindowLayout()
    features = sequence_features(DAILY_READINGS.read(spark, data_dir), layout)
    return cut_windows(features, SITE_DAYS, SEQUENCE_FEATURES, TARGET, layout)
