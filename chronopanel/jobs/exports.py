"""Jobs that export prepared tables for analysts and models as CSV files with a header."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.dates import iso_week_end, iso_year, month_key, week_to_date
from chronopanel.functions.values import is_near_zero
from chronopanel.operators.gaps import densify, interpolate
from chronopanel.operators.profile import aggregate_per_measure, sketch_profile
from chronopanel.operators.rollup import (
    ROW_COUNT_COLUMN,
    AggregationSpec,
    means,
    rollup,
)
from chronopanel.operators.splits import (
    SPLIT,
    is_training,
    split_bounds,
    split_by_holdout,
)
from chronopanel.operators.transform import adaptive_log, standardise
from chronopanel.panel import WEEK, Panel
from chronopanel.plans.series import (
    DAY_RECIPE,
    SITE_DAYS,
    SITE_WEEKS,
    TARGET,
    WEATHER,
    dated,
    aggregate_daily,
    nullify_fault_codes,
)
from chronopanel.session import run_concurrently
from chronopanel.sources.delimited import write_csv
from chronopanel.sources.storage import materialize, resolve_output_dir, write_table
from chronopanel.sources.tables import DAILY_READINGS, HOURLY_MEASURES, HOURLY_READINGS

MODELLED_MEASURES = (TARGET, "dew_point", *WEATHER)

EXPORT_RECIPE: AggregationSpec = {
    "season": "min",
    **means(measure for measure in HOURLY_MEASURES if not measure.startswith("precip")),
    "precip_cum": "max",
}


def _export_tables(
    spark: SparkSession, output_dir: str | None, tables: Mapping[str, DataFrame]
) -> None:
    base_dir = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        [
            partial(write_csv, table, f"{base_dir}/{name}")
            for name, table in tables.items()
        ],
    )


def _export_modelling_table(
    dense_df: DataFrame, panel: Panel, output_dir: str | None, name: str
) -> DataFrame:
    """Interpolate the modelled measures, add log and calendar columns, and write the table and a quality report."""
    missing_flags = {
        f"{measure}_was_missing": F.isnull(measure) for measure in MODELLED_MEASURES
    }
    date_parts = {"day_of_week": F.weekday, "obs_year": F.year, "obs_month": F.month}
    if panel.grain == WEEK:
        del date_parts["day_of_week"]
    filled_df = materialize(
        interpolate(dense_df.withColumns(missing_flags), panel, MODELLED_MEASURES)
        .withColumns(
            {
                f"log_{measure}": adaptive_log(measure, panel)
                for measure in MODELLED_MEASURES
            }
        )
        .withColumns(
            {
                column: extract_part(panel.time)
                for column, extract_part in date_parts.items()
            }
        )
    )

    def build_quality_counts(measure: str) -> dict[str, Column]:
        return {
            "n_rows": F.count("*"),
            "n_interpolated": F.count_if(
                F.col(f"{measure}_was_missing") & F.isnotnull(measure)
            ),
            "n_missing": F.count_if(F.isnull(measure)),
            "n_zero": F.count_if(is_near_zero(measure)),
        }

    table = filled_df.drop(*missing_flags)
    report = aggregate_per_measure(
        filled_df, [], MODELLED_MEASURES, build_quality_counts
    )
    _export_tables(
        dense_df.sparkSession, output_dir, {name: table, f"{name}_report": report}
    )
    return table


def daily_modelling_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a dense daily table per site, with gaps interpolated and log and calendar columns added.

    If a measure has any zero at a site, it is transformed as ln(x + 1) for that entire site. A report counts the
    interpolated, still missing and zero values of each measure.
    """
    days = densify(
        aggregate_daily(DAILY_READINGS.read_checked(spark, data_dir), DAY_RECIPE),
        SITE_DAYS,
    )
    return _export_modelling_table(
        days.drop("is_added"), SITE_DAYS, output_dir, "daily_modelling_table"
    )


def weekly_modelling_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the equivalent of `daily_modelling_table` for weeks ending on Monday, weighting all days equally."""
    days = aggregate_daily(
        DAILY_READINGS.read_checked(spark, data_dir), DAY_RECIPE
    ).repartition("site_id")
    week_end = WEEK.period_end("obs_date").alias("week_end")
    weeks = rollup(
        days,
        ["site_id", week_end],
        {**DAY_RECIPE, "precip": "sum", "precip_cum": "max"},
    )
    dense_df = (
        densify(weeks, SITE_WEEKS)
        .fillna(0.0, "precip")
        .drop("is_added", ROW_COUNT_COLUMN)
    )
    return _export_modelling_table(
        dense_df, SITE_WEEKS, output_dir, "weekly_modelling_table"
    )


def _roll_up_hours(
    spark: SparkSession, data_dir: str, *period: Column | str
) -> DataFrame:
    readings = dated(HOURLY_READINGS.read_checked(spark, data_dir))
    return materialize(rollup(readings, ["site_id", *period], EXPORT_RECIPE))


def _export_rollup(
    rollup_df: DataFrame, filled_df: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    """Write `filled_df`, along with column profiles from before and after filling nulls."""
    profiles = {
        f"{name}_profile_{stage}": sketch_profile(table, [], list(EXPORT_RECIPE))
        for stage, table in {
            "before_filling": rollup_df,
            "after_filling": filled_df,
        }.items()
    }
    _export_tables(rollup_df.sparkSession, output_dir, {name: filled_df, **profiles})
    return filled_df


def daily_rollup_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the hourly readings aggregated by day, with null aggregates filled with 0."""
    days = _roll_up_hours(spark, data_dir, "obs_date")
    return _export_rollup(days, days.fillna(0), output_dir, "daily_rollup")


def weekly_rollup_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    by_iso_year: bool = False,
) -> DataFrame:
    """Export the hourly readings aggregated by year and ISO week number, with null aggregates filled with 0.

    The calendar year is used by default, which can group the last days of December with week 1 of the preceding
    January. With `by_iso_year`, each group is exactly one ISO week.
    """
    year = iso_year("obs_date") if by_iso_year else F.year("obs_date")
    weeks = _roll_up_hours(
        spark,
        data_dir,
        year.alias("obs_year"),
        F.weekofyear("obs_date").alias("iso_week"),
    )
    week_date = (iso_week_end if by_iso_year else week_to_date)(
        "obs_year", "iso_week"
    ).alias("week_date")
    filled_df = weeks.fillna(0).select(
        "site_id", "obs_year", "iso_week", week_date, *EXPORT_RECIPE, ROW_COUNT_COLUMN
    )
    return _export_rollup(weeks, filled_df, output_dir, "weekly_rollup")


def monthly_rollup_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the hourly readings aggregated by month, with null aggregates filled with 0 and the log target added."""
    months = _roll_up_hours(
        spark, data_dir, F.trunc("obs_date", "month").alias("month")
    )
    month_label = month_key("month", "-").alias("month_key")
    log_target = F.log(TARGET).alias(f"log_{TARGET}")
    filled_df = months.fillna(0).select(
        "site_id", month_label, *EXPORT_RECIPE, log_target, ROW_COUNT_COLUMN
    )
    return _export_rollup(months, filled_df, output_dir, "monthly_rollup")


def normalized_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_days: int = 60,
) -> DataFrame:
    """Export pollution, humidity and rain as z-scores, using statistics from each site's training split only.

    This table is only used as model input, and is written as Parquet. `holdout_periods` reports each site's training
    start date and its test start and end dates.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    measures = [TARGET, "humidity", "precip"]
    days = aggregate_daily(
        nullify_fault_codes(DAILY_READINGS.read_checked(spark, data_dir), measures),
        means(measures),
    )
    split_df = days.withColumn(SPLIT, split_by_holdout(SITE_DAYS, test_days))
    z_scores = standardise(split_df, SITE_DAYS, measures, is_training())
    output_df = z_scores.select(
        *SITE_DAYS.index, SPLIT, *[F.col(name).alias(f"z_{name}") for name in measures]
    )
    table = write_table(output_df, f"{base_dir}/normalized_holdout")
    write_csv(split_bounds(table, SITE_DAYS), f"{base_dir}/holdout_periods")
    return table
