"""Evaluate forecasts in the `yhat` column against observed values in the `actual` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import error_metrics, mae, mape
from chronopanel.functions.values import sign_with_tolerance


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the latest `n` records for each key, ordered by `version_columns`.

    Spark applies the top-N limit within each task before the shuffle, so keys with many versions do not cause skew.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, version_columns))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") <= n)
        .drop("_age")
    )


def format_score_label(mae_column: str = "mae", mape_column: str = "mape") -> Column:
    """Format a label such as 'MAE:12 MAPE:31.50', using half-even rounding."""
    mape_text = F.when(F.isnull(mape_column), "n/a").otherwise(
        F.format_string("%.2f", F.bround(mape_column, 2))
    )
    return F.format_string("MAE:%.0f MAPE:%s", F.bround(mae_column, 0), mape_text)


def accuracy(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n`, `mae`, `rmse` and `mape` per group, plus `n_zero_actual`, the count of rows excluded from `mape`."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("actual") == 0).alias("n_zero_actual"),
        *error_metrics("actual", "yhat"),
    )


def mean_directional_accuracy(
    df: DataFrame, by: Sequence[str], baseline: str
) -> DataFrame:
    """Compute `mda` per group: the fraction of forecasts on the same side of `baseline` as the actual."""
    is_hit = sign_with_tolerance(
        F.col("actual") - F.col(baseline)
    ) == sign_with_tolerance(F.col("yhat") - F.col(baseline))
    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("n"), F.count_if(is_hit).alias("n_hits")
    )
    return counts_df.withColumn("mda", F.col("n_hits") / F.col("n"))


def with_rank(
    df: DataFrame, score: str, partition_by: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Add a 1-based rank column, `place`, ordered by ascending score with nulls last.

    Scores are rounded to twelve decimals, so floating-point differences caused by summation order count as ties.
    """
    rank_window = Window.partitionBy(*partition_by).orderBy(
        F.asc_nulls_last(score), *tie_breakers
    )
    return df.withColumn(score, F.round(score, 12)).withColumn(
        "place", F.row_number().over(rank_window)
    )


def leaderboard(
    forecasts_df: DataFrame, keys: Sequence[str], case_keys: Sequence[str]
) -> DataFrame:
    """Rank each key's models by `mape`, using only cases that have a non-zero actual and a forecast from every model.

    `forecasts_df` must be unique on `keys`, `model` and `case_keys`, with a null `actual` where it is unknown.
    Metrics are first aggregated by the number of models covering a case, so the filter for cases covered by
    all models only runs on that small aggregate.
    """
    nonzero_actual = F.nullif("actual", F.lit(0.0))
    metrics = {
        "n_cases": F.count(nonzero_actual),
        "mae": mae(nonzero_actual, "yhat"),
        "mape": mape(nonzero_actual, "yhat"),
    }
    by_coverage_df = (
        forecasts_df.withColumn(
            "_turnout", F.count("*").over(Window.partitionBy(*keys, *case_keys))
        )
        .groupBy(*keys, "model", "_turnout")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    key_window = Window.partitionBy(*keys)
    full_coverage_df = (
        by_coverage_df.withColumn(
            "_model_no", F.dense_rank().over(key_window.orderBy("model"))
        )
        .withColumn("_models", F.max("_model_no").over(key_window))
        .filter((F.col("_turnout") == F.col("_models")) & (F.col("n_cases") > 0))
    )
    return with_rank(
        full_coverage_df.select(*keys, "model", *metrics), "mape", keys, ["model"]
    )
