"""Streaming jobs that process incoming forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.values import is_finite
from chronopanel.operators.scoring import accuracy
from chronopanel.plans.series import (
    FORECAST_KEY,
    get_actuals,
    with_model_label,
    latest_issues,
)
from chronopanel.sources.storage import resolve_output_dir
from chronopanel.sources.tables import DAILY_READINGS, ISSUED_FORECASTS
from chronopanel.streaming.runner import FILES_PER_BATCH, MergeSink, upsert_stream


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Score incoming forecasts against the stored readings and return error metrics per model and lead time.

    `scored_forecasts` stores the latest version of each forecast with its actual value. Newer versions are upserted and
    older ones are ignored, so superseded forecasts never affect the metrics, regardless of arrival order. Each
    micro-batch reads only the readings within its range of target dates.
    """
    daily_df = DAILY_READINGS.read_checked(spark, data_dir)

    def join_actuals(batch_df: DataFrame) -> DataFrame:
        min_date, max_date = batch_df.agg(
            F.min("target_date"), F.max("target_date")
        ).first()
        actuals_df = get_actuals(
            daily_df.filter(F.col("obs_date").between(min_date, max_date))
        )
        latest_df = latest_issues(with_model_label(batch_df)).select(
            *FORECAST_KEY, "issued_at", "forecast_id", "yhat"
        )
        return latest_df.join(actuals_df, ["site_id", "target_date"], "left")

    scored_df = upsert_stream(
        ISSUED_FORECASTS.read_stream(spark, data_dir, files_per_batch),
        f"{resolve_output_dir(spark, output_dir)}/scored_forecasts",
        every_seconds,
        MergeSink("table", join_actuals, latest_issues),
    )
    valid_df = scored_df.filter(is_finite("yhat") & F.isnotnull("actual"))
    with_lead_days_df = valid_df.withColumn(
        "lead_days", F.datediff("target_date", "cutoff_date")
    )
    return accuracy(with_lead_days_df, ["model", "lead_days"]).drop("n_zero_actual")
