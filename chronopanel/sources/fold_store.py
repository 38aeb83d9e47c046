"""Storage for the forecasts of all sites, with one partition per fold (model and cutoff date)."""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote, unquote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronopanel.session import create_small_dataframe
from chronopanel.sources.storage import list_dir, overwrite_partitions

FOLD_COLUMNS = ("model", "cutoff_date")


def overwrite_folds(
    forecasts_df: DataFrame, path: str, replacing: DataFrame | None = None
) -> None:
    """Overwrite the folds present in `forecasts_df`, so that writing a fold is idempotent.

    Folds that appear only in `replacing` are cleared. Dynamic partition overwrite skips partitions with no new rows,
    so each such fold gets a tombstone row with a null `site_id`, which `read_folds` filters out.
    """
    if replacing is not None:
        target_folds_df, populated_folds_df = (
            df.select(*FOLD_COLUMNS).distinct() for df in (replacing, forecasts_df)
        )
        forecasts_df = forecasts_df.unionByName(
            target_folds_df.subtract(populated_folds_df), allowMissingColumns=True
        )
    # Model labels are free text, so URL-encode them to get directory names that are valid on any file system.
    overwrite_partitions(
        forecasts_df.withColumn("model", F.url_encode("model")), path, FOLD_COLUMNS
    )


def read_model_folds(
    spark: SparkSession, path: str, model: str, start: date, end: date
) -> DataFrame | None:
    """List the fold partitions of `model` with a cutoff in [`start`, `end`), or return None if there are none."""
    # Spark escapes the URL-encoded label again in the partition path, so decode it twice.
    model_dirs = [
        name
        for name in list_dir(spark, path)
        if unquote_plus(unquote(name)) == f"model={model}"
    ]
    names = [
        name
        for model_dir in model_dirs
        for name in list_dir(spark, f"{path}/{model_dir}")
    ]
    cutoffs = [
        date.fromisoformat(name.partition("=")[2])
        for name in names
        if name.startswith("cutoff_date=")
    ]
    folds = [(model, cutoff) for cutoff in cutoffs if start <= cutoff < end]
    return (
        create_small_dataframe(spark, folds, "model string, cutoff_date date")
        if folds
        else None
    )


def read_folds(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all stored forecasts. Filters on `cutoff_date` benefit from partition pruning."""
    forecasts_df = (
        spark.read.schema(schema).parquet(path).filter(F.isnotnull("site_id"))
    )
    # Spark reads an empty-string partition value back as null.
    return forecasts_df.withColumn(
        "model", F.coalesce(F.url_decode("model"), F.lit(""))
    )
