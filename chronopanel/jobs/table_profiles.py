"""Table profiling jobs that profile ID, date and text columns in their native types."""

from __future__ import annotations

from functools import partial, reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.operators.typed_profile import row_counts, typed_profile
from chronopanel.session import run_concurrently
from chronopanel.sources.storage import resolve_output_dir, write_tables


def profile_table(
    spark: SparkSession, path: str, output_dir: str | None = None, *, places: int = 10
) -> DataFrame:
    """Profile the missing, distinct, most frequent, smallest and largest values of each column in a flat Parquet table.

    Writes the profile to `profiles/<table>/columns`, and the total and duplicate row counts to `profiles/<table>/rows`.
    """
    df = spark.read.parquet(path)
    table_name = PurePosixPath(path).name.removesuffix(".parquet")
    reports = {"columns": typed_profile(df, places), "rows": row_counts(df)}
    labelled_reports = {
        name: report.select(F.lit(table_name).alias("table_name"), "*")
        for name, report in reports.items()
    }
    return write_tables(
        f"{resolve_output_dir(spark, output_dir)}/profiles/{table_name}",
        labelled_reports,
    )["columns"]


def typed_table_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: tuple[str, ...] = ("issued_forecasts", "sites"),
    places: int = 10,
) -> DataFrame:
    """Run `profile_table` on each of `tables` in `data_dir` and union the results."""
    profile_fn = partial(
        profile_table,
        spark,
        output_dir=resolve_output_dir(spark, output_dir),
        places=places,
    )
    profiles = run_concurrently(
        spark, [partial(profile_fn, f"{data_dir}/{name}.parquet") for name in tables]
    )
    return reduce(DataFrame.union, profiles)
