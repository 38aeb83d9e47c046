"""Track which files of a growing table a job has ingested, so that reruns neither skip nor duplicate files.

Files are listed, logged and compared as DataFrames. Only one row per batch (`delivery`) is collected to the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.session import parallelism
from chronopanel.sources.storage import is_file
from chronopanel.sources.tables import Table

_LOG_SCHEMA = "path string, changed_at bigint, version bigint, delivery int"


class InputChangedError(ValueError):
    """Raised when an ingested file was modified or deleted, since the job cannot roll back its rows."""


def _file_modification_time() -> Column:
    return F.unix_micros("_metadata.file_modification_time")


def _version() -> Column:
    """Return a hash of the path, size and modification time of a row's source file."""
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", _file_modification_time()
    )


def _read_delivery_log(spark: SparkSession, log_dir: str, n_batches: int) -> DataFrame:
    paths = [f"{log_dir}/delivery={batch_id}" for batch_id in range(n_batches)]
    return spark.read.schema(_LOG_SCHEMA).option("basePath", log_dir).parquet(*paths)


def load_file_batches(
    spark: SparkSession, table: Table, data_dir: str, log_dir: str
) -> list[DataFrame]:
    """Return the rows of `table` in batches, grouped by the run that first discovered their files.

    `log_dir` records the files in each batch. New files are logged before they are returned, so a resumed run gets
    the same batches in the same order. The scan for a batch prunes all files outside that batch's range of
    modification times.
    """
    # The binaryFile source only lists files when the content column is not selected.
    files_df = spark.read.format("binaryFile").load(
        table.path(data_dir), recursiveFileLookup=True
    )
    new_files_df = files_df.select(
        "path",
        _file_modification_time().alias("changed_at"),
        _version().alias("version"),
    )
    new_files_df = new_files_df.coalesce(parallelism(spark))
    table_df = table.read_checked(spark, data_dir)

    n_batches = next(
        batch_id
        for batch_id in count()
        if not is_file(spark, f"{log_dir}/delivery={batch_id}/_SUCCESS")
    )
    if n_batches:
        log_df = _read_delivery_log(spark, log_dir, n_batches)
        if changed_file := log_df.join(new_files_df, "version", "left_anti").first():
            raise InputChangedError(
                f"{changed_file.path} was changed or removed after it was loaded; start again in a new folder"
            )
        new_files_df = new_files_df.join(log_df, "version", "left_anti")
    if not n_batches or not new_files_df.isEmpty():
        new_files_df.write.mode("overwrite").parquet(f"{log_dir}/delivery={n_batches}")
        n_batches += 1

    log_df = _read_delivery_log(spark, log_dir, n_batches)
    mtime_ranges = dict(
        log_df.groupBy("delivery")
        .agg(F.array(F.min("changed_at"), F.max("changed_at")))
        .collect()
    )

    def read_batch(batch_id: int) -> DataFrame:
        versions_df = log_df.filter(F.col("delivery") == batch_id).select(
            F.col("version").alias("_version")
        )
        pruned_df = table_df.filter(
            _file_modification_time().between(*mtime_ranges.get(batch_id, (1, 0)))
        )
        return (
            pruned_df.withColumn("_version", _version())
            .join(versions_df, "_version", "left_semi")
            .drop("_version")
        )

    return [read_batch(batch_id) for batch_id in range(n_batches)]
