"""Shared storage helpers for scratch directories, checkpoints, output tables and marker files."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronopanel.session import parallelism, run_concurrently, setting

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else the `fallback_folder`."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    checkpoint_dir = configured_dir or get_default_checkpoint_dir(
        sc.master, qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def get_default_checkpoint_dir(master: str, warehouse_dir: str) -> str:
    """Return `<warehouse_dir>/checkpoints`. On a cluster, the warehouse must not be on a local file system.

    In local mode, the `CHRONOPANEL_SCRATCH_DIR` environment variable takes precedence if it is set.
    """
    if master.partition("[")[0] == "local":
        return (
            os.environ.get("CHRONOPANEL_SCRATCH_DIR") or f"{warehouse_dir}/checkpoints"
        )
    if warehouse_dir.startswith("file:"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir}/checkpoints"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique directory on shared storage."""
    return output_dir or f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to reliable storage so that it is computed once for all consumers and survives executor loss.

    Upstream shuffle files are no longer needed afterwards, so Spark is configured to clean them up immediately.
    """
    get_checkpoint_dir(df.sparkSession)
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        # A DataFrame captures this config when it is created.
        df = df.select("*")
    return df.checkpoint()


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve the partitioning of `df` so that consumers do not reshuffle on the same keys.

    A checkpoint only retains its partitioning if it was created with adaptive query execution disabled.
    """
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(df)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def write_tables(
    base_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to `base_dir/<name>`, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, f"{base_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at `path`, with all columns, including partition columns, in `schema` order.

    Return an empty DataFrame if the table does not exist yet.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append_new_rows(df: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append the rows whose `key` is not yet in the Parquet table at `path`, creating the table if needed.

    Each call writes to its own `load=<id>` partition. In a shared directory, the next commit would also publish any
    files left behind by an interrupted job.
    """
    if exists(df.sparkSession, path):
        df = df.join(
            read_table(df.sparkSession, path, df.schema), list(key), "left_anti"
        ).select(df.columns)
    df.write.parquet(f"{path}/load={uuid.uuid4()}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in `df`, leaving all other partitions untouched.

    Rows are range-partitioned by the partition columns and a row hash. This spreads a large partition over many tasks,
    gives a small one a single file, and still writes thousands of tiny ones in parallel, but it scans `df` twice.
    """
    # Exclude doubles: their last digit can differ on a task retry, which would make the partitioning nondeterministic.
    row_hash = F.xxhash64(*[name for name, dtype in df.dtypes if "double" not in dtype])
    repartitioned_df = df.repartitionByRange(
        parallelism(df.sparkSession), *partition_by, row_hash
    )
    writer = repartitioned_df.write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, which support every URI scheme that Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with a scheme and an absolute path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(temp_path)
    stream.write(text.encode())
    stream.close()
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
