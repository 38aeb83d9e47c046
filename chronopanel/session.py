"""SparkSession setup for the CLI, plus partitioning and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target row count for a task that sorts its rows or builds a hash table from them.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's default config. Results do not depend on these defaults."""
    builder = SparkSession.builder.appName("chronopanel").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If the value was already set, it may be another thread's override; restoring it could leak that override.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def parallelism(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return a partition count for CPU-bound stages that cost far more than their input size suggests."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )


def partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores and scales with `n_rows` to bound the rows per task."""
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition `df` by `keys`, sized for downstream stages that process `n_rows` rows in total.

    Adaptive query execution (AQE) sizes tasks by compressed bytes, a poor estimate of memory use once rows are
    decompressed and exploded, and it never creates more tasks than the configured number of shuffle partitions.
    """
    return df.repartition(partition_count_for_rows(df.sparkSession, n_rows), *keys)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small stages share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it needs no Python worker."""
    columns = dict(zip(StructType.fromDDL(schema).names, map(pa.array, zip(*rows))))
    return spark.createDataFrame(pa.table(columns) if rows else [], schema)
