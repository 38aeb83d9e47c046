"""Panel tables bucketed by series and sorted by time, so that per-series operations need no shuffle.

Checkpoints and plain Parquet tables lose their partitioning information. Spark only gets bucketing metadata from a
catalog, so each table is registered under a temporary name while it is written or opened. The table is external, so
dropping it keeps the files. The bucket layout is saved next to the data for use by later sessions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chronopanel.panel import Panel
from chronopanel.session import parallelism
from chronopanel.sources.storage import (
    exists,
    qualify_path,
    read_text,
    write_text_atomic,
)

_LAYOUT_FILE = "_layout.json"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"chronopanel_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_panel(
    df: DataFrame, panel: Panel, path: str, n_buckets: int | None = None
) -> DataFrame:
    """Overwrite the panel table at `path` with `df`, one file per bucket, and read it back with `read_panel`.

    The bucket count limits downstream parallelism; it defaults to the parallelism of the writing session.
    """
    spark = df.sparkSession
    n_buckets = n_buckets or min(
        parallelism(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.repartition(n_buckets, *panel.keys).write.bucketBy(
        n_buckets, *panel.keys
    )
    with _temp_table_name(spark) as table_name:
        writer.sortBy(*panel.index).saveAsTable(
            table_name, "parquet", "overwrite", path=qualify_path(spark, path)
        )
    columns_ddl = ", ".join(
        f"{_quote_columns([column])} {dtype}" for column, dtype in df.dtypes
    )
    layout = {
        "columns": columns_ddl,
        "keys": panel.keys,
        "index": panel.index,
        "n_buckets": n_buckets,
    }
    write_text_atomic(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
    return read_panel(spark, path)


def panel_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written panel table exists at `path`."""
    return exists(spark, f"{path}/{_LAYOUT_FILE}")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the panel table at `path`.

    Grouping by the series keys, or joining on them to an identically bucketed table, needs no shuffle.
    """
    layout = json.loads(read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    location = json.dumps(qualify_path(spark, path), ensure_ascii=False)
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet CLUSTERED BY ({_quote_columns(layout['keys'])}) "
            f"SORTED BY ({_quote_columns(layout['index'])}) INTO {layout['n_buckets']} BUCKETS LOCATION {location}"
        )
        return spark.table(table_name).select("*")


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)
