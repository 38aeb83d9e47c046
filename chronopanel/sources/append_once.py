"""An append-only table of raw rows, deduplicated by key on write so that it needs no read-time shuffle or rewrite."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronopanel.panel import Grain
from chronopanel.sources.storage import (
    list_dir,
    materialize,
    read_table,
    overwrite_partitions,
)


@dataclass(frozen=True)
class AppendOnceTable:
    """A table partitioned as `folder/period=<number>/load=<id>`, where the period is the `time` column at `grain`.

    Rows with the same `key` must have the same time, so a load can deduplicate by reading only the keys of the periods
    it writes to. Only one writer may run at a time, and it must retry an interrupted load before starting another.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str
    time: str
    grain: Grain

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first load."""
        return read_table(self.spark, self.folder, self.schema)

    def apply(self, load_id: str, df: DataFrame) -> None:
        """Idempotently append the rows whose key no other load has written. Keys must be unique within `df`."""
        partition_cols = {
            "period": self.grain.number_of(F.col(self.time).cast("date")),
            "load": F.lit(load_id),
        }
        df = materialize(df.withColumns(partition_cols))
        existing_partitions = set(list_dir(self.spark, self.folder))
        affected_partitions = (
            {
                f"period={period}"
                for (period,) in df.select("period").distinct().collect()
            }
            if existing_partitions
            else set()
        )
        if paths := [
            f"{self.folder}/{name}"
            for name in affected_partitions & existing_partitions
        ]:
            existing_df = (
                self.spark.read.schema(df.schema)
                .option("basePath", self.folder)
                .parquet(*paths)
            )
            df = materialize(
                df.join(
                    existing_df.filter(F.col("load") != load_id), self.key, "left_anti"
                )
            )
        overwrite_partitions(df, self.folder, list(partition_cols))
