"""Sinks and a runner for `foreachBatch` streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from chronopanel.panel import Grain
from chronopanel.sources.append_once import AppendOnceTable
from chronopanel.sources.upsert import UpsertTable

FILES_PER_BATCH = 1000


class MergeSink(NamedTuple):
    """An upsert sink: `reduce` transforms each micro-batch, and `combine` merges the results across batches."""

    name: str
    reduce: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def table(self, base_dir: str, template_df: DataFrame) -> UpsertTable:
        """Return the sink's table under `base_dir`, with the schema of `template_df`."""
        return UpsertTable(
            template_df.sparkSession,
            f"{base_dir}/{self.name}",
            template_df.schema,
            self.combine,
        )


class AppendSink(NamedTuple):
    """An append-only sink that grows with the stream, inserting rows from `reduce` whose `key` is not yet stored."""

    name: str
    reduce: Callable[[DataFrame], DataFrame]
    key: str
    time: str
    grain: Grain

    def table(self, base_dir: str, template_df: DataFrame) -> AppendOnceTable:
        """Return the sink's table under `base_dir`, with the schema of `template_df`."""
        return AppendOnceTable(
            template_df.sparkSession,
            f"{base_dir}/{self.name}",
            template_df.schema,
            self.key,
            self.time,
            self.grain,
        )


def upsert_stream(
    stream_df: DataFrame,
    base_dir: str,
    every_seconds: int | None,
    *sinks: MergeSink | AppendSink,
) -> DataFrame:
    """Write the stream to each sink's table under `base_dir` and return the contents of the first table.

    Runs indefinitely if `every_seconds` is set, and otherwise until all available data is processed. All state lives
    in the tables. The batch id serves as the load id, so replaying a batch after a restart is idempotent.
    """
    empty_df = stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)
    tables = [sink.table(base_dir, sink.reduce(empty_df)) for sink in sinks]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, sink in zip(tables, sinks):
            table.apply(str(batch_id), sink.reduce(batch_df))

    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(upsert_batch).trigger(**trigger)
    writer.option(
        "checkpointLocation", f"{base_dir}/progress"
    ).start().awaitTermination()
    return tables[0].read()
