"""Jobs that ingest delimited text files into typed tables, quarantining invalid rows instead of dropping them."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.values import finite
from chronopanel.plans.series import TARGET, time_status
from chronopanel.session import repartition_by_keys, run_concurrently
from chronopanel.sources.delimited import read_csv_stream, write_csv
from chronopanel.sources.deliveries import load_file_batches
from chronopanel.sources.storage import (
    append_new_rows,
    is_file,
    materialize,
    resolve_output_dir,
)
from chronopanel.sources.tables import HOURLY_READINGS, UPLOAD_LINES
from chronopanel.sources.uploads import (
    LINE_KEY,
    UPLOAD_FIELDS,
    parse_upload_lines,
    read_upload_files,
    get_rejected_lines,
)


def daily_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_dir: str | None = None,
) -> DataFrame:
    """Validate uploaded lines, load the valid ones, and return each line's status and typed fields.

    Reads from the upload table, or from the files in `files_dir/site_id=<id>/` if `files_dir` is set. Valid lines are
    appended to `daily_lines`. Invalid lines, including every line of a file with the wrong header, are appended to
    `daily_quarantine` with their raw text and rejection reason. Previously written lines are skipped.
    """
    output_root = resolve_output_dir(spark, output_dir)
    lines = (
        read_upload_files(spark, files_dir)
        if files_dir
        else UPLOAD_LINES.read_checked(spark, data_dir)
    )
    parsed_df = materialize(parse_upload_lines(lines))
    outputs = {
        f"{output_root}/daily_lines": parsed_df.filter(F.col("status") == "ok").drop(
            "line_text", "status"
        ),
        f"{output_root}/daily_quarantine": get_rejected_lines(parsed_df),
    }
    run_concurrently(
        spark,
        [partial(append_new_rows, df, path, LINE_KEY) for path, df in outputs.items()],
    )
    return parsed_df.select("line_id", "site_id", "status", *UPLOAD_FIELDS)


def load_hourly_files(
    spark: SparkSession, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new hourly CSV files and return a summary of the stored rows by site and status.

    Rows with a valid date and hour go to `hourly/outcome=loaded`, partitioned by year. The rest go to
    `hourly/outcome=quarantined`, with the rejection reason in `status`. A file with the wrong header fails the run.

    The load is a streaming query with an `availableNow` trigger. Its checkpoint ensures each file is processed exactly
    once, even though the files may legitimately contain duplicate rows.
    """
    output_root = resolve_output_dir(spark, output_dir)
    is_valid = F.col("status") == "ok"
    stream_df = (
        read_csv_stream(spark, files_dir, HOURLY_READINGS.ddl)
        .withColumn("status", time_status())
        .withColumn("outcome", F.when(is_valid, "loaded").otherwise("quarantined"))
        .withColumn("year", F.when(is_valid, F.col("obs_year")))
    )
    writer = stream_df.writeStream.partitionBy("outcome", "year").trigger(
        availableNow=True
    )
    writer.start(
        f"{output_root}/hourly",
        "parquet",
        checkpointLocation=f"{output_root}/hourly_progress",
    ).awaitTermination()

    stored_df = spark.read.schema(stream_df.schema).parquet(f"{output_root}/hourly")
    # A distinct count keeps one entry per ID in memory, so repartition first to spread the IDs across enough tasks.
    repartitioned_df = repartition_by_keys(stored_df, ["reading_id"], stored_df.count())
    return repartitioned_df.groupBy("site_id", "status").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("reading_id").alias("n_ids"),
        F.count_if(F.isnull(TARGET)).alias("n_null"),
        F.count_if(F.isnan(TARGET)).alias("n_nan"),
        F.count_if(F.abs(TARGET) == math.inf).alias("n_infinite"),
        F.avg(finite(TARGET)).alias("mean_pm"),
        F.max("received_at").alias("last_received"),
    )


def hourly_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the hourly table to CSV files in `hourly_files`, then load them with `load_hourly_files`.

    A rerun exports and loads only the table's new files, and fails if a previously processed file has changed.
    """
    output_root = resolve_output_dir(spark, output_dir)
    for batch_id, batch_df in enumerate(
        load_file_batches(
            spark, HOURLY_READINGS, data_dir, f"{output_root}/hourly_deliveries"
        )
    ):
        if not is_file(spark, f"{output_root}/hourly_files/{batch_id}/_SUCCESS"):
            write_csv(batch_df, f"{output_root}/hourly_files/{batch_id}")
    return load_hourly_files(spark, f"{output_root}/hourly_files/*", output_root)
