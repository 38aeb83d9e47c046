"""Jobs that incrementally update stored tables with new loads, corrections and forecasts."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronopanel.functions.dates import month_key
from chronopanel.functions.values import finite
from chronopanel.operators.rollup import (
    ROW_COUNT_COLUMN,
    AggregationSpec,
    finalise_rollup,
    means,
    merge_partials,
    partial_rollup,
)
from chronopanel.operators.scoring import get_latest_records
from chronopanel.plans.series import (
    DAY_RECIPE,
    SITE_DAYS,
    TARGET,
    dated,
    with_model_label,
    latest_issues,
    aggregate_daily,
    nullify_fault_codes,
)
from chronopanel.sources.deliveries import load_file_batches
from chronopanel.sources.fold_store import FOLD_COLUMNS, read_folds, overwrite_folds
from chronopanel.sources.storage import (
    append_new_rows,
    exists,
    materialize,
    resolve_output_dir,
    read_text,
    write_text_atomic,
)
from chronopanel.sources.tables import (
    DAILY_READINGS,
    HOURLY_READINGS,
    ISSUED_FORECASTS,
    UPLOAD_LINES,
)
from chronopanel.sources.uploads import LINE_KEY, parse_upload_lines, get_rejected_lines
from chronopanel.sources.upsert import UpsertTable

MONTH_KEY = ("site_id", "month")
MONTHLY_RECIPE: AggregationSpec = {
    "season": "min",
    **means([TARGET, "temperature"]),
    "precip_cum": "max",
    "last_load": "max",
}

# Ordering columns that determine the latest uploaded line.
LINE_VERSION = ("uploaded_at", "line_id")


def fold_results_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    redo_from: date = date(2015, 12, 1),
) -> DataFrame:
    """Write the issued forecasts partitioned by model and cutoff, and return a summary of each partition.

    Partitions with a cutoff on or after `redo_from` are then overwritten with only the latest issue of each forecast.
    Earlier partitions are left untouched and keep every issue.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/forecast_store"
    forecasts = with_model_label(ISSUED_FORECASTS.read_checked(spark, data_dir))
    overwrite_folds(forecasts, path)
    to_reprocess = forecasts.filter(F.col("cutoff_date") >= redo_from)
    overwrite_folds(latest_issues(to_reprocess), path, replacing=to_reprocess)
    return (
        read_folds(spark, path, forecasts.schema)
        .groupBy(*FOLD_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("site_id").alias("n_sites"),
            F.max("issued_at").alias("last_issued"),
            F.avg(finite("yhat")).alias("mean_yhat"),
        )
    )


def apply_monthly_load(
    readings: DataFrame, load_id: int, store_dir: str
) -> UpsertTable:
    """Add one load of hourly readings to the monthly rollup stored in `folder`.

    The table holds sums and counts, so late readings revise an old month without its earlier readings being read
    again. Only the sites' months that the load touches are written, and a `load_no` seen before changes nothing.
    """
    cleaned = nullify_fault_codes(dated(readings), ["precip_cum"]).withColumns(
        {"month": F.trunc("obs_date", "month"), "last_load": F.lit(load_id)}
    )
    partials = partial_rollup(cleaned, MONTH_KEY, MONTHLY_RECIPE)
    merge_fn = partial(merge_partials, by=MONTH_KEY, recipe=MONTHLY_RECIPE)
    table = UpsertTable(readings.sparkSession, store_dir, partials.schema, merge_fn)
    table.apply(str(load_id), partials)
    return table


def incremental_monthly_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_ends: tuple[date, ...] = (date(2015, 1, 1), date(2015, 12, 1)),
) -> DataFrame:
    """Bring the stored monthly rollup up to date, load by load.

    On the first run a load holds the readings received before each of `load_ends` in turn, and another holds the rest.
    Files that the table gains later are a further load on the next run. A rerun with other `load_ends`, or after a
    loaded file has changed, is refused. The last load is applied twice, as a retry would, and counts once.
    """
    store_dir = f"{resolve_output_dir(spark, output_dir)}/monthly_rollup_store"
    requested_ends = " ".join(map(str, sorted(load_ends)))
    if not exists(spark, f"{store_dir}/load_ends"):
        write_text_atomic(spark, f"{store_dir}/load_ends", requested_ends)
    if (stored_ends := read_text(spark, f"{store_dir}/load_ends")) != requested_ends:
        raise ValueError(f"the loads in {store_dir} end on {stored_ends}")

    initial_batch, *later_batches = load_file_batches(
        spark, HOURLY_READINGS, data_dir, f"{store_dir}/deliveries"
    )
    loads, remaining = [], initial_batch
    for end in sorted(load_ends):
        is_received = F.col("received_at") < F.lit(end).cast("timestamp_ntz")
        loads.append(remaining.filter(is_received))
        remaining = initial_batch.filter(~is_received)
    numbered_loads = list(enumerate([*loads, remaining, *later_batches], start=1))
    for load_id, load in [*numbered_loads, numbered_loads[-1]]:
        table = apply_monthly_load(load, load_id, store_dir)
    monthly = finalise_rollup(table.read(), MONTHLY_RECIPE)
    return monthly.select(
        "site_id",
        month_key("month", "-").alias("month_key"),
        ROW_COUNT_COLUMN,
        *MONTHLY_RECIPE,
    )


def _get_latest_daily_records(versions: DataFrame) -> DataFrame:
    """Return the latest record per site and day. An upload is 'updated' if any version originated in the readings."""
    exists_in_readings = F.bool_or(F.col("outcome") != "inserted").over(
        SITE_DAYS.by("obs_date").whole
    )
    outcome = (
        F.when(F.isnull("line_id"), "kept")
        .when(exists_in_readings, "updated")
        .otherwise("inserted")
    )
    return get_latest_records(
        versions.withColumn("outcome", outcome),
        SITE_DAYS.index,
        [*LINE_VERSION, "delivery"],
    )


def daily_upload_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded corrections into the stored daily table and return the full table with each row's `outcome`.

    The first run writes the daily readings to `daily_store`. The latest valid line for a site and day then replaces
    that entire row, or is inserted. Each row tracks its source line, so merging the same or older uploads again is a
    no-op. Invalid lines go to `daily_quarantine`. A rerun writes only the days affected by new files in either table,
    and fails if a loaded file has changed.
    """
    output_root = resolve_output_dir(spark, output_dir)
    reading_batches = load_file_batches(
        spark, DAILY_READINGS, data_dir, f"{output_root}/daily_store/reading_deliveries"
    )
    upload_batches = load_file_batches(
        spark, UPLOAD_LINES, data_dir, f"{output_root}/daily_store/upload_deliveries"
    )
    metadata_ddl = (
        "outcome string, uploaded_at timestamp_ntz, line_id bigint, delivery int"
    )
    schema = StructType.fromDDL(f"{DAILY_READINGS.ddl}, {metadata_ddl}")
    table = UpsertTable(
        spark, f"{output_root}/daily_store", schema, _get_latest_daily_records
    )

    for batch_id, readings in enumerate(reading_batches):
        if batch_id:
            readings = DAILY_READINGS.read(spark, data_dir).join(
                readings, SITE_DAYS.index, "left_semi"
            )
        daily = aggregate_daily(readings, DAY_RECIPE).withColumns(
            {"outcome": F.lit("kept"), "delivery": F.lit(batch_id)}
        )
        table.apply(f"readings-{batch_id}", daily.to(schema))
    for batch_id, lines in enumerate(upload_batches):
        if f"uploads-{batch_id}" not in table.applied():
            parsed = materialize(parse_upload_lines(lines))
            append_new_rows(
                get_rejected_lines(parsed), f"{output_root}/daily_quarantine", LINE_KEY
            )
            latest_valid = get_latest_records(
                parsed.filter(F.col("status") == "ok"), SITE_DAYS.index, LINE_VERSION
            )
            table.apply(
                f"uploads-{batch_id}",
                latest_valid.withColumn("outcome", F.lit("inserted")).to(schema),
            )
    return table.read().drop(*LINE_VERSION, "delivery")
