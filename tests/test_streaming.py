"""Streams end up with the batch answer, however rows are ordered and batched and wherever the job is stopped."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chronopanel.streaming import forecasts, forecasts_sql, readings, readings_sql
from tests.comparison import assert_same_rows, run_sql

STREAM_CASES = [
    (
        readings.stream_clean_readings,
        readings_sql.STREAM_CLEAN_READINGS,
        "hourly_readings",
    ),
    (readings.stream_daily_rollup, readings_sql.STREAM_DAILY_ROLLUP, "hourly_readings"),
    (
        readings.stream_sliding_bands,
        readings_sql.STREAM_SLIDING_BANDS,
        "hourly_readings",
    ),
    (
        readings.stream_latest_statistics,
        readings_sql.STREAM_LATEST_STATISTICS,
        "hourly_readings",
    ),
    (
        forecasts.stream_forecast_errors,
        forecasts_sql.STREAM_FORECAST_ERRORS,
        "issued_forecasts",
    ),
]


def delete_last_commit(output_dir: Path) -> None:
    """Leave the job as if it had stopped after writing its second batch, but before recording that."""
    commits = [
        path
        for path in output_dir.glob("*/progress/commits/*")
        if path.name in ("1", ".1.crc")
    ]
    assert commits
    for path in commits:
        path.unlink()


@pytest.mark.parametrize(
    ("stream", "sql", "table"),
    STREAM_CASES,
    ids=[stream.__name__ for stream, *_ in STREAM_CASES],
)
def test_a_stream_resumes_without_losing_or_doubling_rows(
    spark, awkward_dir, tmp_path, stream, sql, table
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    (data_dir / f"{table}.parquet").mkdir(parents=True)
    shutil.copy(f"{awkward_dir}/daily_readings.parquet", data_dir)
    shuffled = pq.read_table(f"{awkward_dir}/{table}.parquet")

    def deliver(part: int) -> None:
        pq.write_table(shuffled[part::3], data_dir / f"{table}.parquet/{part}.parquet")

    deliver(0)
    deliver(1)
    assert_same_rows(
        stream(spark, str(data_dir), str(output_dir), files_per_batch=1),
        run_sql(sql, str(data_dir)),
    )
    delete_last_commit(output_dir)
    deliver(2)
    assert_same_rows(
        stream(spark, str(data_dir), str(output_dir), files_per_batch=1),
        run_sql(sql, awkward_dir),
    )
