"""The input tables of the monitoring network and their declared schemas.

Each table is stored in the data directory as `NAME.parquet`, either a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chronopanel.sources.storage import is_file

# The primary particulate matter sensor and its backups, in fallback order.
SENSORS = ("pm_centre", "pm_park", "pm_south", "pm_east")

HOURLY_MEASURES = (
    "pm_park",
    "pm_south",
    "pm_east",
    "pm_centre",
    "dew_point",
    "humidity",
    "pressure",
    "temperature",
    "wind_speed",
    "precip",
    "precip_cum",
)
DAILY_MEASURES = tuple(measure for measure in HOURLY_MEASURES if measure != "pressure")

# Sentinel value reported by a faulty rain gauge.
FAULT_CODE = 999990.0


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Table:
    """A named Parquet table and its required schema."""

    name: str
    ddl: str

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.ddl)

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema. No file is opened until the plan is executed."""
        return spark.read.schema(self.ddl).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like `read`, but first validate the stored schema against the declared one.

        Jobs that publish output use this, because a column missing from a Parquet file is silently read as null.
        """
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        df = self.read(spark, data_dir)
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'absent')}"
            for name, expected_type in df.dtypes
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.path(data_dir)}: {'; '.join(mismatches)}")
        return df

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a file stream with its declared schema."""
        path = self.path(data_dir)
        if is_file(spark, path):
            # The streaming file source requires a directory or a glob, so match a single file with a glob.
            path = f"{data_dir}/{{{self.name}}}.parquet"
        return (
            spark.readStream.schema(self.ddl)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )


def _double_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


HOURLY_READINGS = Table(
    "hourly_readings",
    "reading_id bigint, site_id bigint, device_id bigint, "
    "obs_year int, obs_month int, obs_day int, obs_hour int, season int, "
    f"{_double_columns_ddl(HOURLY_MEASURES)}, received_at timestamp_ntz",
)
DAILY_READINGS = Table(
    "daily_readings",
    f"site_id bigint, obs_date date, season int, {_double_columns_ddl(DAILY_MEASURES)}",
)
UPLOAD_LINES = Table(
    "upload_lines",
    "line_id bigint, file_id bigint, site_id bigint, line_no int, line_text string, "
    "uploaded_at timestamp_ntz",
)
ISSUED_FORECASTS = Table(
    "issued_forecasts",
    "forecast_id bigint, site_id bigint, model_type string, cutoff_date date, target_date date, "
    "yhat double, yhat_lower double, yhat_upper double, issued_at timestamp_ntz",
)
MONTHLY_COUNTS = Table(
    "monthly_counts", "route_name string, month_text string, passengers bigint"
)
SITES = Table(
    "sites", "site_id bigint, site_name string, country_code string, site_notes string"
)
INTERVENTIONS = Table(
    "interventions",
    "intervention_id bigint, site_id bigint, effect_kind string, start_date date, remark string",
)
HOLIDAY_DATES = Table(
    "holiday_dates", "country_code string, holiday_date date, holiday_name string"
)
