"""Read and validate uploaded daily readings: semicolon-delimited files with a header, one per site and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronopanel.sources.tables import DAILY_MEASURES, UPLOAD_LINES

UPLOAD_FIELDS = ("obs_date", "season", *DAILY_MEASURES)
LINE_KEY = ("site_id", "line_id")


def _field_pattern(value_pattern: str) -> str:
    """Return a regex for `value_pattern`, optionally double-quoted and padded with spaces or carriage returns."""
    return rf'[ \r]*+(?:"(?:{value_pattern})"|(?:{value_pattern}))[ \r]*+'


_DATE_PATTERN = _field_pattern("(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
_SEASON_PATTERN = _field_pattern("[0-9]|NA|")
_NUMBER_PATTERN = _field_pattern(r"-?[0-9]++(?:\.[0-9]++)?|NA|")

_LEADING_DATE_PATTERN = rf"\A{_DATE_PATTERN};"
_NUMERIC_FIELDS_PATTERN = (
    rf"\A[^;]*+;{_SEASON_PATTERN}(?:;{_NUMBER_PATTERN}){{{len(DAILY_MEASURES)}}}\z"
)


def read_upload_files(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Read the files in `upload_dir/site_id=<id>/` line by line, with the `UPLOAD_LINES` schema plus `has_header`.

    `has_header` is true if the file's first line lists the expected fields in the expected order. `line_id` is a hash
    of the site, file name, line number and text: it is stable when a file is re-uploaded or appended to, and changes
    when the line is corrected.
    """
    lines_df = spark.read.schema("line_text string, site_id bigint").text(
        upload_dir, lineSep="\n"
    )
    lines_df = lines_df.select(
        "*",
        F.col("_metadata").alias("file"),
        F.monotonically_increasing_id().alias("order"),
    )
    file_window = Window.partitionBy("file.file_path").orderBy(
        "file.file_block_start", "order"
    )
    header = F.regexp_replace(
        F.first("line_text").over(file_window), '[\ufeff \r"]', ""
    )
    metadata_cols = {
        "file_id": F.xxhash64("site_id", "file.file_name"),
        "line_no": F.row_number().over(file_window),
        "uploaded_at": F.col("file.file_modification_time").cast("timestamp_ntz"),
        "has_header": header == ";".join(UPLOAD_FIELDS),
    }
    line_id = F.xxhash64("file_id", "line_no", F.rtrim("line_text", F.lit("\r")))
    return (
        lines_df.withColumns(metadata_cols)
        .withColumn("line_id", line_id)
        .select(*UPLOAD_LINES.schema.names, "has_header")
    )


def parse_upload_lines(lines_df: DataFrame) -> DataFrame:
    """Validate and parse every line after the header, adding a `status` column and the typed fields.

    The status is the first match of 'bad_header' (`has_header` is present and false; includes the
    file's first line), 'bad_shape' (null text or the wrong number of fields), 'bad_date' (not a valid
    yyyy-MM-dd date), 'bad_number' (a field that is not empty, NA or a plain decimal number; a single
    digit for the season) and 'ok'. All parsed fields are null for an invalid line.
    """
    text = F.col("line_text")
    fields = F.col("_fields")
    date = F.get(fields, 0).try_cast("date")
    has_header = (
        F.col("has_header") if "has_header" in lines_df.columns else F.lit(True)
    )
    status = (
        F.when(~has_header, "bad_header")
        .when(text.isNull() | (F.size(fields) != len(UPLOAD_FIELDS)), "bad_shape")
        .when(~text.rlike(_LEADING_DATE_PATTERN) | date.isNull(), "bad_date")
        .when(~text.rlike(_NUMERIC_FIELDS_PATTERN), "bad_number")
        .otherwise("ok")
    )
    field_types = {"obs_date": "date", "season": "int"}
    is_valid = F.col("status") == "ok"
    typed_cols = {
        name: F.when(
            is_valid & ~fields[index].isin("", "NA"),
            fields[index].try_cast(field_types.get(name, "double")),
        )
        for index, name in enumerate(UPLOAD_FIELDS)
    }
    # Valid fields have padding and quotes only around the value, so it is safe to strip them from the whole line.
    return (
        lines_df.filter((F.col("line_no") > 1) | ~has_header)
        .withColumn("_fields", F.split(F.regexp_replace(text, r'[ \r"]', ""), ";"))
        .withColumn("status", status)
        .withColumns(typed_cols)
        .drop("_fields", "has_header")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines from `parse_upload_lines` in their raw form, with the rejection `reason`."""
    return (
        parsed_df.filter(F.col("status") != "ok")
        .drop(*UPLOAD_FIELDS)
        .withColumnRenamed("status", "reason")
    )
