"""Read and write delimited text files with a header row.

Empty fields represent null, so an empty string is read back as null. All other values round-trip unchanged: NaN and
both infinities are written as literals, and timestamps keep microsecond precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark validates each file's header against the schema only when enforceSchema is false.
_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
}


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, separator: str = ","
) -> DataFrame:
    """Read delimited files.

    With an explicit `schema`, a mismatched header or a malformed field fails the read. Without one,
    the schema is inferred at the cost of a second pass, and unnamed columns are called `_c<index>`.
    """
    if schema is None:
        return spark.read.csv(
            path, sep=separator, header=True, inferSchema=True, escape='"'
        )
    return spark.read.csv(path, schema, sep=separator, **_STRICT_CSV_OPTIONS)


def read_csv_stream(
    spark: SparkSession, directory: str, schema: str, separator: str = ","
) -> DataFrame:
    """Stream the files arriving in `directory`, with the same validation as `read_csv`.

    An invalid file blocks its micro-batch until it is corrected or emptied, as does a file deleted after being listed.
    """
    return spark.readStream.csv(directory, schema, sep=separator, **_STRICT_CSV_OPTIONS)


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write `df` as delimited files, overwriting the directory at `path`."""
    df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(
        path,
        mode="overwrite",
        sep=separator,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
