"""Read web archives (WARC, ISO 28500) into a DataFrame of records."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chronopanel.llm.warc_framing import (
    HEADER_CONTINUATION,
    LOOKAHEAD_BYTES,
    ByteRange,
    Frame,
    iter_frames,
    is_compressed,
)
from chronopanel.session import parallelism

RANGE_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")

# Maps each output column to the WARC header field it is read from.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "is_truncated": "warc-truncated",
}
_FRAME_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_WARC_HEADER_BY_COLUMN, "error", "http_head"], pa.string()),
        "payload": pa.binary(),
    }
)


def _row(frame: Frame) -> tuple:
    """Convert a frame to a row matching `_FRAME_SCHEMA`."""
    (fields, block, error), http_head = frame, None
    if block and block.startswith(b"HTTP/"):
        separator = _BLANK_LINE.search(block)
        http_head = HEADER_CONTINUATION.sub(b" ", block[: separator.start()]).decode(
            "latin-1"
        )
        block = block[separator.end() :]
    return (
        *(fields.get(name) or None for name in _WARC_HEADER_BY_COLUMN.values()),
        error,
        http_head,
        block,
    )


def _read_content_frames(content: bytes | None) -> Iterator[Frame]:
    content = content or b""
    return iter_frames(ByteRange(content, len(content)), is_compressed(content))


def _read_range_frames(uri: str, start: int, size: int) -> Iterator[Frame]:
    file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    with file_system.open_input_file(path) as file:

        def read(offset: int, length: int) -> bytes:
            length = min(length, file.size() - start - offset)
            return file.read_at(length, start + offset) if length > 0 else b""

        source = ByteRange(read(0, size + LOOKAHEAD_BYTES), size, start == 0, read)
        yield from iter_frames(source, is_compressed(read(-start, LOOKAHEAD_BYTES)))


def _parse_records(
    sources_df: DataFrame, read_frames: Callable[..., Iterator[Frame]]
) -> DataFrame:
    """Call `read_frames` with the column values of each row of `sources_df` and return the parsed records."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for source_row in (row for batch in batches for row in zip(*batch.columns)):
            for frame in read_frames(*(value.as_py() for value in source_row)):
                rows.append(_row(frame))
                buffered_bytes += sum(map(len, filter(None, rows[-1])))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_FRAME_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_FRAME_SCHEMA)

    return sources_df.mapInArrow(
        parse_batches, from_arrow_schema(_FRAME_SCHEMA)
    ).withColumns(
        {
            "record_type": F.lower("record_type"),
            "target_uri": F.btrim("target_uri", F.lit("<>")),
            "captured_at": F.col("captured_at").try_cast("timestamp"),
            "is_truncated": F.isnotnull("is_truncated"),
            "http_status": F.regexp_extract(
                "http_head", r"^HTTP/\S+ +(\d{3})", 1
            ).try_cast("int"),
        }
    )


def header_value(headers: Column, name: str) -> Column:
    """Extract the value of the first header field called `name`, or null if it is missing or empty."""
    return F.nullif(
        F.btrim(
            F.regexp_extract(headers, rf"(?i)\n{name}:([^\r\n]*)", 1), F.lit(" \t")
        ),
        F.lit(""),
    )


def header_fields(headers: Column) -> Column:
    """Parse raw headers into an array of structs with a lowercase `name` and a `value`, preserving order."""

    def parse_field(line: Column) -> Column:
        parts = F.split(line, ":", 2)
        return F.struct(
            F.lower(F.trim(parts[0])).alias("name"),
            F.btrim(parts[1], F.lit(" \t")).alias("value"),
        )

    return F.transform(
        F.regexp_extract_all(headers, F.lit(r"\n([^:\r\n]+:[^\r\n]*)")), parse_field
    )


def parse_archives(archives_df: DataFrame) -> DataFrame:
    """Parse the WARC files (plain or gzipped) in the binary column `content` into one row per record.

    The output columns are `record_id`, `record_type`, `target_uri`, `captured_at`, `profile`, `payload_digest`,
    `is_truncated`, `error`, `http_head`, `payload` and `http_status`; missing values are null. Each corrupt region
    produces one row with an `error` and no payload, and parsing resumes at the next valid record. A gzip member must
    contain complete records and is decompressed in memory. Null or empty files produce no rows.
    """
    return _parse_records(
        archives_df.select(F.col("content").cast("binary")), _read_content_frames
    )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read WARC files of any size from `path`, with the same output as `parse_archives`.

    Spark reads files of up to `range_bytes` directly. Larger files are split into byte ranges of that size, which are
    read in parallel, and must be on a file system that Arrow can open. If a range starts inside a payload that is
    itself an archive stored verbatim, the nested archive's remaining records are misread as top-level records.
    """
    files_df = spark.read.format("binaryFile").load(path)
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges_df = files_df.where(F.col("length") > range_bytes).select(
        "_metadata.file_path", offsets, F.lit(range_bytes)
    )
    range_records_df = _parse_records(
        ranges_df.repartition(parallelism(spark, 4), *ranges_df.columns[:2]),
        _read_range_frames,
    )
    return parse_archives(files_df.where(F.col("length") <= range_bytes)).union(
        range_records_df
    )
