"""Resolve "304 Not Modified" revisit records in a web archive to the content they refer to.

Each revisit is as-of joined to the latest earlier full response for the same canonical URL. If their validators match,
it gets that response's payload and its headers, updated as a cache would update them (RFC 9111). The join is a running
`last` over both record types in time order, split into blocks so that a heavily captured URL is spread across many
tasks. Payloads are excluded from the as-of join and shuffled only once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.llm.warc import header_fields, header_value
from chronopanel.operators.blocks import BLOCK_ROWS, split_into_blocks
from chronopanel.operators.skew import skew_join
from chronopanel.sources.storage import materialize

# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"

# Headers that apply to a single connection and are never cached.
_HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)

# Headers that describe the stored payload, so a 304 cannot update them.
_PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "transfer-encoding",
)


def with_canonical_url(df: DataFrame, source_col: str) -> DataFrame:
    """Add a `url` column with the canonical form of `source_col`, or null if it is not an absolute URL.

    Lowercases the scheme and host, replaces an empty path with "/", and sorts the query parameters. Removes the user
    info, default port, fragment and tracking parameters.
    """
    pattern = (
        r"^\s*([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#\s]+)([^?#]*)\??([^#]*)"
    )
    scheme, host, path, query = (
        F.regexp_extract(source_col, pattern, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), "^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    path_query = F.concat(
        F.regexp_replace(path, "^$", "/"),
        F.lit("?"),
        F.array_join(F.sort_array(params), "&"),
    )
    return df.withColumn(
        "url",
        F.concat(
            F.nullif(origin, F.lit("")),
            F.regexp_replace(path_query, r"^([^?]*)\?$", "$1"),
        ),
    )


def _with_latest_response(captures: DataFrame, block_rows: int) -> DataFrame:
    """Return the revisits in `captures`, each with a `response` struct for the latest earlier full response, if any."""
    captures = captures.withColumn("resource", F.coalesce("url", F.lit("")))
    # Revisits sort first on timestamp ties, so they match only strictly earlier responses.
    blocks = split_into_blocks(
        captures, ["resource"], ["captured_at", "is_response", "capture"], block_rows
    )
    fields = ("captured_at", "capture", "record_id", "payload_digest", "http_head")
    rows = blocks.rows.withColumn(
        "response", F.when(F.col("is_response"), F.struct(*fields))
    )
    preceding_blocks = blocks.across.rowsBetween(Window.unboundedPreceding, -1)
    carry_in = blocks.summarise(rows, F.max("response").alias("response")).select(
        *blocks.index,
        F.last("response", ignorenulls=True).over(preceding_blocks).alias("carried"),
    )
    window = blocks.within.rowsBetween(Window.unboundedPreceding, 0)
    revisits = rows.withColumn(
        "response", F.last("response", ignorenulls=True).over(window)
    ).filter("NOT is_response")
    return revisits.join(carry_in, blocks.index, "left").withColumn(
        "response", F.coalesce("response", "carried")
    )


def _validation_outcome() -> Column:
    """Compare the strongest validator present in both records: ETag, then Last-Modified, then the payload digest."""
    new_head = F.col("http_head")
    stored_head = F.col("response.http_head")
    etag = header_value(new_head, "ETag")
    stored_etag = header_value(stored_head, "ETag")
    # A weak ETag also matches a stored strong ETag with the same value, but not vice versa.
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    date_matches = header_value(new_head, "Last-Modified") == header_value(
        stored_head, "Last-Modified"
    )
    is_match = F.coalesce(
        etag_matches,
        date_matches,
        F.col("payload_digest") == F.col("response.payload_digest"),
    )
    outcome = (
        F.when(is_match, "resolved").when(~is_match, "mismatch").otherwise("unverified")
    )
    return F.when(F.isnull("response"), "orphan").otherwise(outcome)


def _with_merged_headers(revisits: DataFrame) -> DataFrame:
    """Add `headers`: the response's retained headers, followed by the revisit's headers that may override them."""

    def drop_headers(headers_col: str, names: Column) -> Column:
        return F.filter(
            headers_col, lambda field: ~F.array_contains(names, field["name"])
        )

    def parse_connection_options(head: Column) -> Column:
        return F.split(
            F.lower(F.coalesce(header_value(head, "Connection"), F.lit(""))), " *, *"
        )

    stored_head = F.col("response.http_head")
    new_head = F.coalesce("http_head", F.lit(""))
    parsed = revisits.withColumns(
        {
            "stored": header_fields(stored_head),
            "new": header_fields(new_head),
            "not_stored": F.concat(
                parse_connection_options(stored_head), F.lit([*_HOP_BY_HOP_HEADERS])
            ),
            "not_taken": F.concat(
                parse_connection_options(new_head),
                F.lit([*_HOP_BY_HOP_HEADERS, *_PAYLOAD_HEADERS]),
            ),
        }
    )
    allowed = {
        "stored": drop_headers("stored", F.col("not_stored")),
        "new": drop_headers("new", F.col("not_taken")),
    }
    return parsed.withColumns(allowed).withColumn(
        "headers", F.concat(drop_headers("stored", F.col("new.name")), "new")
    )


def resolve_revisits(records: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must have the `warc.parse_archives` schema.

    The columns are `record_id`, `url`, `captured_at`, `outcome`, `response_id`, `response_at`, `headers` and `payload`.
    The outcome is "resolved", "mismatch" if the validators differ, "unverified" if the records share no validator, or
    "orphan" if there is no earlier response, no URL or no timestamp. Only resolved rows have headers and a payload.

    A revisit is a record with the server-not-modified profile or status 304. A full response has status 200 and is
    neither truncated nor corrupt. Timestamp ties between responses are broken by the highest id. Duplicate responses
    are deduplicated, while duplicate revisits each produce a row. Extra input columns are ignored.
    """
    is_complete = (
        F.isnull("error")
        & F.isnotnull("payload")
        & ~F.coalesce("is_truncated", F.lit(False))
    )
    is_response = (
        (F.col("record_type") == "response")
        & (F.col("http_status") == 200)
        & is_complete
    )
    is_revisit = F.col("record_type").isin("revisit", "response") & (
        F.col("profile").endswith("/server-not-modified")
        | (F.col("http_status") == 304)
    )
    # Record ids may be null or reused, so the key also includes a content hash.
    capture_key = F.struct(
        "record_id",
        F.xxhash64("target_uri", "captured_at", "http_head", "payload").alias(
            "content"
        ),
    )
    records = records.withColumns(
        {"capture": capture_key, "is_response": F.coalesce(is_response, F.lit(False))}
    )

    captures = with_canonical_url(
        records.filter(F.col("is_response") | is_revisit), "target_uri"
    ).select(
        "url",
        "captured_at",
        "is_response",
        "capture",
        "record_id",
        "payload_digest",
        "http_head",
    )
    captures = materialize(captures).filter(
        "NOT is_response OR (url IS NOT NULL AND captured_at IS NOT NULL)"
    )
    revisits = _with_latest_response(captures, block_rows).withColumn(
        "outcome", _validation_outcome()
    )

    is_resolved = F.col("outcome") == "resolved"
    revisits = materialize(
        _with_merged_headers(revisits).select(
            "record_id",
            "url",
            "captured_at",
            "outcome",
            F.col("response.record_id").alias("response_id"),
            F.col("response.captured_at").alias("response_at"),
            F.when(is_resolved, F.col("headers")).alias("headers"),
            F.col("capture").alias("revisit"),
            F.when(is_resolved, F.col("response.capture")).alias("capture"),
        )
    )
    payloads = records.filter("is_response").select("capture", "payload")
    return skew_join(
        revisits, payloads, ["capture"], "revisit", how="left", once=True
    ).drop("capture", "revisit")
