"""Tests for WARC parsing and revisit resolution. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from chronopanel.llm.queries import archive_revisits
from chronopanel.llm.revisits import resolve_revisits, with_canonical_url
from chronopanel.llm.warc import parse_archives, read_archives
from chronopanel.session import create_small_dataframe
from tests.comparison import collect_by_key

PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)


def make_warc_record(record_type, record_id, url, second, block, extra=""):
    header = f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n{extra}"
    header += f"WARC-Date: 2024-01-01T00:00:{second:02}Z\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def response(
    record_id, url, second, headers='ETag: "1"', status=200, body=None, extra=""
):
    block = f"HTTP/1.1 {status} OK\r\n{headers}\r\n\r\n".encode() + (
        record_id.encode() if body is None else body
    )
    return make_warc_record("response", record_id, url, second, block, extra)


def revisit(record_id, url, second, headers='ETag: "1"'):
    return make_warc_record(
        "revisit",
        record_id,
        url,
        second,
        f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n\r\n".encode(),
        PROFILE_HEADER,
    )


def parse_archive_bytes(spark, *archives):
    return parse_archives(
        create_small_dataframe(
            spark, [(archive,) for archive in archives], "content binary"
        )
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_payloads_round_trip(spark, tmp_path, pack):
    bodies = [
        b"",
        bytes(range(256)) * 20_000,
        b"\r\n\r\n" + response("inner", "http://a.test/", 0),
    ]
    records = [
        response(f"r{i}", "<http://a.test/>", i, body=body)
        for i, body in enumerate(bodies)
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(map(pack, records)))
    rows = read_archives(spark, str(tmp_path)).orderBy("captured_at").collect()
    assert [(row.payload, row.http_status, row.target_uri) for row in rows] == [
        (body, 200, "http://a.test/") for body in bodies
    ]


def test_reports_corruption_and_continues_parsing(spark):
    valid_record = response("good", "http://a.test/", 0)
    archives = (
        b"junk\nmore\n" + valid_record,
        valid_record[:-9],
        b"WARC/1.0\r\n\r\nlost\r\n" + valid_record,
        gzip.compress(valid_record)[:30],
    )
    errors = sorted(
        row.error or ""
        for row in parse_archive_bytes(spark, *archives, None, b"").collect()
    )
    assert errors == [
        "",
        "",
        "broken compression",
        "bytes outside any record",
        "cut short",
        "no Content-Length",
    ]


def flip_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset + 1 :]


def adjust_content_length(data, delta):
    declared_length = int(data.partition(b"Content-Length: ")[2].partition(b"\r")[0])
    return data.replace(
        b"Length: %d" % declared_length, b"Length: %d" % (declared_length + delta), 1
    )


def with_digest(data):
    digest = base64.b32encode(
        hashlib.sha1(data.partition(b"\r\n\r\n")[2][:-4]).digest()
    )
    return data.replace(b"\r\n", b"\r\nWARC-Block-Digest: sha1:" + digest + b"\r\n", 1)


# Each case pairs an encoder applied to every record with a function that corrupts one encoded record.
CORRUPTION_CASES = {
    "checksum": (gzip.compress, lambda member: flip_byte(member, len(member) - 6)),
    "deflated": (gzip.compress, lambda member: flip_byte(member, 40)),
    "stored": (
        lambda data: gzip.compress(data, 0),
        lambda member: flip_byte(member, len(member) - 20),
    ),
    "magic": (gzip.compress, lambda member: flip_byte(member, 0)),
    "halved": (gzip.compress, lambda member: member[: len(member) // 2]),
    "version": (bytes, lambda data: flip_byte(data, 1)),
    "short": (bytes, lambda data: adjust_content_length(data, -9)),
    "long": (bytes, lambda data: adjust_content_length(data, 1000)),
    "blank": (
        bytes,
        lambda data: adjust_content_length(data, 4 + data.index(b"\r\n\r\n")),
    ),
    "endless": (bytes, lambda data: adjust_content_length(data, 10**9)),
    "digest": (with_digest, lambda data: flip_byte(data, len(data) - 20)),
}


@pytest.mark.parametrize("range_bytes", [10**6, 777])
def test_corrupt_record_does_not_affect_others_for_any_split_size(
    spark, tmp_path, range_bytes
):
    bodies = [random.Random(i).randbytes(2000 if i == 50 else 200) for i in range(100)]
    for case, (encode, corrupt) in CORRUPTION_CASES.items():
        encoded = [
            encode(response(f"{case} {i}", "http://a.test/", 0, body=body))
            for i, body in enumerate(bodies)
        ]
        (tmp_path / f"with {case}.warc").write_bytes(
            b"".join([*encoded[:2], corrupt(encoded[2]), *encoded[3:]])
        )
    rows = read_archives(spark, str(tmp_path), range_bytes).collect()
    valid_records = sorted(
        (row.record_id, row.payload) for row in rows if not row.error
    )
    assert valid_records == sorted(
        (f"{case} {i}", body)
        for case in CORRUPTION_CASES
        for i, body in enumerate(bodies)
        if i != 2
    )
    assert [row.payload for row in rows if row.error] == [None] * len(CORRUPTION_CASES)


def test_cross_file_revisit_skips_corrupt_response(spark, tmp_path):
    old, new = (
        gzip.compress(response(record_id, "http://a.test/", second))
        for second, record_id in enumerate(["old", "new"])
    )
    (tmp_path / "first.warc.gz").write_bytes(old + flip_byte(new, len(new) - 6))
    (tmp_path / "second.warc").write_bytes(revisit("again", "http://a.test/", 5))
    result_df = archive_revisits(spark, str(tmp_path), range_bytes=100).select(
        "record_id", "outcome", "payload"
    )
    assert result_df.collect() == [("again", "resolved", b"old")]


def test_canonical_urls(spark):
    expected_by_url = {
        "HTTP://User@Example.TEST:80?b=2&utm_source=x&a=1#top": "http://example.test/?a=1&b=2",
        "https://example.test:443/Path/?": "https://example.test/Path/",
        "https://example.test:80/a?q=why?": "https://example.test:80/a?q=why?",
        "not a url": None,
        None: None,
    }
    urls_df = create_small_dataframe(
        spark, [(url,) for url in expected_by_url], "given string"
    )
    assert dict(with_canonical_url(urls_df, "given").collect()) == expected_by_url


def test_http_validators_determine_revisit_outcome(spark):
    url = "http://a.test/"
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    records = [
        response("old", url, 1, 'ETag: "0"'),
        *[response("full", url, 2, f'ETag: "1"\r\n{last_modified}')] * 2,
        response("error page", url, 3, status=500),
        response("truncated", url, 4, extra="WARC-Truncated: length\r\n"),
        response("weak", "http://b.test/", 1, 'ETag: W/"1"'),
        revisit("same tag", "HTTP://A.test:80", 5),
        revisit("weak tag", url, 5, 'etag: W/"1"'),
        revisit("same date", url, 5, last_modified),
        revisit("stale tag", url, 5, f'ETag: "0"\r\n{last_modified}'),
        revisit("strong for weak", "http://b.test/", 5),
        revisit("no validator", url, 5, "Server: x"),
        make_warc_record("revisit", "no block", url, 5, b"", PROFILE_HEADER),
        revisit("same instant", url, 1, 'ETag: "0"'),
        revisit("no url", "", 5),
        revisit("no time", url, 99),
    ]
    conflicting_columns = {
        name: F.lit(0) for name in ("url", "response", "capture", "outcome")
    }
    results = collect_by_key(
        resolve_revisits(
            parse_archive_bytes(spark, *records).withColumns(conflicting_columns)
        ),
        "record_id",
    )
    assert {
        record_id: (row.outcome, row.payload) for record_id, row in results.items()
    } == {
        **dict.fromkeys(["same tag", "weak tag", "same date"], ("resolved", b"full")),
        **dict.fromkeys(["stale tag", "strong for weak"], ("mismatch", None)),
        **dict.fromkeys(["no validator", "no block"], ("unverified", None)),
        **dict.fromkeys(["same instant", "no url", "no time"], ("orphan", None)),
    }


def test_only_permitted_headers_are_merged(spark):
    response_headers = 'ETag: "1"\r\nContent-Length: 1\r\nLink: a\r\nLink: b\r\nServer: one\r\n two\r\nKeep-Alive: 5'
    revisit_headers = 'ETag: "1"\r\nContent-Length: 0\r\nLINK: c\r\nConnection: close, X-Hop\r\nX-Hop: 1\r\nAge: 3'
    records_df = parse_archive_bytes(
        spark,
        response("r", "http://a.test", 1, response_headers),
        revisit("v", "http://a.test", 2, revisit_headers),
    )
    expected = [
        ("content-length", "1"),
        ("server", "one two"),
        ("etag", '"1"'),
        ("link", "c"),
        ("age", "3"),
    ]
    assert resolve_revisits(records_df).first().headers == expected


def test_skewed_url_split_across_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    captures = [
        (f"c{n:03}", f"http://{rng.choice('aaaabc')}.test/", rng.randrange(60))
        for n in range(600)
    ]
    responses, revisits = captures[:40], captures[40:]
    records = [response(*capture) for capture in responses] + [
        revisit(*capture) for capture in revisits
    ]
    results = collect_by_key(
        resolve_revisits(parse_archive_bytes(spark, b"".join(records)), block_rows=8),
        "record_id",
    )
    for record_id, url, second in revisits:
        earlier = [
            (resp_second, resp_id)
            for resp_id, resp_url, resp_second in responses
            if resp_url == url and resp_second < second
        ]
        assert results[record_id].payload == (
            max(earlier)[1].encode() if earlier else None
        )


def test_empty_input_returns_no_revisits(spark):
    assert resolve_revisits(parse_archive_bytes(spark)).count() == 0
