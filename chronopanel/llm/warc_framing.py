"""Split the bytes of a web archive into records, resynchronising after corrupt data.

A record is accepted only if it passes validation: the checksum of its gzip member, a blank line at the end of its
declared length, and its block digest if present. Anything else is skipped up to the next valid record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

# How far a range must be buffered past its end. Also the maximum size of a record header.
LOOKAHEAD_BYTES = 1 << 20

_RECORD_START = re.compile(rb"WARC/\d+\.\d+\r?\n")
_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_RECORD_OR_MEMBER_START = re.compile(
    _RECORD_START.pattern + b"|" + _MEMBER_START.pattern
)
_HEADER_END = re.compile(rb"\n\r?\n")
_RECORD_END = re.compile(rb"(?:\r?\n){2,}|[\r\n]*\Z")
HEADER_CONTINUATION = re.compile(rb"\r?\n[ \t]+")


class Frame(NamedTuple):
    """A parsed record: header `fields` keyed by lowercase name, and either a content `block` or an `error`."""

    fields: dict[str, str]
    block: bytes | None = None
    error: str | None = None


class ByteRange(NamedTuple):
    """A file split that owns the records starting in its first `size` bytes. `beyond` reads past the `data` buffer."""

    data: bytes
    size: int
    is_first: bool = True
    beyond: Callable[[int, int], bytes] | None = None

    def read(self, start: int, length: int) -> bytes:
        """Read `length` bytes from offset `start`, or fewer at the end of the file."""
        use_buffer = start + length <= len(self.data) or not self.beyond
        return (
            self.data[start : start + length]
            if use_buffer
            else self.beyond(start, length)
        )


class _CorruptRecordError(Exception):
    """Raised for a corrupt record, with the error message and any parsed header fields as arguments."""


def is_compressed(prefix: bytes) -> bool:
    """Detect from its leading bytes whether a file consists of gzip members."""
    first_marker = _RECORD_OR_MEMBER_START.search(prefix)
    return bool(first_marker and _MEMBER_START.match(first_marker[0]))


def iter_frames(source: ByteRange, compressed: bool) -> Iterator[Frame]:
    """Yield the records in a range. Each corrupt region yields one error, in the range of the preceding record."""
    marker, read_next = (
        (_MEMBER_START, _read_gzip_member)
        if compressed
        else (_RECORD_START, _read_record)
    )
    start, needs_resync = 0, not source.is_first
    while source.read(start, 1):
        if needs_resync:
            match = marker.search(source.data, start)
            if not match or (start := match.start()) >= source.size:
                return
        try:
            frames, end = read_next(source, start)
        except _CorruptRecordError as error:
            if not needs_resync:
                yield Frame(error.args[1], error=error.args[0])
            start, needs_resync = start + 1, True
            continue
        if start >= source.size:
            return
        yield from frames
        start, needs_resync = end, False


def _read_gzip_member(source: ByteRange, start: int) -> tuple[Iterable[Frame], int]:
    """Decompress the gzip member at `start` and return its records and end offset."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (
            compressed_chunk := source.read(start, 1 << 14)
        ):
            chunks.append(decompressor.decompress(compressed_chunk))
            start += len(compressed_chunk)
    except zlib.error as error:
        raise _CorruptRecordError("broken compression", {}) from error
    if not decompressor.eof:
        raise _CorruptRecordError("broken compression", {})
    content = b"".join(chunks)
    return iter_frames(ByteRange(content, len(content)), compressed=False), start - len(
        decompressor.unused_data
    )


def _read_record(source: ByteRange, start: int) -> tuple[Iterable[Frame], int]:
    """Return the record at `start` and its end offset. Framing uses Content-Length, so any bytes are allowed."""
    if not _RECORD_START.match(head := source.read(start, 4096)):
        raise _CorruptRecordError("bytes outside any record", {})
    if not (
        header_end := _HEADER_END.search(head)
        or _HEADER_END.search(head := source.read(start, LOOKAHEAD_BYTES))
    ):
        raise _CorruptRecordError("cut short", {})
    lines = (
        HEADER_CONTINUATION.sub(b" ", head[: header_end.start()])
        .decode(errors="replace")
        .split("\n")[1:]
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch("[0-9]{1,10}", fields.get("content-length", "")):
        raise _CorruptRecordError("no Content-Length", fields)

    start = start + header_end.end()
    length = int(fields["content-length"])
    if not (tail := source.read(start + length - 1, 256)):
        raise _CorruptRecordError("cut short", fields)
    if not (record_end := _RECORD_END.match(tail, 1)):
        raise _CorruptRecordError("wrong Content-Length", fields)
    block = source.read(start, length)
    # An overstated Content-Length can land on a blank line by chance, but it will then be inside a later record.
    if (
        record_end.end() < len(tail)
        and not _RECORD_START.match(tail, record_end.end())
        and _RECORD_START.search(block)
    ):
        raise _CorruptRecordError("wrong Content-Length", fields)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong digest", fields)
    return [Frame(fields, block)], start + length - 1 + record_end.end()


def _matches_digest(block: bytes, declared_digest: str) -> bool:
    """Check a block against a hex or base32 digest. Missing digests and unsupported algorithms always pass."""
    algorithm, _, value = declared_digest.lower().rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
