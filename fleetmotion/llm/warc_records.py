"""Encode and decode WARC 1.1 records, one gzip member per record to allow byte-range reads."""

import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard WARC profile for revisit records whose payload is unchanged.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_SCAN_BYTES = 1 << 16


class WarcRecord(NamedTuple):
    """A record's WARC header fields and HTTP response body."""

    fields: dict[str, str]
    payload: bytes


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for a WARC header, or return ``about:blank`` if it is missing."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def encode_record(
    fields: Mapping[str, object],
    payload: bytes,
    content_length: int,
    compression_level: int,
) -> bytes:
    """Encode an HTML response as a gzipped WARC record, omitting fields that are ``None``.

    ``content_length`` is the body size declared in the HTTP header.
    """
    block = _HTTP_HEADER_TEMPLATE % content_length + _BLANK_LINE + payload
    content_fields = {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = [
        f"{name}: {value}"
        for name, value in {**fields, **content_fields}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *header_lines]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compression_level, _GZIP_WBITS
    )


def decode_record(gzip_member: bytes | memoryview) -> WarcRecord:
    """Decode the record in one gzip member. Raises an error if it is truncated or corrupt."""
    return _parse_record(zlib.decompress(gzip_member, _GZIP_WBITS))


def scan_records(stream: BinaryIO) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield ``(offset, compressed length, record)`` for each record in a WARC stream."""
    offset, data = 0, stream.read(_SCAN_BYTES)
    while data:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not data:
                raise ValueError(f"the file ends inside the record at offset {offset}")
            parts.append(decompressor.decompress(data))
            length += len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data or stream.read(_SCAN_BYTES)
        yield offset, length, _parse_record(b"".join(parts))
        offset += length


def _parse_record(record: bytes) -> WarcRecord:
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block_size = len(rest) - len(_BLANK_LINE)
    if not version.startswith("WARC/") or fields.get("Content-Length") != str(
        block_size
    ):
        raise ValueError("these bytes are not one whole WARC record")
    return WarcRecord(fields, rest[:block_size].partition(_BLANK_LINE)[2])


class ByteRange(NamedTuple):
    """The location of one record in a WARC file."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def coalesce(
    ranges: Iterable[ByteRange], max_gap: int, max_read: int
) -> Iterator[list[ByteRange]]:
    """Group sorted ranges into reads of up to ``max_read`` bytes with gaps of at most ``max_gap``."""
    group: list[ByteRange] = []
    for byte_range in ranges:
        if group and (
            byte_range.file != group[0].file
            or byte_range.offset - group[-1].end > max_gap
            or byte_range.end - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group
