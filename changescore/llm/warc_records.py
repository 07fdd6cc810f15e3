"""Serialize and parse WARC 1.1 records, and find record boundaries in unindexed files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

GZIP_FORMAT = 16 + zlib.MAX_WBITS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:x-no-url"
_BLANK_LINE = b"\r\n\r\n"
_NOT_IN_URLS = re.compile(r"[\x00-\x20\x7f]")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_INFLATE_CHUNK_BYTES = 16 << 10


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and carries the original payload's digest."""

    record_type: str | None
    record_id: str | None
    refers_to_record: str | None
    page_id: int | None
    url: str | None
    date: str | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Escape a URL for use in a header or index line, or return a placeholder for None."""
    return (
        _NO_URL if url is None else _NOT_IN_URLS.sub(lambda match: quote(match[0]), url)
    )


def format_record(record: Record) -> bytes:
    """Serialize a response, or a revisit without a payload if it refers to another record."""
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": target_uri(record.url),
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(record.payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if record.refers_to_record:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record.refers_to_record,
        }
    else:
        block += record.payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record, stripping any HTTP header from the payload."""
    data = (
        zlib.decompress(data, GZIP_FORMAT) if data[:2] == b"\x1f\x8b" else bytes(data)
    )
    fields, start, end = _parse_header(data)
    if end > len(data):
        raise ValueError("a WARC record is shorter than its header says")
    payload = data[start:end]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    is_revisit = fields.get("warc-type") == "revisit"
    header_digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    page_id = fields.get("warc-page-id", "")
    url = fields.get("warc-target-uri")
    return Record(
        record_type=fields.get("warc-type"),
        record_id=fields.get("warc-record-id"),
        refers_to_record=fields.get("warc-refers-to"),
        page_id=int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        url=None if url == _NO_URL else url,
        date=fields.get("warc-date"),
        payload_digest=header_digest if is_revisit else payload_digest(payload),
        payload=None if is_revisit else payload,
    )


def inflate_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int | None]]:
    """Decompress concatenated gzip members, yielding (content, member end offset or None)."""
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    position = 0
    member_end = 0
    for chunk in map(memoryview, chunks):
        while chunk:
            compressed = chunk[:_INFLATE_CHUNK_BYTES]
            content = decompressor.decompress(compressed)
            consumed_bytes = len(compressed) - len(decompressor.unused_data)
            chunk = chunk[consumed_bytes:]
            position = position + consumed_bytes
            yield content, position if decompressor.eof else None
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_FORMAT)
                member_end = position
    if member_end < position:
        raise ValueError("a gzip member is cut short")


def iter_record_end_offsets(chunks: Iterable[bytes], is_gzipped: bool) -> Iterator[int]:
    """Yield each WARC record's end offset. Gzipped files must have one member per record."""
    if is_gzipped:
        yield from (end for _, end in inflate_gzip_members(chunks) if end)
        return
    buffer, position = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        while _BLANK_LINE in buffer:
            record_size = _parse_header(buffer)[2] + len(_BLANK_LINE)
            if record_size > len(buffer):
                break
            del buffer[:record_size]
            position += record_size
            yield position
    if buffer:
        raise ValueError("a WARC file ends inside a record")


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return the header fields keyed by lowercase name, and the content block's start and end."""
    header_size = data.find(_BLANK_LINE)
    if header_size < 0 or not data.startswith(b"WARC/"):
        raise ValueError("no WARC record starts here")
    _, *lines = _FOLDED_LINE.sub(
        " ", data[:header_size].decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a WARC record does not state its length")
    start = header_size + len(_BLANK_LINE)
    return fields, start, start + int(fields["content-length"])
