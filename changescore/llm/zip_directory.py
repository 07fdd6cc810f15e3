"""Locate the members of a ZIP or ZIP64 file from its central directory, without a full scan."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from changescore.llm.files import read_exactly

STORED, DEFLATED = 0, 8

# ZIP record signatures and layouts; `x` skips unused fields.
_END_MARK = b"PK\x05\x06"
_END = struct.Struct("<4s8xIIH")
_LOCATOR_MARK = b"PK\x06\x07"
_LOCATOR = struct.Struct("<4s4xQ4x")
_END64_MARK = b"PK\x06\x06"
_END64 = struct.Struct("<4s36xQQ")
_ENTRY_MARK = b"PK\x01\x02"
_ENTRY = struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_MARK = b"PK\x03\x04"
_LOCAL = struct.Struct("<4s22xHH")
_ZIP64_FIELD = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ZipMember:
    """A file in a ZIP archive, with its compression method and the byte range of its data."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of an archive. Raise `ValueError` if it is corrupt or encrypted."""
    directory = read_exactly(file, *_find_central_directory(file))
    position = 0
    while position < len(directory):
        entry = _unpack(_ENTRY, _ENTRY_MARK, directory, position)
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_end = position + _ENTRY.size + name_size
        name = directory[name_end - name_size : name_end]
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"member {name} is encrypted")
        extra = directory[name_end : name_end + extra_size]
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset], extra
        )
        local_sizes = _unpack(
            _LOCAL, _LOCAL_MARK, read_exactly(file, header_offset, _LOCAL.size)
        )
        yield ZipMember(
            name, method, header_offset + _LOCAL.size + sum(local_sizes), size
        )
        position = name_end + extra_size + comment_size


def iter_member_chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's content in chunks, decompressing it if it is deflated."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"member {member.name} uses the unknown method {member.method}"
        )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for start in range(0, member.size, _CHUNK_BYTES):
        chunk = read_exactly(
            file, member.offset + start, min(_CHUNK_BYTES, member.size - start)
        )
        yield chunk if member.method == STORED else decompressor.decompress(chunk)


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    tail_size = min(file.size(), _LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_exactly(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    end = max(0, len(tail) - _END.size + len(_END_MARK))
    while (end := tail.rfind(_END_MARK, 0, end)) >= 0:
        size, offset, comment_size = _unpack(_END, _END_MARK, tail, end)
        if end + _END.size + comment_size != len(tail):
            continue
        if end >= _LOCATOR.size and tail.startswith(_LOCATOR_MARK, end - _LOCATOR.size):
            (end64,) = _unpack(_LOCATOR, _LOCATOR_MARK, tail, end - _LOCATOR.size)
            size, offset = _unpack(
                _END64, _END64_MARK, read_exactly(file, end64, _END64.size)
            )
        return offset, size
    raise ValueError("the file does not end with a ZIP directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    position = 0
    while _ZIP64_SENTINEL in values:
        if position + 4 > len(extra):
            raise ValueError("a directory entry lacks its ZIP64 field")
        header_id, size = struct.unpack_from("<HH", extra, position)
        if header_id == _ZIP64_FIELD:
            layout = f"<{values.count(_ZIP64_SENTINEL)}Q"
            zip64_values = iter(struct.unpack_from(layout, extra, position + 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        position += 4 + size
    return values


def _unpack(
    layout: struct.Struct, signature: bytes, data: bytes, position: int = 0
) -> tuple:
    if len(data) < position + layout.size or not data.startswith(signature, position):
        raise ValueError(
            f"the ZIP structure is damaged: a record {signature!r} is missing"
        )
    return layout.unpack_from(data, position)[1:]
