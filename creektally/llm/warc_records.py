"""Serialize and parse WARC records (ISO 28500), reading content blocks lazily."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple

Headers = dict[str, str]

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_COMPRESSION_LEVEL = 3
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the "sl" extra field, which holds the member's compressed and uncompressed
# lengths. These let a reader skip a record without decompressing it; other tools ignore them.
_SIZED_MEMBER_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0" + b"sl\x08\0"
_UINT32_PAIR = struct.Struct("<II")


class WarcRecord(NamedTuple):
    """A record's headers (with lowercase names), lazy block reader and file offset.

    Reading from ``offset`` normally yields this record first. For gzip members without length
    metadata, it is the offset of the first such record, and later ones require scanning forward.
    """

    headers: Headers
    read_block: Callable[[], bytes]
    offset: int


def encode_record(
    headers: Mapping[str, str], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, as its own gzip member if compressed.

    Control characters in header values are percent-encoded.
    """
    escape = partial(re.sub, r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}")
    lines = (f"{name}: {escape(value)}" for name, value in headers.items())
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    compressed = zlib.compress(record, _COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    member_length = len(_SIZED_MEMBER_HEADER) + len(compressed) + 2 * _UINT32_PAIR.size
    lengths, trailer = (
        _UINT32_PAIR.pack(n, len(record)) for n in (member_length, zlib.crc32(record))
    )
    return b"".join([_SIZED_MEMBER_HEADER, lengths, compressed, trailer])


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records starting at the file's current position.

    A block that has not been read before advancing to the next record is skipped. Skipping seeks in
    uncompressed files and gzip members with length metadata, and otherwise decompresses the block in
    small chunks. A malformed or truncated record raises ``ValueError`` or a gzip error.
    """
    while True:
        start = file.tell()
        prefix = file.read(len(_SIZED_MEMBER_HEADER) + _UINT32_PAIR.size)
        file.seek(start)
        if prefix[: -_UINT32_PAIR.size] != _SIZED_MEMBER_HEADER:
            break
        end = start + _UINT32_PAIR.unpack_from(prefix, len(_SIZED_MEMBER_HEADER))[0]
        member = io.BufferedReader(_GzipMember(file, end), buffer_size=512)
        headers = _read_headers(member)
        yield WarcRecord(
            headers,
            partial(_read_member_block, member, _parse_content_length(headers)),
            start,
        )
        _skip_to(file, end)

    stream = gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
    while (headers := _read_headers(stream)) is not None:
        length = _parse_content_length(headers)
        end = stream.tell() + length
        yield WarcRecord(headers, partial(_read_exactly, stream, length), start)
        _skip_to(stream, end)
        if stream is file:
            start = end


def split_http(headers: Headers, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP status line and headers, if present, and its raw payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    http_headers, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return http_headers.decode(errors="replace"), b"".join(payload)


def join_http(http_headers: str | None, payload: bytes) -> bytes:
    """Combine HTTP headers and a payload into a block. Inverse of ``split_http``."""
    return (
        payload
        if http_headers is None
        else http_headers.encode() + _BLANK_LINE + payload
    )


class _GzipMember(io.RawIOBase):
    """A stream that decompresses a single gzip member on demand."""

    def __init__(self, file: BinaryIO, end: int):
        self._file, self._left = file, end - file.tell()
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = _read_exactly(
                    self._file, max(1, min(self._left, len(buffer)))
                )
                self._left -= len(compressed)
            decompressed = self._inflater.decompress(compressed, len(buffer))
        if self._left < 0:
            raise ValueError("a gzip member is longer than it says")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (version := stream.read(1)).isspace():
        pass
    if not version:
        return None
    if (version := version + stream.read(len(_VERSION_PREFIX) - 1)) != _VERSION_PREFIX:
        raise ValueError(f"a record starts with {version!r}")
    stream.readline()
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    return headers


def _parse_content_length(headers: Headers | None) -> int:
    length = (headers or {}).get("content-length", "")
    if not length.isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return int(length)


def _read_member_block(member: BinaryIO, length: int) -> bytes:
    block = _read_exactly(member, length)
    # Reading to the end verifies the member's checksum.
    member.read()
    return block


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length:
        raise ValueError("the file ends inside a record")
    return data


def _skip_to(stream: BinaryIO, end: int) -> None:
    if stream.tell() < end:
        stream.seek(end - 1)
        _read_exactly(stream, 1)
