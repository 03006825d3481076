"""Byte-level parsing of WARC records and HTTP messages, for which Spark has no built-in reader."""

import gzip
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_READ_BYTES = 16 * 1024
_BLOCK_READ_BYTES = 1 << 20
_MAX_BUFFERED_BYTES = 16 << 20
_CRLF = b"\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,32}")
_CHUNK_SIZE_PATTERN = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcRecord(NamedTuple):
    """A parsed record. ``start`` and ``end`` are file offsets; ``block`` is None if it exceeds the size limit."""

    headers: dict[str, str]
    block: bytes | None
    block_md5: str
    start: int
    end: int


class BodyDecodeError(Exception):
    """Raised when an HTTP body cannot be decoded. The argument is the reason code."""


class BoundedReader(io.RawIOBase):
    """A seekable file wrapper that reports EOF at a given offset and never reads past it."""

    def __init__(self, file: BinaryIO, end: int):
        self._file = file
        self._end = end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        data = self._file.read(max(0, min(len(buffer), self._end - self._file.tell())))
        buffer[: len(data)] = data
        return len(data)


def iter_records(file: io.BufferedReader, max_block_bytes: int) -> Iterator[WarcRecord]:
    """Yield each complete record of a seekable file, stopping at the first corrupt or truncated one."""
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    start = file.seek(0)
    if not is_gzipped:
        while record_fields := _read_record(file, max_block_bytes):
            end = file.tell()
            yield WarcRecord(*record_fields, start, end)
            start = end
        return
    while member := _read_gzip_member(file):
        content, end = member
        while content.peek(1):
            if not (record_fields := _read_record(content, max_block_bytes)):
                return
            yield WarcRecord(*record_fields, start, end)
        start = file.seek(end)


def parse_http_message(
    block: bytes,
) -> tuple[dict[str, str], bytes] | tuple[None, None]:
    """Return the headers and raw body of the HTTP message in a block, or ``(None, None)`` if there is none."""
    raw_headers, separator, body = block.partition(_DOUBLE_CRLF)
    if not separator or b"HTTP/" not in raw_headers.partition(_CRLF)[0]:
        return None, None
    return _parse_headers(raw_headers), body


def decode_body(
    headers: dict[str, str] | None, body: bytes | None, max_bytes: int
) -> bytes:
    """Decode any declared chunked and gzip encoding of a body returned by :func:`parse_http_message`."""
    if headers is None:
        raise BodyDecodeError("bad_http_message")
    try:
        if body and "chunked" in headers.get("transfer-encoding", "").lower():
            body = b"".join(_chunks(body))
        if "gzip" in headers.get("content-encoding", "").lower():
            body = b"".join(
                _read_chunks(gzip.GzipFile(fileobj=io.BytesIO(body)), max_bytes + 1)
            )
    except (ValueError, OSError, EOFError, zlib.error) as error:
        raise BodyDecodeError("bad_http_message") from error
    if len(body) > max_bytes:
        raise BodyDecodeError("too_large")
    return body


def _read_record(
    stream: BinaryIO, max_block_bytes: int
) -> tuple[dict[str, str], bytes | None, str] | None:
    raw_headers = bytearray(stream.read(5))
    if raw_headers != b"WARC/":
        return None
    while not raw_headers.endswith(_DOUBLE_CRLF):
        if not (line := stream.readline(_MAX_BUFFERED_BYTES - len(raw_headers))):
            return None
        raw_headers += line
    headers = _parse_headers(raw_headers)
    if not _CONTENT_LENGTH_PATTERN.fullmatch(headers.get("content-length", "")):
        return None
    length = int(headers["content-length"])
    digest = hashlib.md5(usedforsecurity=False)
    chunks = []
    for chunk in _read_chunks(stream, length):
        digest.update(chunk)
        if length <= max_block_bytes:
            chunks.append(chunk)
    if stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
        return None
    return (
        headers,
        b"".join(chunks) if length <= max_block_bytes else None,
        digest.hexdigest(),
    )


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length and (chunk := stream.read(min(length, _BLOCK_READ_BYTES))):
        length -= len(chunk)
        yield chunk


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Map lowercase header names to trimmed values, skipping the start line. Repeated headers keep the first value."""
    headers = {}
    for line in raw_headers.decode("utf-8", "ignore").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            headers.setdefault(name.strip().lower(), value.strip())
    return headers


def _read_gzip_member(file: io.BufferedReader) -> tuple[BinaryIO, int] | None:
    """Return the content and end offset of the gzip member at the current position, or None if corrupt or empty.

    A large member is not buffered during validation; it is decompressed again as its content is read.
    """
    start = file.tell()
    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
    chunks = []
    size = 0
    while not decompressor.eof:
        if not (compressed := file.peek(1)[:_GZIP_READ_BYTES]):
            return None
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            return None
        end = file.seek(len(compressed) - len(decompressor.unused_data), io.SEEK_CUR)
        size += len(chunk)
        if size <= _MAX_BUFFERED_BYTES:
            chunks.append(chunk)
    if size > _MAX_BUFFERED_BYTES:
        file.seek(start)
        return gzip.GzipFile(fileobj=BoundedReader(file, end), mode="rb"), end
    return (io.BufferedReader(io.BytesIO(b"".join(chunks))), end) if size else None


def _chunks(body: bytes) -> Iterator[bytes]:
    offset = 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return
        if not body.startswith(_CRLF, end):
            break
        yield body[size_match.end() : end]
        offset = end + len(_CRLF)
    raise ValueError("broken chunked encoding")
