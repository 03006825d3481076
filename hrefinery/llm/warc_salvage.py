"""A fault-tolerant WARC reader that resumes after corrupt data.

A record is valid only if its gzip checksum, version line, length, trailing CRLFs and block digest (if any) are correct.
When validation fails, the reader resynchronizes at the next gzip member or version line that passes all checks. The
skipped bytes are quarantined as one corrupt range, so records and corrupt ranges always cover the file exactly.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery import task_files
from hrefinery.llm.batches import map_rows
from hrefinery.operators.joins import join_lookup
from hrefinery.workspace import materialize

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = 11
_EMPTY_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_READ_CHUNK_BYTES = 8192
_SCAN_RESULT_SCHEMA = (
    "path string, byte_offset bigint, stored_bytes bigint, problem string"
)


class ScanResult(NamedTuple):
    """A byte range in a file: a corrupt range if ``problem`` is set, otherwise a valid record."""

    byte_offset: int
    stored_bytes: int
    problem: str | None
    headers: dict[str, str] | None = None
    block: bytes | None = None


def salvage_records(files: DataFrame, max_record_bytes: int = 1 << 28) -> DataFrame:
    """Stream each gzipped or uncompressed file in ``path`` and return one row per valid record or corrupt range.

    The columns are ``path``, ``byte_offset``, ``stored_bytes``, ``problem`` (null for valid records), ``headers``
    (keyed by lowercase name) and ``payload`` (the block without HTTP headers). ``max_record_bytes`` bounds task
    memory; larger records are reported as ``too_large`` ranges. If a gzip member contains multiple records, its bytes
    are attributed to the last one. Null paths and empty files produce no rows, duplicate paths are read again, and
    other columns are ignored. A file that cannot be opened fails the task, which Spark then retries.
    """
    scan = partial(_scan_files, max_record_bytes=max_record_bytes)
    return map_rows(
        files.select("path").dropna(),
        scan,
        f"{_SCAN_RESULT_SCHEMA}, headers map<string, string>, payload binary",
    )


def quarantine_corrupt_ranges(scan_results: DataFrame, log_folder: str) -> DataFrame:
    """Write corrupt ranges to a new Parquet table and return the valid records, reading the archives only once."""
    materialized = materialize(scan_results)
    materialized.filter("problem IS NOT NULL").select(
        "path", *ScanResult._fields[:3]
    ).write.parquet(log_folder)
    return materialized.filter("problem IS NULL").drop("problem")


def with_original_columns(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original_<name>`` for each given column, looked up from the response that a revisit record refers to.

    The value is null for other record types or if the response is missing. Responses with the same record ID are
    deduplicated by taking the minimum struct of their values.
    """
    warc_type = F.col("headers")["warc-type"]
    output_columns = [f"original_{name}" for name in columns]
    join_key = F.when(warc_type == "revisit", F.col("headers")["warc-refers-to"]).alias(
        "record_id"
    )
    originals = (
        records.filter(warc_type == "response")
        .select(
            F.col("headers")["warc-record-id"].alias("record_id"),
            F.struct(*columns).alias("values"),
        )
        .join(records.select(join_key).distinct(), "record_id", "left_semi")
        .groupBy("record_id")
        .agg(F.min("values").alias("values"))
        .select("record_id", "values.*")
        .toDF("record_id", *output_columns)
    )
    keyed_records = records.drop(*output_columns).select(
        F.struct("*").alias("row"), join_key
    )
    return join_lookup(keyed_records, originals, ["record_id"]).select(
        "row.*", *output_columns
    )


def scan_archive(file: BinaryIO, max_record_bytes: int) -> Iterator[ScanResult]:
    """Yield the valid records and corrupt ranges of a seekable file in offset order."""
    file_size = file.seek(0, io.SEEK_END)
    offset = 0
    corrupt_range = None
    while offset < file_size:
        try:
            for record in _read_records_at(file, offset, max_record_bytes):
                if corrupt_range:
                    yield corrupt_range._replace(
                        stored_bytes=offset - corrupt_range.byte_offset
                    )
                    corrupt_range = None
                yield record
                offset += record.stored_bytes
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or ScanResult(offset, 0, error.problem)
            offset = _find_next_record_start(
                file, error.resume_at or offset + 1, file_size
            )
    if corrupt_range:
        yield corrupt_range._replace(stored_bytes=file_size - corrupt_range.byte_offset)


class _CorruptRecordError(Exception):
    def __init__(self, problem: str, resume_at: int | None = None):
        super().__init__(problem)
        self.problem = problem
        self.resume_at = resume_at


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the current file position. At EOF, the file is positioned just past the member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read1(
                _READ_CHUNK_BYTES
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise _CorruptRecordError("bad_gzip") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not compressed:
                raise _CorruptRecordError("truncated")
        buffer[: len(data)] = data
        return len(data)


def _read_records_at(
    file: BinaryIO, offset: int, max_record_bytes: int
) -> Iterator[ScanResult]:
    file.seek(offset)
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    stream = (
        io.BufferedReader(_GzipMemberReader(file), _READ_CHUNK_BYTES)
        if is_gzipped
        else file
    )
    has_more = True
    while has_more:
        headers, block = _read_record(stream, max_record_bytes)
        if not _is_digest_valid(headers.get("warc-block-digest", ""), block):
            # The framing is intact, so anything resembling a record inside an uncompressed block is just payload.
            raise _CorruptRecordError(
                "bad_digest", resume_at=None if is_gzipped else file.tell()
            )
        has_more = is_gzipped and bool(stream.peek(1))
        yield ScanResult(
            offset, 0 if has_more else file.tell() - offset, None, headers, block
        )


def _read_record(
    stream: BinaryIO, max_record_bytes: int
) -> tuple[dict[str, str], bytes]:
    if not _VERSION_LINE.fullmatch(stream.readline(_MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no_version_line")
    headers = _read_headers(stream)
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise _CorruptRecordError("bad_header")
    if (length := int(headers["content-length"])) > max_record_bytes:
        raise _CorruptRecordError("too_large")
    block = stream.read(length)
    terminator = stream.read(len(_EMPTY_LINE))
    if terminator != _EMPTY_LINE:
        raise _CorruptRecordError(
            "bad_length" if len(terminator) == len(_EMPTY_LINE) else "truncated"
        )
    return headers, block


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    fields: list[bytes] = []
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if fields and line.startswith((b" ", b"\t")):
            fields[-1] = b"%b %b" % (fields[-1].rstrip(), line.lstrip())
        elif line.endswith(b"\r\n") and b":" in line:
            fields.append(line)
        else:
            raise _CorruptRecordError(
                "bad_header"
                if line.endswith(b"\n") or not remaining_bytes
                else "truncated"
            )
    pairs = [field.decode("utf-8", "replace").split(":", 1) for field in fields]
    names = [name.strip().lower() for name, _ in pairs]
    # A truncated header runs into the next record's header, which shows up as duplicate fields.
    if names.count("warc-type") > 1 or names.count("warc-record-id") > 1:
        raise _CorruptRecordError("bad_header")
    return {name: value.strip() for name, (_, value) in zip(names, pairs, strict=True)}


def _is_digest_valid(expected_digest: str, block: bytes) -> bool:
    """Validate the block against a hex or Base32 digest. Unknown algorithms always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block, usedforsecurity=False).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _find_next_record_start(file: BinaryIO, offset: int, file_size: int) -> int:
    for chunk_start in range(offset, file_size, _READ_CHUNK_BYTES):
        file.seek(chunk_start)
        if match := _RECORD_START.search(
            file.read(_READ_CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return chunk_start + match.start()
    return file_size


def _scan_files(files: Iterator[tuple], max_record_bytes: int) -> Iterator[tuple]:
    for (path,) in files:
        with task_files.open_buffered(path) as file:
            for *metadata, headers, block in scan_archive(file, max_record_bytes):
                is_http = headers and headers.get("content-type", "").startswith(
                    "application/http"
                )
                yield path, *metadata, headers, (
                    block.partition(_EMPTY_LINE)[2] if is_http else block
                )
