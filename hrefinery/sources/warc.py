"""Read WARC archives into DataFrames of records, HTML pages and file validation results.

The input has one row per archive: its ``file_name``, and either its ``path`` or its ``content``. Records can only be
located by scanning a file sequentially, so files are not splittable. Files given by path are streamed and can be of
any size. Each reader runs as a single Arrow stage without a shuffle.

A task holds one record in memory at a time. A record whose block or decoded body exceeds ``max_record_bytes`` is
still counted and measured, but has no body and is reported as ``too_large``.
"""

import io
import logging
import sys
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery import task_files
from hrefinery.functions.dates import parse_archive_date, parse_archive_timestamp
from hrefinery.sources.file_rows import flat_map_files
from hrefinery.sources.warc_framing import (
    BodyDecodeError,
    BoundedReader,
    WarcRecord,
    decode_body,
    parse_http_message,
    iter_records,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

DEFAULT_MAX_RECORD_BYTES = 128 * 1024 * 1024

_HEADER_SCHEMA = (
    "record_pos bigint, rec_type string, target_uri string, warc_date string"
)
_RECORD_SCHEMA = f"{_HEADER_SCHEMA}, block_bytes bigint, block_md5 string"
_HTTP_SCHEMA = "http_headers map<string, string>, body binary"
_SCAN_SCHEMA = f"{_HEADER_SCHEMA}, byte_offset bigint, stored_bytes bigint, content_type string, problem string, html string"
_FILE_STATUS_SCHEMA = (
    "status string, records bigint, good_bytes bigint, total_bytes bigint"
)
_NULL_PAGE_FIELDS = None, None, None
_BUFFER_BYTES = 256 * 1024


def read_records(
    files: DataFrame,
    with_http: bool = False,
    max_record_bytes: int = DEFAULT_MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per complete record before any corruption, numbered from 1 within each file.

    ``with_http`` adds ``http_headers``, keyed by lowercase name, and the decoded ``body``. They are null where
    the block contains no HTTP message that can be decoded.
    """
    read_fn = partial(
        _iter_record_rows, with_http=with_http, max_record_bytes=max_record_bytes
    )
    records_df = flat_map_files(
        _select_file_sources(files),
        read_fn,
        f"{_RECORD_SCHEMA}, {_HTTP_SCHEMA}" if with_http else _RECORD_SCHEMA,
    )
    return records_df.withColumn(
        "warc_date", parse_archive_timestamp(F.col("warc_date"))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` (ok, damaged, unreadable or empty) and its valid record and byte counts."""
    return flat_map_files(
        _select_file_sources(files), _validate_file, _FILE_STATUS_SCHEMA
    )


def scan_records(
    files: DataFrame,
    max_bytes: int | None = None,
    max_pages: int | None = None,
    max_record_bytes: int = DEFAULT_MAX_RECORD_BYTES,
) -> DataFrame:
    """Return every record with its byte range. Pages also have either ``html`` or a failure reason in ``problem``.

    A file that is corrupt, empty or truncated by ``max_bytes`` gets an extra row that only reports the ``problem``.
    """
    read_fn = partial(
        _iter_scan_rows,
        max_bytes=max_bytes,
        max_pages=max_pages,
        max_record_bytes=max_record_bytes,
    )
    records_df = flat_map_files(_select_file_sources(files), read_fn, _SCAN_SCHEMA)
    page_columns = {
        "source_url": F.coalesce("target_uri", F.lit("")),
        "crawl_date": parse_archive_date(F.col("warc_date")),
    }
    return records_df.withColumns(page_columns).drop("warc_date")


def read_html_pages(
    files: DataFrame,
    max_bytes: int | None = None,
    max_pages: int | None = None,
    with_problems: bool = False,
    max_record_bytes: int = DEFAULT_MAX_RECORD_BYTES,
) -> DataFrame:
    """Read ``text/html`` responses with any status code, decoding them as UTF-8 and dropping invalid bytes.

    ``max_bytes`` limits the stored bytes read from each file; a record truncated by the limit is dropped.
    ``max_pages`` stops reading a file after that many pages; 0 means no limit.
    ``with_problems`` adds a row without ``html`` for each record or file that was not read in full, with
    the reason in ``problem``.
    """
    records_df = scan_records(files, max_bytes, max_pages, max_record_bytes)
    pages_df = records_df.select(
        "file_name",
        "record_pos",
        "source_url",
        "crawl_date",
        "content_type",
        "problem",
        "html",
    )
    if with_problems:
        return pages_df.filter("html IS NOT NULL OR problem IS NOT NULL")
    return pages_df.filter("html IS NOT NULL").drop("problem")


def fetch_ranges(ranges: DataFrame) -> DataFrame:
    """Fetch ``(file_name, path, byte_offset, stored_bytes)`` ranges as ``(file_name, byte_offset, content)``.

    Only the requested bytes are read. A range of complete records is itself a valid archive for this module's readers.
    """
    requested_ranges = ranges.select("file_name", "path", "byte_offset", "stored_bytes")
    return flat_map_files(
        requested_ranges, _read_range_row, "byte_offset bigint, content binary"
    )


def _select_file_sources(files: DataFrame) -> DataFrame:
    return files.select(
        "file_name", "content" if "content" in files.columns else "path"
    )


@contextmanager
def _opened(
    source: str | bytes | None, max_bytes: int | None = None
) -> Iterator[tuple[BinaryIO, int]]:
    """Open a path or in-memory content, yielding a stream limited to ``max_bytes`` and the source's total size."""
    with (
        task_files.open_ranges(source)
        if isinstance(source, str)
        else io.BytesIO(source or b"")
    ) as file:
        size = file.seek(0, io.SEEK_END)
        file.seek(0)
        yield io.BufferedReader(
            BoundedReader(file, size if max_bytes is None else max_bytes), _BUFFER_BYTES
        ), size


def _read_range_row(path: str, byte_offset: int, stored_bytes: int) -> Iterator[tuple]:
    with task_files.open_ranges(path) as file:
        yield byte_offset, file.read_at(
            max(0, min(stored_bytes, file.size() - byte_offset)), byte_offset
        )


def _get_header_values(record: WarcRecord) -> Iterator[str | None]:
    return map(record.headers.get, ("warc-type", "warc-target-uri", "warc-date"))


def _iter_record_rows(
    source: str | bytes | None, with_http: bool, max_record_bytes: int
) -> Iterator[tuple]:
    with _opened(source) as (file, _):
        for position, record in enumerate(
            iter_records(file, max_record_bytes if with_http else 0), 1
        ):
            row = (
                position,
                *_get_header_values(record),
                int(record.headers["content-length"]),
                record.block_md5,
            )
            yield (
                row + _parse_http_columns(record, max_record_bytes)
                if with_http
                else row
            )


def _parse_http_columns(
    record: WarcRecord, max_record_bytes: int
) -> tuple[dict[str, str] | None, bytes | None]:
    headers, body = parse_http_message(record.block or b"")
    with suppress(BodyDecodeError):
        return headers, decode_body(headers, body, max_record_bytes)
    return headers, None


def _validate_file(source: str | bytes | None) -> Iterator[tuple]:
    with _opened(source) as (file, total_bytes):
        record_count = valid_bytes = 0
        for record in iter_records(file, max_block_bytes=0):
            record_count, valid_bytes = record_count + 1, record.end
    yield _get_file_status(
        valid_bytes, total_bytes
    ), record_count, valid_bytes, total_bytes


def _iter_scan_rows(
    source: str | bytes | None,
    max_bytes: int | None,
    max_pages: int | None,
    max_record_bytes: int,
) -> Iterator[tuple]:
    with _opened(source, max_bytes) as (file, total_bytes):
        page_count = valid_bytes = 0
        for position, record in enumerate(iter_records(file, max_record_bytes), 1):
            content_type, problem, html = _extract_page(record, max_record_bytes)
            if problem == "too_large":
                log.warning(
                    "%s exceeds %d bytes",
                    record.headers.get("warc-target-uri"),
                    max_record_bytes,
                )
            yield position, *_get_header_values(
                record
            ), record.start, record.end - record.start, content_type, problem, html
            page_count, valid_bytes = page_count + (html is not None), record.end
            if max_pages and page_count == max_pages:
                return
    is_truncated = max_bytes is not None and total_bytes > max_bytes
    if (
        status := (
            "cut_by_limit"
            if is_truncated
            else _get_file_status(valid_bytes, total_bytes)
        )
    ) != "ok":
        yield *[None] * 7, status, None


def _extract_page(
    record: WarcRecord, max_record_bytes: int
) -> tuple[str | None, str | None, str | None]:
    """Return ``(content_type, problem, html)`` for a record."""
    if record.headers.get("warc-type") != "response":
        return _NULL_PAGE_FIELDS
    if record.block is None:
        return None, "too_large", None
    headers, body = parse_http_message(record.block)
    if headers is not None and not headers.get("content-type", "").startswith(
        "text/html"
    ):
        return _NULL_PAGE_FIELDS
    try:
        html = decode_body(headers, body, max_record_bytes).decode("utf-8", "ignore")
    except BodyDecodeError as error:
        return None, str(error), None
    return headers["content-type"], None, html


def _get_file_status(valid_bytes: int, total_bytes: int) -> str:
    if valid_bytes == 0:
        return "unreadable" if total_bytes else "empty"
    return "damaged" if valid_bytes < total_bytes else "ok"
