"""Write pages to WARC 1.1 archives, with one gzip member per record and deduplicated payloads."""

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery import filesystem, task_files
from hrefinery.llm.batches import map_rows
from hrefinery.operators.joins import join_lookup

PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``<folder>/archives``, with an index in ``<folder>/index``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes the response
    record and the rest become revisit records. Null IDs sort last and the URL breaks ties. Null HTML becomes an empty
    payload, the header for a null ID or URL is omitted, and spaces and control characters in URLs are percent-encoded.
    Duplicate rows are written again with the same record ID. Other columns are ignored, and empty input produces no
    archives. Fails if ``folder`` already contains output.

    Each task streams one archive and publishes it only when complete. Payloads are not shuffled as long as the
    lookup table of duplicate digests is small enough to broadcast.
    """
    folder = filesystem.qualify_path(pages.sparkSession, folder)
    if filesystem.exists(pages.sparkSession, f"{folder}/archives"):
        raise FileExistsError(f"{folder} already holds archives")
    payloads = pages.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    hashed_payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    originals = (
        hashed_payloads.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.expr("min(struct(page_id IS NULL AS unnamed, page_id, url)) AS first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "digest",
            "true AS repeated",
            "first.page_id AS first_id",
            "first.url AS first_url",
        )
    )
    records = join_lookup(hashed_payloads, originals, ["digest"]).selectExpr(
        "page_id",
        "url",
        "payload",
        "digest",
        "if(repeated, first_id, page_id) AS response_id",
        "if(repeated, first_url, url) AS response_url",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index = map_rows(
        records,
        partial(_write_archive, folder=folder, date=date),
        "file_name string, records bigint",
    )
    index.write.parquet(f"{folder}/index")


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed WARC record, adding the block's digest and length and omitting fields set to None."""
    fields = fields | {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _write_archive(rows: Iterator[tuple], folder: str, date: str) -> Iterator[tuple]:
    if (first_row := next(rows, None)) is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    with task_files.publishing(f"{folder}/archives/{file_name}") as file:
        for row in chain([first_row], rows):
            file.write(
                gzip.compress(_build_page_record(date, *row), compresslevel=6, mtime=0)
            )
            record_count += 1
    yield file_name, record_count


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    *response,
) -> bytes:
    record_id = _make_record_id(digest, page_id, url)
    response_id = _make_record_id(digest, *response)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if record_id == response_id:
        return serialize_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": response_id,
    }
    return serialize_record(
        fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload)
    )


def _make_record_id(digest: str, page_id: int | None, url: str | None) -> str:
    """Derive a deterministic record ID from the content, so task retries and revisits in other tasks agree on it."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ascii((digest, page_id, url)))}>"
