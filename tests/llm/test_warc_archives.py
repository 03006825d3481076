"""Tests for writing and salvaging WARC archives. All corruption is synthetic."""

import base64
import gzip
import hashlib
import io
import random
from itertools import accumulate

import pytest

from hrefinery.llm import warc_salvage
from hrefinery.llm.queries import archived_pages
from hrefinery.llm.queries_sql import ARCHIVED_PAYLOADS_SQL
from hrefinery.llm.warc_writer import serialize_record, write_archives
from hrefinery.sources.tables import list_files, table_path
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.llm.samples import prose, with_conflicting_columns

BLOCKS = [prose(seed, 12).encode() for seed in range(5)]
RECORDS = [serialize_record({"WARC-Type": "resource"}, block) for block in BLOCKS]
MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]
PARAMETRIZE_FORMATS = pytest.mark.parametrize(
    "parts", [MEMBERS, RECORDS], ids=["gzip", "plain"]
)


def scanned(content: bytes, max_record_bytes: int = 1 << 20) -> list:
    """Return each record's block and each corrupt range's error code, asserting that they cover the file exactly."""
    findings = list(warc_salvage.scan_archive(io.BytesIO(content), max_record_bytes))
    offsets = list(
        accumulate((finding.stored_bytes for finding in findings), initial=0)
    )
    assert [finding.byte_offset for finding in findings] + [len(content)] == offsets
    return [finding.problem or finding.block for finding in findings]


def read_blocks(content: bytes) -> list[bytes]:
    return [value for value in scanned(content) if isinstance(value, bytes)]


@PARAMETRIZE_FORMATS
def test_truncation_at_any_offset_drops_only_the_truncated_record(parts):
    for size in range(len(parts[2])):
        assert (
            read_blocks(b"".join([*parts[:2], parts[2][:size], *parts[3:]]))
            == BLOCKS[:2] + BLOCKS[3:]
        )
        assert read_blocks(b"".join([*parts[:2], parts[2][:size]])) == BLOCKS[:2]


@PARAMETRIZE_FORMATS
def test_flipped_byte_never_yields_corrupt_block_or_drops_adjacent_records(parts):
    for offset in range(len(parts[2])):
        corrupted = bytearray(parts[2])
        corrupted[offset] ^= 0x55
        assert read_blocks(b"".join([*parts[:2], corrupted, *parts[3:]])) in (
            BLOCKS,
            BLOCKS[:2] + BLOCKS[3:],
        )


@PARAMETRIZE_FORMATS
@pytest.mark.parametrize("size", [1, 8185, 8191, 8192, 100_000])
def test_garbage_with_false_record_markers_is_one_corrupt_range(parts, size):
    garbage = (
        b"?\x1f\x8b\x08 WARC/1.0\r\nWARC/1.0\r\n\r\n" + random.Random(1).randbytes(size)
    )[:size]
    error = "no_version_line"
    assert scanned(garbage + parts[0] + garbage + parts[1] + garbage) == [
        error,
        BLOCKS[0],
        error,
        BLOCKS[1],
        error,
    ]


def test_reports_error_code_for_each_validation_failure():
    nested_record = serialize_record({}, b"see " + RECORDS[0])
    corrupt_records = {
        "bad_digest": nested_record.replace(b"see", b"saw"),
        "bad_gzip": MEMBERS[0][:-8] + bytes(8),
        "bad_header": b"WARC/1.0\r\nContent-Length: many\r\n\r\n",
        "bad_length": b"WARC/1.0\r\nContent-Length: 2\r\n\r\nmore\r\n\r\n",
        "too_large": gzip.compress(serialize_record({}, bytes(2 << 20))),
        "truncated": b"WARC/1.0\r\nContent-Length: 9999\r\n\r\n",
    }
    assert [scanned(record + MEMBERS[1]) for record in corrupt_records.values()] == [
        [error, BLOCKS[1]] for error in corrupt_records
    ]
    assert scanned(nested_record) == [b"see " + RECORDS[0]] and scanned(b"") == []


def test_reads_archives_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    record = (
        b"WARC/1.0\r\nNote: a\r\n b\r\nwarc-block-digest: sha1:%b\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
        % digest
    )
    assert scanned(record + record.replace(b"hi", b"ho")) == [b"hi", "bad_digest"]
    single_member = gzip.compress(b"".join(RECORDS))
    assert scanned(single_member + record) == [*BLOCKS, b"hi"]
    assert scanned(single_member[:-20]) == [*BLOCKS[:4], "truncated"]


def test_pages_table_round_trips(spark, tables):
    assert_matches_sql(archived_pages(spark, tables), ARCHIVED_PAYLOADS_SQL, tables)


@pytest.mark.parametrize(
    "payloads",
    [[], ["é" * 50, "x" * 99, None, "", RECORDS[0].decode()] * 2 + ["é" * 50] * 40],
)
def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, frame, tmp_path, without_broadcasts, payloads
):
    pages = [(-i, f"http://a.example/{i}", html) for i, html in enumerate(payloads)]
    frame(pages, "pages").coalesce(2).write.parquet(table_path(str(tmp_path), "pages"))
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), ARCHIVED_PAYLOADS_SQL, str(tmp_path)
    )


def test_edge_case_pages_are_written_and_salvaged_after_corruption(
    spark, frame, tmp_path
):
    long_payload = prose(1, 100_000)
    lost_payload = "this page is lost " * 9
    pages = [
        (1, "u", lost_payload),
        (2, "v", lost_payload),
        (3, "a b\r\nX: y", long_payload),
        *[(4, None, long_payload)] * 2,
        (None, "w", None),
    ]
    write_archives(
        with_conflicting_columns(frame(pages, "pages").coalesce(1)), str(tmp_path)
    )
    (archive,) = (tmp_path / "archives").iterdir()
    written_records = brute_force.parse_warc_records(archive.read_bytes())
    assert [record.uri for record in written_records] == [
        "u",
        "v",
        "a%20b%0D%0AX:%20y",
        None,
        None,
        "w",
    ]
    with pytest.raises(FileExistsError):
        write_archives(frame(pages, "pages"), str(tmp_path))

    archive.write_bytes(bytes(40) + archive.read_bytes()[40:])
    findings_df = warc_salvage.salvage_records(
        with_conflicting_columns(list_files(spark, f"{tmp_path}/archives"))
    )
    records_df = warc_salvage.with_original_columns(
        warc_salvage.quarantine_corrupt_ranges(findings_df, f"{tmp_path}/gaps"),
        "payload",
    )
    assert_same_rows(
        records_df.selectExpr(
            "headers['warc-page-id']",
            "string(payload)",
            "string(original_payload) AS original",
        ),
        [
            ("2", "", None),
            ("3", long_payload, None),
            *[("4", "", long_payload)] * 2,
            (None, "", None),
        ],
    )
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/gaps").drop("path")) == [
        (0, written_records[0].end, "no_version_line")
    ]
