import gzip
import hashlib
import io
from datetime import datetime
from itertools import accumulate

import pytest

from hrefinery import task_files
from hrefinery.jobs import archive_index
from hrefinery.jobs.validation import check_warc_files
from hrefinery.operators import html_links
from hrefinery.plans import runs, wat_sql
from hrefinery.plans import warc as queries
from hrefinery.plans.shared_sql import MANIFEST_ENTRIES, url_parts
from hrefinery.sources import warc
from hrefinery.sources.tables import list_files
from tests import brute_force
from tests.helpers import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import (
    SUFFIX_RULES,
    make_html_record,
    make_http_response,
    warc_record,
    zipped,
)

FILES_SCHEMA = "file_name string, content binary"


def encode_chunked(body: bytes) -> bytes:
    return b"".join(
        b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (body[:11], body[11:], b"")
    )


@pytest.mark.parametrize(
    "pack", [zipped, lambda *records: b"".join(records)], ids=["gzip", "plain"]
)
def test_truncation_at_any_offset_preserves_complete_records(frame, pack):
    records = [
        warc_record(b"", "warcinfo"),
        warc_record(warc_record(b"quoted")),
        make_html_record("http://b.com"),
    ]
    content = pack(*records)
    end_offsets = list(accumulate(len(pack(record)) for record in records))
    expected = []
    for size in range(len(content) + 1):
        valid_ends = [end for end in end_offsets if end <= size]
        status = (
            "empty"
            if not size
            else (
                "unreadable"
                if not valid_ends
                else "ok" if size in end_offsets else "damaged"
            )
        )
        expected.append(
            (str(size), status, len(valid_ends), max(valid_ends, default=0), size)
        )
    files = frame(
        [(str(size), content[:size]) for size in range(len(content) + 1)], FILES_SCHEMA
    )
    assert_same_rows(warc.validate_files(files), expected)


def test_corrupt_files_are_flagged_for_refetch(spark, frame, tmp_path):
    record = make_html_record()
    # The corruption in these cases is synthetic.
    cases = {
        "fine": (record * 2, "ok"),
        "one member": (gzip.compress(record * 2), "ok"),
        "null": (None, "empty"),
        "error page": (b"<html>503</html>", "unreadable"),
        "junk": (record + b"\0junk" + record, "damaged"),
        "zipped junk": (zipped(record) + b"\0junk" + zipped(record), "damaged"),
        "empty member": (zipped(record, b"", record), "damaged"),
        "bad checksum": (zipped(record, record)[:-8] + bytes(8), "damaged"),
        "bad length": (
            record + b"WARC/1.0\r\nContent-Length: -4\r\n\r\n\r\n\r\n",
            "damaged",
        ),
        "huge length": (
            record + b"WARC/1.0\r\nContent-Length: " + b"9" * 30 + b"\r\n\r\n",
            "damaged",
        ),
    }
    results = check_warc_files(
        frame([(name, case[0]) for name, case in cases.items()], FILES_SCHEMA),
        str(tmp_path),
    )
    expected = [(name, case[1]) for name, case in cases.items()]
    assert_same_rows(results.select("file_name", "status"), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/refetch"),
        [row for row in expected if row[1] != "ok"],
    )


def test_headers_are_case_insensitive_and_use_first_occurrence(frame):
    header = b"WARC/1.1\r\nwarc-type:  request \r\nWARC-Type: x\r\nWARC-DATE: 2024-07-01T12:00:00Z\r\ncontent-length: 2"
    content = (
        header
        + b"\r\n\r\nhi\r\n\r\n"
        + warc_record(b"", None, "", "2024-13-01T00:00:00Z")
    )
    assert to_sorted_rows(warc.read_records(frame([("f", content)], FILES_SCHEMA))) == [
        (
            "f",
            1,
            "request",
            None,
            datetime(2024, 7, 1, 12),
            2,
            hashlib.md5(b"hi").hexdigest(),
        ),
        ("f", 2, None, "", None, 0, hashlib.md5(b"").hexdigest()),
    ]


def test_decodes_bodies_and_skips_malformed_http_messages(frame):
    text = "<p>caf\N{LATIN SMALL LETTER E WITH ACUTE} \N{REPLACEMENT CHARACTER}</p>"
    body = text.encode()
    chunked_header = "transfer-encoding: Chunked"
    gzip_header = "Content-Encoding: gzip"
    blocks = [
        make_http_response(encode_chunked(body), chunked_header),
        make_http_response(gzip.compress(body), gzip_header),
        make_http_response(
            encode_chunked(gzip.compress(body)), chunked_header, gzip_header
        ),
        make_http_response(
            b"\xff" + body + b"\xc3", content_type=" text/html; charset=latin-1 "
        ),
        make_http_response(b"", chunked_header, gzip_header),
        make_http_response(body, chunked_header),
        make_http_response(encode_chunked(body)[:20], chunked_header),
        make_http_response(body, gzip_header),
        b"no message",
        make_http_response(body, content_type="TEXT/HTML"),
        make_http_response(body, content_type=None),
    ]
    files = frame(
        [("f", zipped(*map(warc_record, blocks), warc_record(blocks[0], "revisit")))],
        FILES_SCHEMA,
    )
    assert to_sorted_rows(warc.read_html_pages(files).select("record_pos", "html")) == [
        *enumerate([text] * 4 + [""], 1)
    ]
    problems = (
        warc.read_html_pages(files, with_problems=True)
        .select("record_pos", "problem")
        .dropna()
    )
    assert to_sorted_rows(problems) == [
        (position, "bad_http_message") for position in (6, 7, 8, 9)
    ]


def test_enforces_byte_and_page_limits(frame):
    records = [
        warc_record(b"GET / HTTP/1.1\r\n\r\n", "request"),
        make_html_record(),
        make_html_record("a"),
        make_html_record("b"),
    ]
    files = frame([("f", zipped(*records))], FILES_SCHEMA)
    three_records_size = len(zipped(*records[:3]))

    def read_positions(**limits):
        pages = warc.read_html_pages(files, with_problems=True, **limits)
        return [row.problem or row.record_pos for row in pages.collect()]

    assert read_positions(max_pages=2) == [2, 3]
    assert read_positions(max_bytes=three_records_size) == [2, 3, "cut_by_limit"]
    assert read_positions(max_bytes=three_records_size - 1) == [2, "cut_by_limit"]
    assert read_positions(max_pages=0) == read_positions(max_bytes=2**40) == [2, 3, 4]


def test_reads_http_headers_and_body_from_archive_folder(spark, tmp_path):
    (tmp_path / "a b.warc.gz").write_bytes(
        zipped(warc_record(b"x", "warcinfo"), warc_record(make_http_response(b"body")))
    )
    records = warc.read_records(list_files(spark, str(tmp_path)), with_http=True)
    assert [
        (row.file_name, row.http_headers, row.body)
        for row in records.orderBy("record_pos").collect()
    ] == [
        ("a b.warc.gz", None, None),
        ("a b.warc.gz", {"content-type": "text/html"}, b"body"),
    ]


def test_reads_leading_records_from_file_over_2_gib(spark, tmp_path):
    with open(tmp_path / "sparse.warc.gz", "wb") as file:
        valid_bytes = file.write(zipped(make_html_record("a"), make_html_record("b")))
        file.truncate(3 << 30)
    files = list_files(spark, str(tmp_path))
    assert to_sorted_rows(warc.read_html_pages(files).select("record_pos")) == [
        (1,),
        (2,),
    ]
    assert to_sorted_rows(warc.validate_files(files)) == [
        ("sparse.warc.gz", "damaged", 2, valid_bytes, 3 << 30)
    ]


def test_max_bytes_fetches_only_the_file_prefix(monkeypatch):
    read_sizes = []

    class CountingFile(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    monkeypatch.setattr(
        task_files,
        "open_ranges",
        lambda _: CountingFile(zipped(make_html_record("a")) * 50_000),
    )
    rows = list(
        warc._iter_scan_rows(
            "/any/path", max_bytes=8192, max_pages=None, max_record_bytes=1000
        )
    )
    assert (
        len(rows) == 8192 // len(zipped(make_html_record("a"))) + 1
        and sum(read_sizes) == 8192
    )


def test_oversized_records_are_reported_and_skipped(frame):
    large_body = bytes(20 << 20)
    gzip_bomb = warc_record(
        make_http_response(gzip.compress(large_body), "Content-Encoding: gzip")
    )
    files = frame(
        [
            (
                "f",
                zipped(
                    warc_record(make_http_response(large_body)) + make_html_record("a"),
                    gzip_bomb,
                    make_html_record("b"),
                ),
            )
        ],
        FILES_SCHEMA,
    )
    pages = warc.read_html_pages(files, with_problems=True, max_record_bytes=1 << 20)
    assert to_sorted_rows(pages.select("record_pos", "problem")) == [
        (1, "too_large"),
        (2, None),
        (3, "too_large"),
        (4, None),
    ]
    assert (
        warc.read_records(files).first().block_md5
        == hashlib.md5(make_http_response(large_body)).hexdigest()
    )


@pytest.mark.parametrize(
    "read",
    [
        queries.warc_html_responses,
        queries.warc_external_links,
        runs.union_archive_links,
    ],
)
def test_queries_report_oversized_pages(spark, frame, tmp_path, monkeypatch, read):
    # The all-zero page is synthetic test data.
    gzip_bomb = warc_record(
        make_http_response(
            gzip.compress(bytes(warc.DEFAULT_MAX_RECORD_BYTES + 1), 1),
            "Content-Encoding: gzip",
        )
    )
    archive = "f", None, zipped(gzip_bomb, make_html_record("http://elsewhere.com"))
    for name, rows in {
        "warc_files": [archive],
        "wat_lines": [],
        "suffix_rules": SUFFIX_RULES,
    }.items():
        frame(rows, name).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(f"{read.__module__}.new_folder", lambda *_: f"{tmp_path}/out")
    assert to_sorted_rows(
        read(spark, str(tmp_path)).select("file_name", "record_pos")
    ) == [("f", 2)]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out/problems")) == [
        ("f", 1, "too_large")
    ]


def test_indexed_records_are_fetched_by_their_byte_ranges(spark, suffixes, tmp_path):
    records = [
        warc_record(b"x", "warcinfo"),
        make_html_record("http://b.com", "/in", "http://c.com"),
        warc_record(b"?"),
    ]
    (tmp_path / "in" / "more").mkdir(parents=True)
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "in" / "more" / "a.warc").write_bytes(zipped(*records[:2]) + b"junk")
    index = archive_index.index_warc_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", suffixes
    )
    sizes_by_file = [
        list(map(len, records)),
        [len(zipped(record)) for record in records[:2]],
    ]
    expected = [
        (n + 1, sum(sizes[:n]), size, 2 * (n == 1))
        for sizes in sizes_by_file
        for n, size in enumerate(sizes)
    ]
    assert_same_rows(
        index.select("record_pos", "byte_offset", "stored_bytes", "links"), expected
    )
    problems = spark.read.parquet(f"{tmp_path}/out/problems").drop("path")
    assert to_sorted_rows(problems) == [(3, "bad_http_message"), (None, "damaged")]
    assert spark.read.parquet(f"{tmp_path}/out/links").count() == 4
    bodies = to_sorted_rows(
        archive_index.fetch_records(index.filter("links > 0")).select("body")
    )
    assert len(bodies) == 2 and all(
        body.startswith(b'<a href="http://b.com">') for (body,) in bodies
    )
    first_bytes = archive_index.fetch_first_bytes(spark, f"{tmp_path}/in", 2)
    assert to_sorted_rows(first_bytes) == [("a.warc", b"\x1f\x8b"), ("a.warc", b"WA")]


def test_page_without_a_url_keeps_its_links(frame, suffixes):
    hrefs = "/x", "http://page.org", "http://[b.com", "http://co.uk"
    pages = warc.read_html_pages(
        frame(
            [("f", make_html_record(*hrefs) + make_html_record(*hrefs, uri=None))],
            FILES_SCHEMA,
        )
    )
    links = html_links.external_links(html_links.extract_hrefs(pages), suffixes)
    assert to_sorted_rows(
        links.select("record_pos", "link_pos", "source_domain", "target_domain")
    ) == [
        (1, 3, "page", "[b"),
        (2, 2, "", "page"),
        (2, 3, "", "[b"),
    ]


class TestArchiveTable:
    """Compare queries on the ``warc_files`` table with a standard-library reference implementation."""

    @pytest.fixture(scope="class")
    @staticmethod
    def archives(tables):
        files = to_sorted_rows(
            run_sql("SELECT file_name, content FROM warc_files", tables)
        )
        return {
            name: (brute_force.parse_warc_records(content), len(content or b""))
            for name, content in files
        }

    @pytest.fixture(scope="class")
    @staticmethod
    def pages(archives):
        return [
            (
                name,
                record.position,
                record.uri or "",
                record.time and record.time.date(),
                *response,
            )
            for name, (records, _) in archives.items()
            for record in records
            if (response := brute_force.parse_html_response(record))
        ]

    @pytest.fixture(scope="class")
    @staticmethod
    def links(pages, tables):
        anchors = [
            (name, position, link_pos, crawl_date, source_url, href)
            for name, position, source_url, crawl_date, _, html in pages
            for link_pos, href in enumerate(brute_force.hrefs(html), 1)
            if href.startswith(("http://", "https://"))
        ]
        urls = {url for anchor in anchors for url in anchor[4:]}
        values = ", ".join(f"(decode(unhex('{url.encode().hex()}')))" for url in urls)
        domain_by_url = dict(
            to_sorted_rows(
                run_sql(
                    f"SELECT url, label FROM {url_parts(f'VALUES {values}')}", tables
                )
            )
        )
        return [
            (
                *metadata,
                source_url,
                domain_by_url[source_url],
                href,
                domain_by_url[href],
            )
            for *metadata, source_url, href in anchors
            if domain_by_url[href] not in ("", domain_by_url[source_url])
        ]

    @pytest.fixture(scope="class")
    @staticmethod
    def listed(tables):
        names = run_sql(
            f"SELECT file_name FROM {MANIFEST_ENTRIES} WHERE archive_kind = 'warc'",
            tables,
        )
        return set(names[0].to_pylist())

    def test_records(self, spark, tables, archives):
        expected = [
            (
                name,
                record.position,
                record.kind,
                record.uri,
                record.time,
                len(record.block),
                record.md5,
            )
            for name, (records, _) in archives.items()
            for record in records
        ]
        assert_same_rows(queries.warc_records(spark, tables), expected)

    def test_validation(self, spark, tables, archives):
        expected = [
            (name, len(records), records[-1].end if records else 0, size)
            for name, (records, size) in archives.items()
        ]
        assert_same_rows(
            queries.warc_file_validation(spark, tables).drop("status"), expected
        )

    def test_folder_and_table_agree(self, spark, tables, pages, tmp_path):
        for name, content in to_sorted_rows(
            run_sql("SELECT file_name, content FROM warc_files", tables)
        ):
            (tmp_path / name).write_bytes(content or b"")
        assert_same_rows(warc.read_html_pages(list_files(spark, str(tmp_path))), pages)

    def test_pages(self, spark, tables, pages):
        assert_same_rows(queries.warc_html_responses(spark, tables), pages)

    def test_links(self, spark, tables, links):
        assert links
        assert_same_rows(queries.warc_external_links(spark, tables), links)

    def test_prefix_sample(self, spark, tables, archives, links):
        prefix_links = [
            link for link in links if archives[link[0]][0][link[1] - 1].end <= 8192
        ]
        assert_same_rows(
            queries.warc_prefix_sample(spark, tables),
            [link[:3] + link[4:] for link in prefix_links],
        )

    def test_first_pages(self, spark, tables, pages, links, listed):
        first_page_keys = {
            key
            for name in listed
            for key in sorted(page[:2] for page in pages if page[0] == name)[:10]
        }
        expected = [
            link[:3] + link[4:] for link in links if link[:2] in first_page_keys
        ]
        assert_same_rows(queries.warc_first_records_links(spark, tables), expected)

    def test_segment_run(self, spark, tables, links, listed):
        def compute_bucket(domain):
            return int(hashlib.md5(domain.encode()).hexdigest()[:8], 16) % 100

        expected = [
            (
                *link[:3],
                "links_" + link[0].replace(".warc.gz", ""),
                *link[4:],
                compute_bucket(link[5]),
            )
            for link in links
            if link[0] in listed and link[4]
        ]
        assert_same_rows(runs.warc_segment_run(spark, tables), expected)

    def test_union_with_wat_links(self, spark, tables, links):
        actual = runs.union_archive_links(spark, tables)
        expected = [("warc", *link) for link in links]
        expected += [
            ("wat", *link)
            for link in to_sorted_rows(run_sql(wat_sql.EXTERNAL_LINKS, tables))
        ]
        assert_same_rows(actual.drop("link_key"), expected)
        assert actual.select("link_key").dropna().distinct().count() == len(expected)
