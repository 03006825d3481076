import gzip
import json
from datetime import date

import pytest

from hrefinery.jobs.validation import import_wat_folder, quarantine_wat_lines
from hrefinery.operators import wat_links
from hrefinery.sources.wat import list_wat_folder, read_wat_files
from tests.helpers import assert_same_rows, to_sorted_rows, session_setting
from tests.samples import make_wat_file_rows, make_wat_record


def make_envelope(header='{"WARC-Target-URI": "http://a.com"}', response="{}") -> str:
    payload = f'{{"HTTP-Response-Metadata": {response}}}'
    return f'{{"Envelope": {{"WARC-Header-Metadata": {header}, "Payload-Metadata": {payload}}}}}'


# Synthetic malformed and edge-case lines, each paired with its expected status.
LINES = [
    ("", "blank"),
    (" \t\N{IDEOGRAPHIC SPACE}", "blank"),
    ("WARC/1.0", "json"),
    (make_wat_record()[:-1], "json"),
    (make_wat_record() + " x", "json"),
    (make_wat_record() + "]", "json"),
    (make_wat_record() + ", 1]", "json"),
    ("{} {}", "json"),
    ("{},{}", "json"),
    ("{'a': 1}", "json"),
    ('{"a": NaN}', "json"),
    ('{"a": 1,}', "json"),
    ("[" * 5000, "json"),
    ("null", "other"),
    ("17", "other"),
    ('"{}"', "other"),
    (f"[{make_wat_record()}]", "other"),
    ('{"Envelope": null}', "other"),
    ('{"Envelope": {"Payload-Metadata": []}}', "other"),
    (make_envelope(header='"text"'), "other"),
    (make_envelope(header="{}", response="null"), "other"),
    ("{}", "no_source"),
    (make_wat_record().replace("Envelope", "envelope"), "no_source"),
    (make_wat_record(source=None), "no_source"),
    (make_wat_record(source=""), "no_source"),
    (make_envelope(header="{}", response='{"HTML-Metadata": 1}'), "no_source"),
    (make_wat_record(source=42), "domain"),
    (make_wat_record(source=["http://a.com"]), "domain"),
    (make_wat_record(source="http://co.uk/"), "domain"),
    (
        make_envelope(
            header='{"WARC-Target-URI": "/"}', response='{"HTML-Metadata": 1}'
        ),
        "domain",
    ),
    (make_envelope(response='{"HTML-Metadata": null}'), "other"),
    (make_envelope(response='{"HTML-Metadata": {"Links": null}}'), "other"),
    (make_envelope(response='{"HTML-Metadata": {"Links": {}}}'), "other"),
    (
        make_envelope(response='{"HTML-Metadata": {"Links": [], "Links": "[]"}}'),
        "other",
    ),
    (make_envelope(response='{"HTML-Metadata": {"Links": 1, "Links": []}}'), "ok"),
    (
        make_envelope(
            response='{"Size": 1e999, "Count": 123456789012345678901234567890123456789012345}'
        ),
        "ok",
    ),
    (make_envelope(), "ok"),
    (make_wat_record(source="42"), "ok"),
    (f"  {make_wat_record(links=[None, 5])} \r", "ok"),
]

ELEMENTS = [
    "https://b.com/x",
    "https://b.com/x",
    {"path": "A@/href", "url": "http://Page.com"},
    {"href": None, "path": "A@/href", "url": "http://[::1]/"},
    {
        "href": "https://c.org/\N{SLIGHTLY SMILING FACE}?[",
        "path": "A@/href",
        "url": "http://ignored.com",
    },
    {"path": "IMG@/src", "url": "http://image.com"},
    {"path": "A@/href", "url": 5},
    {},
    {"href": 5, "path": "A@/href", "url": "http://bad.com"},
    None,
    ["http://bad.com"],
    "",
    "/relative",
    "HTTP://b.com",
    " http://b.com",
    "http://co.uk",
    "http://www.page.org",
    "http://[b.com/]",
]


@pytest.fixture(scope="module")
def twice_delivered(frame):
    rows = make_wat_file_rows(
        "f",
        "",
        "WARC/1.0",
        "17",
        make_wat_record(source=1),
        make_wat_record(links=ELEMENTS),
        make_wat_record(),
    )
    return frame(rows * 2, "wat_lines")


def test_classifies_lines_and_quarantines_rejects_with_raw_text(
    spark, frame, suffixes, tmp_path
):
    lines_df = frame(
        make_wat_file_rows("f", *(line for line, _ in LINES)) * 2, "wat_lines"
    )
    expected = [
        ("f", line_no, status, line) for line_no, (line, status) in enumerate(LINES, 1)
    ]
    assert_same_rows(
        quarantine_wat_lines(lines_df, suffixes, str(tmp_path)),
        [row[:3] for row in expected],
    )
    rejected = [row for row in expected if row[2] in ("json", "domain", "other")]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), rejected)
    accepted = [row[:2] for row in expected if row[2] == "ok"]
    assert_same_rows(
        wat_links.pages(lines_df, suffixes).select("file_name", "line_no"), accepted
    )


def test_anchors_preserve_original_link_positions(twice_delivered, suffixes):
    positions_df = wat_links.extract_anchors(twice_delivered, suffixes).select(
        "link_pos"
    )
    assert [position for (position,) in to_sorted_rows(positions_df)] == [
        1,
        2,
        3,
        4,
        5,
        *range(12, 19),
    ]


def test_external_links(twice_delivered, suffixes):
    links_df = wat_links.external_links(twice_delivered, suffixes).select(
        "link_pos", "target_url", "target_domain"
    )
    assert to_sorted_rows(links_df) == [
        (1, "https://b.com/x", "b"),
        (2, "https://b.com/x", "b"),
        (3, "http://Page.com", "Page"),
        (4, "http://[::1]/", "[::1]"),
        (5, "https://c.org/\N{SLIGHTLY SMILING FACE}?[", "c"),
    ]


def test_href_only_ignores_url_field(twice_delivered, suffixes):
    links_df = wat_links.external_links(twice_delivered, suffixes, href_only=True)
    assert to_sorted_rows(links_df.select("link_pos")) == [(1,), (2,), (5,)]


def test_outcomes_and_errors_are_counted(twice_delivered, suffixes):
    assert to_sorted_rows(
        wat_links.count_outcomes_by_source(twice_delivered, suffixes)
    ) == [("page", 12, 4, 1, 1, 1, 5)]
    classified_df = wat_links.classify_link_elements(twice_delivered, suffixes)
    assert to_sorted_rows(wat_links.compute_file_quality(classified_df)) == [
        ("f", 6, 1, 5, 1, 1, 4, 1)
    ]


def test_crawl_date_requires_valid_timestamp_in_exact_format(spark, frame, suffixes):
    expected_dates = {
        "2024-02-29T23:59:59Z": date(2024, 2, 29),
        "1500-01-01T00:00:00Z": date(1500, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29T00:00:00Z",
                "2024-07-01T24:00:00Z",
                "2024-7-1T00:00:00Z",
                "0000-01-01T00:00:00Z",
            ]
        ),
        **dict.fromkeys(["2024-07-01", "2024-07-01T12:00:00Z\n", 20240701, None]),
    }
    lines_df = frame(
        make_wat_file_rows(
            "f", *(make_wat_record(stamp=timestamp) for timestamp in expected_dates)
        ),
        "wat_lines",
    )
    with session_setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        assert_same_rows(
            wat_links.pages(lines_df, suffixes).select("line_no", "crawl_date"),
            enumerate(expected_dates.values(), 1),
        )


def test_json_escapes_are_decoded(frame, suffixes):
    line = make_wat_record(links=["http://b.com/é"]).replace("/", "\\/")
    assert json.loads(line) == json.loads(make_wat_record(links=["http://b.com/é"]))
    link = wat_links.external_links(
        frame(make_wat_file_rows("f", line), "wat_lines"), suffixes
    ).first()
    assert (link.source_url, link.target_url) == ("https://page.com/", "http://b.com/é")


@pytest.fixture
def wat_folder(tmp_path):
    folder = tmp_path / "landing"
    (folder / "nested").mkdir(parents=True)
    # Synthetic content with deliberately invalid UTF-8 sequences.
    malformed_bytes = (
        b"\xffa\r\n\nsame\nsame\nb\xc3"
        + "\N{REPLACEMENT CHARACTER}é".encode()
        + b"\xe2\x82\nlast"
    )
    (folder / "a b+%41.gz").write_bytes(gzip.compress(malformed_bytes))
    gzip_members = (gzip.compress(f"{line_no}\n".encode()) for line_no in range(1, 301))
    (folder / "nested" / "long.gz").write_bytes(b"".join(gzip_members))
    return folder


def test_folder_lines_are_numbered_in_file_order(spark, wat_folder):
    decoded_lines = ["a", "", "same", "same", "b\N{REPLACEMENT CHARACTER}é", "last"]
    expected = [("a b+%41.gz", *line) for line in enumerate(decoded_lines, 1)] + [
        ("long.gz", n, str(n)) for n in range(1, 301)
    ]
    with session_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        assert_same_rows(
            read_wat_files(list_wat_folder(spark, str(wat_folder))).drop("landed_at"),
            expected,
        )


def test_corrupt_files_raise_by_default_and_are_skipped_when_lenient(
    spark, wat_folder, tmp_path
):
    valid_gzip = gzip.compress(
        b"".join(b"line %d\n" % line_no for line_no in range(5000))
    )
    (wat_folder / "broken.gz").write_text("this is not gzip")
    (wat_folder / "cut.gz").write_bytes(valid_gzip[: len(valid_gzip) // 2])
    (wat_folder / "no lines.gz").write_bytes(gzip.compress(b""))
    with pytest.raises(ValueError, match="cannot be read"):
        import_wat_folder(spark, str(wat_folder), f"{tmp_path}/strict")
    assert (
        import_wat_folder(
            spark, str(wat_folder), f"{tmp_path}/lenient", lenient=True
        ).count()
        == 306
    )
    skipped_df = spark.read.parquet(f"{tmp_path}/lenient/skipped_files")
    assert to_sorted_rows(skipped_df) == [
        ("broken.gz", "bad_gzip"),
        ("cut.gz", "cut_short"),
    ]


def test_anchor_texts_are_normalized_and_counted(frame, suffixes):
    texts = ["Home", " Home\r\n", "home", "a \t b\N{NO-BREAK SPACE}", None, 7]
    links = [
        *({"href": "http://b.com", "text": text} for text in texts),
        {"href": "/inside", "text": "Home"},
    ]
    rows = make_wat_file_rows(
        "f",
        make_wat_record(links=[*links, "http://b.org"]),
        make_wat_record("http://c.com", links[:1]),
    )
    assert to_sorted_rows(
        wat_links.aggregate_anchor_texts(frame(rows * 2, "wat_lines"), suffixes)
    ) == [
        ("b", "", 3, 1, 3 / 8),
        ("b", "Home", 3, 2, 3 / 8),
        ("b", "a b\N{NO-BREAK SPACE}", 1, 1, 1 / 8),
        ("b", "home", 1, 1, 1 / 8),
    ]
