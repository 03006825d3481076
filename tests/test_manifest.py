import gzip

import pytest

from hrefinery.jobs.schedule import collect_segments
from hrefinery.sources import manifest
from tests.helpers import to_sorted_rows

ENTRIES = [
    (2**40, "wat", "x/B/last.warc.gz.warc.gz"),
    (-5, "wat", " x/A/first \r"),
    (7, "wat", "\t"),
    (4096, "wat", "x/A/first"),
    (4095, "wat", "loose"),
    (1, "WAT", "x/A/"),
]


def test_entries_are_numbered_consecutively_per_archive_kind(frame):
    entries_df = manifest.parse_numbered_entries(
        frame(ENTRIES, "crawl_manifest"), "s3a://base"
    )
    assert to_sorted_rows(
        entries_df.select(
            "archive_kind", "pos", "url", manifest.output_name("file_name")
        )
    ) == [
        ("WAT", 1, "s3a://base/x/A/", "links_"),
        ("wat", 1, "s3a://base/x/A/first", "links_first"),
        ("wat", 2, "s3a://base/loose", "links_loose"),
        ("wat", 3, "s3a://base/x/A/first", "links_first"),
        ("wat", 4, "s3a://base/x/B/last.warc.gz.warc.gz", "links_last"),
    ]


def test_first_entry_determines_current_crawl(frame):
    assert to_sorted_rows(
        manifest.summarize_crawls(frame(ENTRIES, "crawl_manifest"))
    ) == [
        ("WAT", "A", 1, 1, 1, True),
        ("wat", "", 1, 1, 2, False),
        ("wat", "A", 2, 1, 1, True),
        ("wat", "B", 1, 1, 4, False),
    ]


def test_gzipped_text_manifest_preserves_line_order(spark, tmp_path):
    file_names = [f"file-{i * 7919 % 10_000}" for i in range(10_000)]
    (tmp_path / "wat.paths.gz").write_bytes(
        gzip.compress("\r\n\n".join(file_names).encode())
    )
    entries_df = manifest.parse_numbered_entries(
        manifest.read_manifest_file(spark, f"{tmp_path}/wat.paths.gz", "wat")
    )
    assert to_sorted_rows(entries_df.select("pos", "file_name")) == list(
        enumerate(file_names, 1)
    )


def test_publishing_overwrites_segment_list(frame, tmp_path):
    entries_df = frame(ENTRIES, "crawl_manifest")
    assert collect_segments(entries_df, str(tmp_path), count=None).count() == 4
    published_df = collect_segments(entries_df, str(tmp_path), count=2, base_url="b")
    assert to_sorted_rows(published_df.drop("collected_at")) == [
        (1, "b/x/A/first", 2),
        (2, "b/loose", 2),
    ]
    assert published_df.select("collected_at").dropna().distinct().count() == 1


@pytest.mark.parametrize(
    "text", ['["a/x", "b/x", "y"]', '{"segments": ["x", "y"], "total_segments": 2}']
)
def test_segment_file_names_are_deduplicated(spark, text):
    assert to_sorted_rows(manifest.get_segment_file_names(spark, text)) == [
        ("x",),
        ("y",),
    ]


@pytest.mark.parametrize("text", ["", "[", '"x"', "[1]", "{}", '{"segments": "x"}'])
def test_rejects_invalid_segment_list(text):
    with pytest.raises(ValueError, match="segment list"):
        manifest.parse_segment_list(text)
