import json

import pytest

from hrefinery.operators import summary
from hrefinery.sinks.summary_files import (
    REPORT_FILE,
    load_summary,
    read_report,
    save_summary,
    write_report,
)
from tests.helpers import to_sorted_rows

LINKS_SCHEMA = "target_domain string, is_homepage boolean, subsection string, category string, country string, is_ad_based boolean"
LINKS = [
    ("a", True, None, "News", "US", False),
    ("a", False, "blog", "News", "US", False),
    ("a", False, "docs", "News", "US", False),
    ("b", False, "blog", None, "DE", True),
    ("b", False, "blog", None, "DE", True),
    ("c", True, None, "Blog", None, None),
]
EDGE_CASE_ITEMS = [
    "",
    " a,b ",
    'say "hi"',
    "back\\slash",
    "two\r\nlines",
    "é\N{SLIGHTLY SMILING FACE}",
    "null",
]


def test_full_summary_serializes_to_json(frame):
    summary_json = (
        summary.to_json(summary.full_summary(frame(LINKS, LINKS_SCHEMA)))
        .first()
        .metric_value
    )
    assert json.loads(summary_json) == {
        "total_unique_domains": 3,
        "homepage_ratio": 1 / 3,
        "avg_subsections_per_domain": 1.0,
        "top_domains": {"a": 3, "b": 2, "c": 1},
        "top_categories": {"News": 3, "Blog": 1},
        "geographic_distribution": {"US": 3, "DE": 2},
        "ad_based_ratio": 0.4,
    }
    assert list(json.loads(summary_json)["geographic_distribution"]) == ["US", "DE"]


def test_full_and_compact_summaries_differ_in_null_handling_and_country_limit(frame):
    rows = [(None, None, "x", None, f"C{i:02}", None) for i in range(15)] + [
        ("", True, "", "", None, None)
    ]
    links = frame(rows, LINKS_SCHEMA)
    full = summary.full_summary(links).first()
    compact = summary.compact_summary(links).first()
    assert full[:3] == (1, 1.0, 1.0) and compact[:3] == (1, 6.25, 1.0)
    assert len(full.geographic_distribution) == 15
    assert sorted(compact.geographic_distribution) == [f"C{i:02}" for i in range(10)]


def test_summaries_handle_empty_input(frame):
    def compute_metrics(summary_fn):
        return dict(
            to_sorted_rows(
                summary.figures(summary_fn(frame([], LINKS_SCHEMA))).select(
                    "metric", "amount"
                )
            )
        )

    common_metrics = {"total_unique_domains": 0}
    assert compute_metrics(summary.full_summary) == common_metrics | {
        "homepage_ratio": None,
        "avg_subsections_per_domain": None,
    }
    assert compute_metrics(summary.compact_summary) == common_metrics | {
        "homepage_pct": 0,
        "avg_subsections_per_domain": 0,
    }


def test_missing_columns_are_filled_only_on_request(frame, caplog):
    links = frame([("a",), (None,)], "target_domain string")
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        summary.compact_summary(links)
    filled_df, missing_columns = summary.fill_default_columns(links)
    assert (
        missing_columns == ["is_homepage", "subsection"]
        and "is_homepage, subsection" in caplog.text
    )
    assert tuple(summary.compact_summary(filled_df).first()) == (1, 100.0, 1.0, {}, {})


@pytest.mark.parametrize(
    ("file_format", "file_name"),
    [("ParQuet", "metrics.parquet"), ("anything", "metrics.csv")],
)
def test_summary_round_trips_through_file(
    spark, frame, tmp_path, file_format, file_name
):
    edge_case_summary = summary.full_summary(
        frame(
            [(item, item == "", None, item, None, None) for item in EDGE_CASE_ITEMS],
            LINKS_SCHEMA,
        )
    )
    save_summary(
        summary.full_summary(frame(LINKS, LINKS_SCHEMA)), str(tmp_path), file_format
    )
    save_summary(edge_case_summary, str(tmp_path), file_format)
    loaded_summary = load_summary(spark, str(tmp_path), file_format)
    assert (tmp_path / file_name).exists()
    assert [row.geographic_distribution for row in loaded_summary.collect()] == [None]
    assert to_sorted_rows(summary.figures(loaded_summary)) == to_sorted_rows(
        summary.figures(edge_case_summary)
    )


def test_report_includes_all_sections_and_rounds_half_to_even(frame, tmp_path):
    row = (
        1234567,
        0.00125,
        1.375,
        {"b": 1, "two\r\nlines": 1000, "é": 1},
        {"": 2},
        {"XA": 3},
        0.0,
    )
    write_report(frame([row], summary.FULL_SCHEMA), str(tmp_path))
    assert (tmp_path / REPORT_FILE).read_text(encoding="utf-8") == (
        "Crawl Metrics Report\n=========================\n\n"
        "Basic Metrics:\n- Total unique domains: 1234567\n- Homepage ratio: 0.12%\n"
        "- Average subsections per domain: 1.38\n\n"
        "Top Domains:\n- two  lines: 1000 links\n- b: 1 links\n- é: 1 links\n\n"
        "Top Categories:\n- : 2 links\n\n"
        "Geographic Distribution:\n- XA: 3 links\n\n"
        "Ad-based domains ratio: 0.00%\n"
    )


def test_report_for_empty_input_overwrites_previous_report(spark, frame, tmp_path):
    for links in (LINKS, []):
        write_report(summary.full_summary(frame(links, LINKS_SCHEMA)), str(tmp_path))
    assert to_sorted_rows(read_report(spark, str(tmp_path)))[4:] == [
        (5, "- Total unique domains: 0"),
        (6, "- Homepage ratio: nan%"),
        (7, "- Average subsections per domain: nan"),
        (8, ""),
        (9, "Top Domains:"),
        (10, ""),
    ]
