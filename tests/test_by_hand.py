"""Check queries against hand-computed results on a tiny crawl with ties, nulls and empty strings."""

from datetime import UTC, date, datetime, time, timedelta

import pytest

from hrefinery.crawl import Crawl
from hrefinery.graph.similarity import LinkLists
from hrefinery.jobs import schedule
from hrefinery.operators.audits import detect_drift_per_file
from hrefinery.plans import audits, graph, manifests, metrics, sites, streams, wat
from hrefinery.sinks.ingest_store import IngestStore
from hrefinery.sources.manifest import DEFAULT_BASE_URL
from hrefinery.sources.tables import table_path
from tests.helpers import assert_same_rows, to_sorted_rows
from tests.samples import TINY_CRAWL, raw_links, make_stored_link

JAN, FEB = date(2024, 1, 10), date(2024, 2, 5)
SHOPS, IP = "E-Commerce", "10.0.0.1"

# Fields: source domain, target domain, source URL, target URL, crawl date, load delay in days.
LINKS = [
    ("a", "shop", "http://a.com/1", "http://shop.com/", FEB, 0),
    ("a", "shop", "http://a.com/1", "http://shop.com/", FEB, 2),
    ("a", "shop", "http://a.com/1", "http://shop.org/b/x", JAN, 8),
    ("a", "shop", "http://a.com/2", "http://shop.org/a", JAN, None),
    ("a", "Shop", "http://a.com/2", "http://Shop.com/index.html", JAN, 31),
    ("shop", "a", "http://shop.com/", "http://a.com/z", JAN, 1),
    ("shop", IP, "http://shop.com/", f"http://{IP}/", JAN, 7),
    ("a", "a", "http://a.com/2", "http://co.uk/", JAN, 1),
    ("shop", "ads", "http://shop.com/", "http://ads.com/", JAN, 1),
]

CRAWL = TINY_CRAWL | {
    "crawl_manifest": [
        *(
            (n, "wat", path)
            for n, path in [(1, "x/one"), (2, " "), (5, "x/lost"), (3, "y/lost\r")]
        ),
        *((n, "warc", path) for n, path in [(6, "void.warc.gz"), (7, "x/One")]),
    ],
    "crawl_links": [
        (
            link_id,
            *link,
            (
                None
                if delay is None
                else datetime.combine(link[-1] + timedelta(delay), time(23), UTC)
            ),
        )
        for link_id, (*link, delay) in reversed(list(enumerate(LINKS, 1)))
    ],
    "stored_links": [
        make_stored_link(
            1, "shop", file_name="full", country="XA", category=SHOPS, is_ad_based=True
        ),
        make_stored_link(
            2, "shop", file_name="moved", country="XB", category=SHOPS, is_ad_based=None
        ),
        make_stored_link(
            3,
            "a",
            file_name="old",
            target_url="http://a.com/z",
            subsection="z",
            country="",
            category=SHOPS,
        ),
        make_stored_link(4, "a", file_name="old", category=SHOPS),
        make_stored_link(
            5,
            "shop",
            file_name="daily",
            target_url="http://shop.com/index.php",
            subsection="index.php",
        ),
        make_stored_link(6, "plain", file_name="bare", subsection=""),
        make_stored_link(
            7, None, file_name=None, target_url=None, category="", is_ad_based=None
        ),
        make_stored_link(8, "", file_name=None, target_url=None, category=""),
    ],
    "host_ips": [("shop.com", 5), ("a.com", 15), ("shop.org", None)],
    "ip_ranges": [(0, 9, "XA"), (10, 19, "")],
    "site_directory": [("a.com", "Films"), ("shop.org", "")],
    "lookup_files": [
        (
            "ad_domains.json",
            f'["shop.com", "Shop.com", "{IP}", "www.ads.com", "a", "idle.com"]',
        )
    ],
}

EXPECTED = {
    manifests.pending_segments: [
        ("wat", "lost", 2, f"{DEFAULT_BASE_URL}/y/lost", 2),
        ("warc", "One", 2, f"{DEFAULT_BASE_URL}/x/One", 1),
    ],
    wat.links_per_segment: [
        ("one", True, True, 3, 5),
        ("two", False, True, 1, 5),
        ("bare", False, True, 0, 5),
        ("unlisted", False, True, 1, 5),
        ("lost", True, False, 0, 5),
    ],
    sites.first_url_per_domain: [
        ("shop", 1, "http://shop.com/", FEB, 4),
        ("Shop", 5, "http://Shop.com/index.html", JAN, 1),
        ("a", 6, "http://a.com/z", JAN, 2),
        (IP, 7, f"http://{IP}/", JAN, 1),
        ("ads", 9, "http://ads.com/", JAN, 1),
    ],
    sites.enrich_domains_by_label: [
        ("shop", "shop.com", "XA", SHOPS, True, None, SHOPS, False),
        ("Shop", "shop.com", "XA", SHOPS, True, None, None, False),
        ("a", "a.com", None, "Films", False, None, None, True),
        (IP, IP, None, None, True, None, None, True),
        ("ads", "ads.com", None, None, False, None, None, False),
    ],
    sites.enrichment_coverage: [
        (date(2024, 1, 1), 7, 1, 4, 2, 5, 1, 3, 2),
        (date(2024, 2, 1), 2, 2, 2, 2, 1, 1, 1, 1),
    ],
    sites.ad_exposure_by_source: [
        ("a", 6, 3, 0.5, 2, 2, 1),
        ("shop", 3, 1, 1 / 3, 1, 1, 1),
    ],
    sites.country_link_flows: [
        ("unknown", "XA", 3, 0.5),
        ("unknown", "unknown", 3, 0.5),
        ("XA", "unknown", 3, 1.0),
    ],
    sites.category_link_flows: [
        ("Films", SHOPS, 3, 1.5),
        ("Films", "Non-Profit", 2, 1.5),
        ("Films", "unknown", 1, 0.5),
        (SHOPS, "Films", 1, 3.0),
        (SHOPS, "unknown", 2, 2.0),
    ],
    sites.ambiguous_domain_labels: [("shop", 2, 4, "shop.com", 0.5)],
    metrics.top_domains: [
        (1, "shop", 4, 2, 0.5),
        (2, "a", 2, 1, 0.5),
        (3, IP, 1, 1, 1.0),
        (4, "Shop", 1, 1, 1.0),
        (5, "ads", 1, 1, 1.0),
    ],
    metrics.top_domains_per_category: [
        (SHOPS, 1, "a", 2, 0.5),
        (SHOPS, 2, "shop", 2, 0.5),
        ("", 1, "", 1, 1.0),
    ],
    metrics.top_subsections_per_domain: [
        ("shop", 1, "a", 1, 0.5),
        ("shop", 2, "b", 1, 0.5),
        ("a", 1, "z", 1, 1.0),
    ],
    metrics.category_country_breakdown: [
        ("both", SHOPS, "XA", 1, 1, 1 / 8, 1.0),
        ("both", SHOPS, "XB", 1, 1, 1 / 8, None),
        ("both", SHOPS, "", 1, 1, 1 / 8, 0.0),
        ("category", SHOPS, "*", 4, 2, 4 / 8, 1 / 3),
        ("category", "", "*", 2, 1, 2 / 8, 0.0),
        ("country", "*", "XA", 1, 1, 1 / 8, 1.0),
        ("country", "*", "XB", 1, 1, 1 / 8, None),
        ("country", "*", "", 1, 1, 1 / 8, 0.0),
        ("total", "*", "*", 8, 4, 1.0, 1 / 6),
    ],
    graph.domain_edges: [
        ("a", "shop", 4, 2, 3, JAN, FEB),
        *(
            (*pair, 1, 1, 1, JAN, JAN)
            for pair in [("a", "Shop"), ("shop", "a"), ("shop", IP), ("shop", "ads")]
        ),
    ],
    streams.stream_latest_page_links: [
        ("http://a.com/1", "http://shop.com/", FEB, 2),
        *((*link[2:4], JAN, 1) for link in LINKS[3:]),
    ],
    audits.ad_list_audit: [
        ("shop.com", "shop.com", 3, 0, "linked"),
        ("Shop.com", "shop.com", 0, 0, "redundant"),
        (IP, IP, 1, 0, "linked"),
        ("www.ads.com", "ads.com", 0, 1, "miswritten"),
        ("a", "a", 0, 0, "no_suffix"),
        ("idle.com", "idle.com", 0, 0, "unlinked"),
    ],
    audits.stored_link_drift: [
        ("full", 1, 0, 0, 0, 0, 0, "none"),
        ("moved", 1, 0, 0, 0, 1, 1, "enrich_again"),
        ("old", 2, 0, 0, 1, 2, 2, "reload"),
        ("daily", 1, 1, 1, 0, 0, 0, "backfill"),
        ("bare", 1, 0, 0, 0, 0, 0, "none"),
    ],
    audits.load_delay_by_month: [
        (date(2024, 1, 1), 7, 1, 3, 2, 1, 31),
        (date(2024, 2, 1), 2, 0, 1, 0, 0, 2),
    ],
}


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("by-hand"))
    for name, rows in CRAWL.items():
        frame(rows, name).coalesce(1).write.parquet(table_path(path, name))
    return path


@pytest.fixture(scope="module")
def results(start_queries, folder):
    return start_queries(folder)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_rows(results, query):
    assert_same_rows(results[query].result(), EXPECTED[query])


def test_mirrors_require_same_five_targets_and_are_labeled_by_min_domain(frame):
    targets = {
        "b": "12345",
        "B": "543211",
        "": "12345",
        "more": "123456",
        "few": "1234",
        "also few": "1234",
    }
    links_df = frame(
        raw_links(
            *((source, target) for source in targets for target in targets[source])
        ),
        "crawl_links",
    )
    assert_same_rows(
        LinkLists.from_links(links_df).mirrors(),
        [(domain, "", 3, 5) for domain in ("", "B", "b")],
    )


def test_fresh_scheduled_load_has_no_drift(spark, folder, tmp_path):
    crawl = Crawl(spark, folder)
    store = IngestStore(spark, str(tmp_path))
    schedule.load_segments(crawl, '["one", "two", "unlisted"]', store)
    drift_df = detect_drift_per_file(
        store.links(), crawl.suffixes, crawl.lookups
    ).select("file_name", "stale_links", "action")
    assert to_sorted_rows(drift_df) == [
        ("one", 0, "backfill"),
        ("two", 0, "backfill"),
        ("unlisted", 0, "none"),
    ]
