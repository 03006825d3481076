"""Edge cases for calendar windows and domain pairs, using inputs small enough to verify by hand."""

from datetime import date, timedelta

from hrefinery.operators import domains, trends
from tests.helpers import to_sorted_rows
from tests.samples import raw_links

DECEMBER = date(2023, 12, 31)
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


def test_trailing_week_windows_cover_exactly_seven_days(frame):
    counts_by_days_ago = {0: 1, 6: 2, 7: 4, 13: 8, 14: 16}
    links = raw_links(
        *(
            ("a", "b", MARCH - timedelta(days_ago))
            for days_ago, count in counts_by_days_ago.items()
            for _ in range(count)
        )
    )
    trend = to_sorted_rows(trends.compute_inbound_trend(frame(links, "crawl_links")))
    assert trend[0][2:] == (16, 16, 0, 16) and trend[-1] == ("b", MARCH, 1, 3, 12, 31)


def test_month_over_month_change_is_null_after_missing_month(frame):
    links = raw_links(
        ("a", "b", DECEMBER),
        *[("a", "b", JANUARY)] * 2,
        ("A", "b", JANUARY),
        ("a", "b", MARCH),
    )
    monthly_metrics = trends.compute_monthly_metrics(frame(links, "crawl_links"))
    assert to_sorted_rows(
        monthly_metrics.select("crawl_month", "links", "source_domains", "links_change")
    ) == [
        (date(2023, 12, 1), 1, 1, None),
        (JANUARY, 3, 2, 2),
        (MARCH, 1, 1, None),
    ]


def test_referrer_churn_ignores_sources_not_crawled_in_both_months(frame):
    links = raw_links(
        *[
            ("a", "kept", DECEMBER),
            ("a", "kept", JANUARY),
            ("a", "lost", DECEMBER),
            ("a", "gained", JANUARY),
        ]
        * 2,
        ("a", "kept", MARCH),
        ("gone", "kept", DECEMBER),
        ("new", "kept", JANUARY),
    )
    assert to_sorted_rows(
        trends.compute_referrer_churn(frame(links, "crawl_links"))
    ) == [
        ("gained", JANUARY, 1, 0, 0),
        ("kept", JANUARY, 0, 1, 0),
        ("lost", JANUARY, 0, 0, 1),
    ]


def test_self_links_are_included_in_daily_counts_but_not_graph_edges(frame):
    links = frame(
        raw_links(("a", "a"), ("a", "B", MARCH), ("B", "a"), ("B", "a", MARCH)),
        "crawl_links",
    )
    assert to_sorted_rows(domains.compute_degrees(links)) == [
        ("B", 1, 1, 2, 1),
        ("a", 2, 1, 1, 1),
    ]
    assert to_sorted_rows(domains.find_reciprocal_pairs(links)) == [
        ("B", "a", 2, 1, MARCH)
    ]
    assert to_sorted_rows(
        trends.daily_counts(links).filter("domain = 'a' AND month(crawl_date) = 1")
    ) == [
        ("a", JANUARY, "inbound_links_count", 2),
        ("a", JANUARY, "outbound_links_count", 1),
    ]
