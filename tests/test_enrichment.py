import random

import pytest

from hrefinery.crawl import Crawl
from hrefinery.operators import enrichment, geolocation
from hrefinery.operators.categories import categorize_sites
from hrefinery.sources import lookups
from tests.helpers import assert_same_rows, to_sorted_rows

RULES_SCHEMA = "priority int, pattern string, category string"


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            r'["a", "a", " B", "", "c\/d", 5, null, ["e"], {"f": 1, "f": 2}]',
            ["", " B", "a", "c/d"],
        ),
        ("[]", []),
        ('{"a": "b"}', []),
        ('["a"] junk', []),
        ("", []),
    ],
)
def test_ad_list(frame, content, expected):
    files_df = frame([(lookups.AD_LIST_FILE, content)], "lookup_files")
    assert to_sorted_rows(lookups.ad_sites(files_df)) == [(site,) for site in expected]


def test_missing_files_fall_back_to_default_ad_list_and_no_rules(frame):
    files_df = frame([("other.json", '["a"]')], "lookup_files")
    assert to_sorted_rows(lookups.ad_sites(files_df)) == [
        (site,) for site in lookups.DEFAULT_AD_SITES
    ]
    assert lookups.category_rules(files_df).isEmpty()


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            r'{"z": "1", "gone": "2", "n": 5, "a.\"*": "", "Z": "3", "": "4", "z": "5", "gone": null, "n": "6"}',
            [
                (1, "z", "5"),
                (2, "n", "6"),
                (3, 'a."*', ""),
                (4, "Z", "3"),
                (5, "", "4"),
            ],
        ),
        ('["a"]', []),
        ("{'a': 'b'}", []),
        ('{"a": "b"', []),
    ],
)
def test_category_rules(frame, content, expected):
    assert (
        to_sorted_rows(
            lookups.category_rules(
                frame([(lookups.CATEGORY_RULES_FILE, content)], "lookup_files")
            )
        )
        == expected
    )


def test_lookup_files_are_read_from_disk(spark, tmp_path):
    (tmp_path / lookups.AD_LIST_FILE).write_text('[\n"ads.com"\n]')
    (tmp_path / "list.dat").write_text(
        "// note\ncom\n\n*.ck remark\r\n// ===BEGIN PRIVATE DOMAINS===\nblog.com\n"
    )
    assert to_sorted_rows(
        lookups.ad_sites(lookups.read_lookup_folder(spark, str(tmp_path)))
    ) == [("ads.com",)]
    rules_df = lookups.read_suffix_list(spark, f"{tmp_path}/list.dat")
    assert to_sorted_rows(rules_df) == [
        ("*.ck", "icann"),
        ("blog.com", "private"),
        ("com", "icann"),
    ]


def test_narrowest_ip_range_lookup_matches_brute_force(frame):
    rng = random.Random(2)
    ranges = [
        (None, 5, "NO"),
        (5, None, "NO"),
        (9, 1, "NO"),
        (-(2**63), 2**63 - 1, "ZZ"),
        (0, 2**32 - 1, "YY"),
    ]
    for _ in range(150):
        start, width = rng.randrange(2**32), rng.choice(
            [0, 255, 256, 2**16, 2**24 - 1, 2**24, 2**29]
        )
        for offset in rng.choices([0, 0, 1, width // 2], k=3):
            ranges.append(
                (
                    start + offset,
                    start + offset + width,
                    rng.choice(["AA", "BB", "aa", "", None]),
                )
            )
    addresses = {None, -7, 2**40} | {
        bound + delta for row in ranges[5:] for bound in row[:2] for delta in (-1, 0, 1)
    }

    def lookup_country(ip):
        matching_ranges = [
            (end - start, code)
            for start, end, code in ranges[2:]
            if ip is not None and start <= ip <= end
        ]
        min_width = min((width for width, _ in matching_ranges), default=None)
        return min(
            (code for width, code in matching_ranges if width == min_width and code),
            default=None,
        )

    geolocated_df = geolocation.with_country(
        frame([(ip,) for ip in addresses], "ip bigint"), frame(ranges, "ip_ranges")
    )
    assert_same_rows(geolocated_df, [(ip, lookup_country(ip)) for ip in addresses])


@pytest.mark.parametrize("last_pattern", ["", "zz"])
def test_first_pattern_lookup_matches_brute_force(frame, last_pattern):
    rng = random.Random(3)

    def make_unique_strings(count, min_length, max_length):
        texts = (
            "".join(rng.choices("ab.*%é", k=rng.randint(min_length, max_length)))
            for _ in range(count)
        )
        return list(dict.fromkeys(texts))

    patterns = [
        *sorted(make_unique_strings(60, 2, 6), key=len, reverse=True),
        "é",
        last_pattern,
    ]
    sites = make_unique_strings(400, 0, 12)
    rules_df = frame(
        [
            (priority, pattern, f"<{pattern}>")
            for priority, pattern in enumerate(patterns, 1)
        ],
        RULES_SCHEMA,
    )
    categories_df = categorize_sites(
        frame([(site,) for site in sites], "site string"),
        frame([], "site_directory"),
        rules_df,
    )
    expected = [
        (site, next((f"<{pattern}>" for pattern in patterns if pattern in site), None))
        for site in sites
    ]
    assert_same_rows(categories_df.select("site", "pattern_category"), expected)


@pytest.mark.parametrize("join_path", ["spark", "without_broadcasts"])
def test_enrichment_adds_site_attributes_without_join_fanout(
    request, spark, frame, suffixes, join_path
):
    request.getfixturevalue(join_path)
    files = [
        (lookups.AD_LIST_FILE, '["ads.com", "ads.com", "Shop.com"]'),
        (lookups.CATEGORY_RULES_FILE, '{"ad": "Ads"}'),
    ]
    crawl = Crawl(
        spark,
        host_ips=frame(
            [("ads.com", 20), ("ads.com", 10), ("ads.com", None), ("Shop.com", 10)],
            "host_ips",
        ),
        ip_ranges=frame([(0, 15, "XA"), (0, 15, "XA"), (16, 30, "XB")], "ip_ranges"),
        site_directory=frame(
            [("ads.org", "Z"), ("ads.org", "Y"), ("ads.org", ""), ("ads.com", "")],
            "site_directory",
        ),
        lookup_files=frame(files, "lookup_files"),
    )
    expected = [
        ("http://ads.com", "ads.com", "XA", "Ads", True),
        ("http://ads.com", "ads.com", "XA", "Ads", True),
        ("http://www.ADS.com:80/x", "ads.com", "XA", "Ads", True),
        ("http://ads.org", "ads.org", None, "Y", False),
        ("http://Shop.com", "shop.com", None, "E-Commerce", False),
        ("http://shop.edu", "shop.edu", None, "Education", False),
        ("http://newsblog.net", "newsblog.net", None, "Blog", False),
        ("http://plain.net", "plain.net", None, None, False),
        ("http://co.uk", None, None, None, False),
        (None, None, None, None, False),
    ]
    links_df = frame([row[:1] for row in expected], "target_url string")
    assert_same_rows(
        enrichment.enrich_links(links_df, suffixes, crawl.lookups), expected
    )
