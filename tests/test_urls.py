import re
from collections import Counter
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hrefinery.functions import urls
from hrefinery.operators.suffixes import MAX_RULES, SuffixList
from tests.helpers import assert_same_rows

# url, path, strict homepage, loose homepage, strict subsection, loose subsection
FEATURE_CASES = [
    ("https://a.com", "", True, True, None, ""),
    ("https://a.com/", "/", True, True, None, ""),
    ("https://a.com/index.html", "/index.html", True, True, "index.html", "index.html"),
    ("https://a.com/blog/post", "/blog/post", False, False, "blog", "blog"),
    ("https://a.com?x=/y", "", True, True, None, ""),
    ("https://a.com#/y", "", True, True, None, ""),
    ("https://a.com//", "//", False, True, None, ""),
    ("https://a.com/index.php", "/index.php", False, True, "index.php", "index.php"),
    (
        "https://a.com/index.html/",
        "/index.html/",
        False,
        True,
        "index.html",
        "index.html",
    ),
    (
        "https://a.com/INDEX.HTML",
        "/INDEX.HTML",
        False,
        False,
        "INDEX.HTML",
        "INDEX.HTML",
    ),
    (
        "https://a.com/index.html;s=1",
        "/index.html",
        True,
        True,
        "index.html",
        "index.html",
    ),
    ("https://a.com/a;v=1/b;c?d/e", "/a;v=1/b", False, False, "a;v=1", "a;v=1"),
    ("https://a.com/a b/%zz", "/a b/%zz", False, False, "a b", "a b"),
    ("https://a.com//ü/y", "//ü/y", False, False, "ü", "ü"),
    (
        "ht\ttps://a.com/ind\r\nex.htm",
        "/index.htm",
        True,
        True,
        "index.htm",
        "index.htm",
    ),
    ("http://[bad/x", "/x", False, False, "x", "x"),
    ("a.com/x", "", True, True, None, ""),
    (None, None, None, None, None, None),
]

# url, host, suffix, label, site
HOST_PART_CASES = [
    ("https://www.kola.co.uk/x", "www.kola.co.uk", "co.uk", "kola", "kola.co.uk"),
    ("http://u:p@q@Kola.COM.:80/a@b", "Kola.COM", "COM", "Kola", "kola.com"),
    ("//x.blogspot.com?a=b.org", "x.blogspot.com", "com", "blogspot", "blogspot.com"),
    ("kola.com/a://b.org", "kola.com", "com", "kola", "kola.com"),
    ("http://\N{NO-BREAK SPACE}kola.org..\n/", "kola.org", "org", "kola", "kola.org"),
    ("http://Bücher.zü.org", "Bücher.zü.org", "zü.org", "Bücher", "bücher.zü.org"),
    ("http://007.com", "007.com", "com", "007", "007.com"),
    ("http://co.uk", "co.uk", "co.uk", "", None),
    ("http://a..com", "a..com", "com", "", None),
    ("http://.com", ".com", "com", "", None),
    ("http://x.a.b.ck", "x.a.b.ck", "b.ck", "a", "a.b.ck"),
    ("http://b.ck", "b.ck", "b.ck", "", None),
    ("http://ck", "ck", "", "ck", "ck"),
    ("http://a.WWW.ck", "a.WWW.ck", "ck", "WWW", "www.ck"),
    ("http://10.0.0.1:8080", "10.0.0.1", "", "10.0.0.1", "10.0.0.1"),
    ("http://10.0.0.256", "10.0.0.256", "", "256", "256"),
    ("http://[::1]:80/", "[::1]", "", "[::1]", "[::1]"),
    ("http://[::1/]", "[", "", "[", "["),
    ("http://wiki.Office", "wiki.Office", "", "Office", "office"),
    ("mailto:me@kola.net", "kola.net", "net", "kola", "kola.net"),
    ("http://", "", "", "", None),
    ("", "", "", "", None),
    (None, None, None, None, None),
]
ALL_PARTS = {part: part for part in ("host", "suffix", "label", "site")}


def test_url_features_with_strict_and_loose_rules(frame):
    path = urls.path("url")
    features = frame([row[:1] for row in FEATURE_CASES], "url string").select(
        "url",
        path.alias("path"),
        *(
            urls.is_homepage(path, rules).alias(f"home_{rules}")
            for rules in ("strict", "loose")
        ),
        *(
            urls.extract_subsection(path, rules).alias(f"section_{rules}")
            for rules in ("strict", "loose")
        ),
    )
    assert_same_rows(features, FEATURE_CASES)


def test_rejects_unknown_rules(spark):
    with pytest.raises(ValueError, match="strict"):
        urls.is_homepage(F.col("path"), "lax")


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("ab/;?#.% \t\né", max_size=12), min_size=100, max_size=100))
def test_path_matches_urlparse(frame, tails):
    expected = [
        (url, urlparse(url).path) for url in (f"https://host{tail}" for tail in tails)
    ]
    paths = frame([row[:1] for row in expected], "url string").withColumn(
        "path", urls.path("url")
    )
    assert_same_rows(paths, expected)


def test_splits_hosts_at_public_suffix(frame, suffixes):
    assert_same_rows(
        suffixes.split(
            frame([row[:1] for row in HOST_PART_CASES], "url string"),
            "url",
            **ALL_PARTS,
        ),
        HOST_PART_CASES,
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aB1.-/?#:@ ", max_size=8), min_size=100, max_size=100))
def test_extract_host_matches_python_reference(frame, tails):
    def parse_host(tail):
        return (
            re.split("[/?#]", tail)[0]
            .rpartition("@")[2]
            .partition(":")[0]
            .strip()
            .rstrip(".")
        )

    expected = [(f"http://{tail}", parse_host(tail)) for tail in tails]
    assert_same_rows(
        frame([row[:1] for row in expected], "url string").withColumn(
            "host", urls.extract_host("url")
        ),
        expected,
    )


def test_links_per_site_uses_same_sites_as_split(frame, suffixes):
    counts = suffixes.links_per_site(
        frame([row[:1] for row in HOST_PART_CASES], "url string"), "url"
    )
    assert_same_rows(counts, Counter(row[-1] for row in HOST_PART_CASES).items())


def test_rejects_oversized_suffix_list(spark):
    with pytest.raises(ValueError, match="at most"):
        SuffixList(
            spark.range(MAX_RULES + 1).selectExpr(
                "string(id) AS suffix_rule", "'icann' AS list_section"
            )
        )


@pytest.mark.parametrize(
    ("rules", "suffix"),
    [
        ([], ""),
        (["*"], "d"),
        (["d", "b.*.d"], "b.c.d"),
        (["*.*.d"], "b.c.d"),
        (["*.a.b.c.d", "d"], "d"),
        (["b.c.d", "!c.d"], "d"),
        (["d", "it's", "back\\", "${x}", "\N{SLIGHTLY SMILING FACE}"], "d"),
    ],
)
def test_suffix_list_edge_cases(frame, rules, suffix):
    suffixes = SuffixList(frame([(rule, "icann") for rule in rules], "suffix_rules"))
    assert (
        suffixes.split(
            frame([("http://a.b.c.d",)], "url string"), "url", suffix="suffix"
        )
        .first()
        .suffix
        == suffix
    )
