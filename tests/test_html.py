import random

import pytest

from hrefinery.operators import html_links
from hrefinery.plans.warc import html_anchors
from tests import brute_force
from tests.helpers import assert_same_rows, to_sorted_rows, run_sql

# Synthetic (HTML, expected hrefs) pairs with deliberately unusual or malformed markup.
PAGES = [
    (
        """<a href="a">1</a><A HREF='b'><a href=c/d><a\nhref = e rel=x/><a href="f"/>""",
        ["a", "b", "c/d", "e", "f"],
    ),
    ("""<a title="x>y" href='>"'><a title='<a href=no>'href=yes>""", ['>"', "yes"]),
    ("<a href><a href=''><a href=><a href=' x '><a href/>", ["", "", "", " x ", ""]),
    ("<a href=1 href=2><a href=1 href><a href=x><a href=x>", ["2", "", "x", "x"]),
    (
        "<a data-href=1><a hreflang=en><a><a name='href=1'><area href=1><link href=1><abbr href=1><a-b href=1>",
        [],
    ),
    ("<!-- <a href=1> \n --><a href=2><!--><a href=3><!-- <a href=4>", ["2", "3"]),
    (
        "<SCRIPT a='>'>'<a href=1></scripts><a href=1>'</script ><style><a href=2></style><a href=3>",
        ["3"],
    ),
    ("<script src='x'/><a href=1><script><a href=2>", ["1"]),
    ("""<img alt="<a href=1>"><p title='<!--'><a href=2><?php <a href=3> ?>""", ["2"]),
    (
        """<script src=https://c.test/lib/>w("<a href=http://x.test>")</script><a href=1>""",
        ["1"],
    ),
    ("<style media=a/><a href=x></style><style / ><a href=x></style><a href=1>", ["1"]),
    ("""</p title="<a href=x>"></ <a href=x><a href=1>""", ["1"]),
    ("1 < 2 <<a href=1> <3 <a/href=2>", ["1", "2"]),
    ("<a href='?a=1&amp;b=&#x2F;&#39;&eacute;&amp;lt;'>", ["?a=1&b=/'é&lt;"]),
    ("<a href='?a=1&copy=2&region=3&nope;'>", ["?a=1&copy=2&region=3&nope;"]),
    ("<a href='&#0;&#xD800;&#99999999999;'>", ["\N{REPLACEMENT CHARACTER}" * 3]),
    ("<a href=1><a href=2", ["1"]),
    ("<a href=1><a href='2>text", ["1"]),
    ("", []),
    (None, []),
]


def assert_anchors(frame, pages):
    pages_df = frame(
        [(page_id, html) for page_id, (html, _) in enumerate(pages)],
        "page_id bigint, html string",
    )
    expected = [
        (page_id, *anchor)
        for page_id, (_, hrefs) in enumerate(pages)
        for anchor in enumerate(hrefs, 1)
    ]
    assert_same_rows(
        html_links.extract_anchors(html_links.extract_hrefs(pages_df)), expected
    )


def test_extracts_anchors_from_edge_case_markup(frame):
    assert_anchors(frame, PAGES)


@pytest.mark.parametrize(
    "noise",
    ["<a ", "<a b='c' ", "<!--", "<script ", "<", '<p a="', "<script>", "<style/"],
)
def test_large_malformed_pages_parse_efficiently(frame, noise):
    assert_anchors(frame, [("<a href=1>" + noise * 300_000, ["1"])])


def test_anchor_with_many_attributes(frame):
    assert_anchors(
        frame,
        [
            (
                "<a " + "b='c' " * 100_000 + f"href=&#{'9' * 5000}>",
                ["\N{REPLACEMENT CHARACTER}"],
            )
        ],
    )


def test_random_pages_match_standard_parser(frame):
    fragments = [
        *(
            "<a href='/x'>",
            '<A id=1 HREF="y&amp;z">',
            "<a href=u?v=w>",
            "<a href>",
            "<a name=n>",
            "<a href='q'/>",
        ),
        *(
            "</a>",
            "text",
            "1 < 2",
            "\n",
            "<br/>",
            '<p title="<a href=p>">',
            "<!DOCTYPE html>",
            "<area href=r>",
        ),
        *(
            "<!-- <a href=c> -->",
            "<script>'<a href=s>'</script>",
            "<style>a>b{}</style>",
        ),
        *(
            "<script src=lib/>'<a href=s>'</script>",
            "<style media=a/><a href=t></style>",
            '</p title="<a href=e>">',
        ),
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    assert_anchors(frame, [(html, brute_force.hrefs(html)) for html in pages])


def test_pages_table_matches_standard_parser(spark, tables):
    pages = to_sorted_rows(
        run_sql("SELECT page_id, coalesce(html, '') FROM pages", tables)
    )
    expected = [
        (page_id, *anchor)
        for page_id, html in pages
        for anchor in enumerate(brute_force.hrefs(html), 1)
    ]
    assert_same_rows(html_anchors(spark, tables), expected)
