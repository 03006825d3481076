"""Tests for wrapper induction. All pages, including their malformed markup, are synthetic."""

import html
import random
import re

import pytest

from hrefinery.llm.html_tree import parse
from hrefinery.llm.queries import page_main_texts
from hrefinery.llm.tree_matching import Slot, match, merge_pages
from hrefinery.llm.wrapper_induction import Wrapper, extract_main_text
from hrefinery.sources.tables import read_table
from tests.helpers import assert_same_rows, sort_rows
from tests.llm.samples import prose, with_conflicting_columns

# Layouts without semantic tag, class or ID names, so only tree alignment can separate content from boilerplate.
UNLABELED_LAYOUTS = [
    "<div><h1>Daily Site</h1></div><div>{links}</div><div>{notice}</div><div><h2>{title}</h2>{body}</div>"
    "<div>{teaser}</div><div>{legal}</div>",
    "<div class=k1>{links}</div><div class=w><div class=q><h1>{title}</h1><div class=z>Tell a friend</div>"
    "<div class=b>{body}</div><div class=y>{links}</div></div><div class=s><p>{teaser}</p></div></div><p>{legal}",
    "<p>{notice}<div id=u><div id=v><h2>{title}</h2><div id=t>{body}</div></div><div id=r>{teaser}</div></div>{legal}",
    "<table><tr><td>{links}<td><h1>{title}</h1>{body}<p>{notice}</p><td>{teaser}<tr><td>{legal}</table>",
]


def extract_main_texts(*pages: str) -> list[str]:
    wrapper = Wrapper(list(pages))
    return [wrapper.main_text(page) for page in wrapper.pages]


def make_site_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a generated page and its expected article text."""
    title = prose(seed, 4)
    paragraphs = [prose(100 * seed + i, 40) for i in range(1 + seed % 4)]
    parts = {
        "title": title,
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "links": "".join(
            f"<a href=/{word}>{word}</a> " for word in prose(seed + 5000, 5).split()
        ),
        "teaser": prose(seed + 7000, 8),
        "notice": "By reading on you accept all of our terms.",
        "legal": prose(0, 60),
    }
    return layout.format(**parts), " ".join([title, *paragraphs])


def make_tree(label: str, *children: Slot) -> Slot:
    return Slot(label, [], list(children))


def test_matching_preserves_order_and_ancestry():
    left = make_tree(
        "r",
        make_tree("a", make_tree("x"), make_tree("y")),
        make_tree("b", make_tree("z")),
        make_tree("a", make_tree("x"), make_tree("y"), make_tree("w")),
    )
    right = make_tree(
        "r",
        make_tree("a", make_tree("y"), make_tree("w"), make_tree("x")),
        make_tree("b"),
        make_tree("z"),
    )
    matching = match(left, right)
    assert matching.size == match(right, left).size == 4
    assert (
        match(left, left).size == left.size
        and match(left, make_tree("q", *left.children)).size == 0
    )


def test_merge_inserts_optional_nodes_and_collapses_text_runs_into_one_slot():
    pages = [
        "<div id=a></div><div id=c><p>1<p>2</div>",
        "<div id=a></div><section></section><div id=c><p>3</div>",
    ]
    template = merge_pages(list(map(parse, pages)))
    assert [(slot.label, len(slot.nodes)) for slot in template.walk()] == [
        ("body", 2),
        ("div.a", 2),
        ("section", 1),
        ("div.c", 2),
        ("#running-text", 3),
    ]


@pytest.mark.parametrize("layout", UNLABELED_LAYOUTS)
def test_alignment_finds_article_when_single_page_extraction_fails(layout):
    pages, articles = zip(
        *(make_site_page(layout, seed) for seed in range(1, 9)), strict=True
    )
    assert extract_main_texts(*pages) == list(articles)
    assert extract_main_texts(pages[3]) != [articles[3]]


def test_duplicate_pages_and_shared_paragraphs_are_not_treated_as_boilerplate():
    (page, article), (other_page, other_article) = (
        make_site_page(UNLABELED_LAYOUTS[0], seed) for seed in (2, 3)
    )
    assert extract_main_texts(*[page] * 9, other_page) == [article] * 9 + [
        other_article
    ]
    for tag, seeds in [("div", range(3)), ("article", range(9))]:
        pages_with_shared_text = [
            f"<{tag}><p>{prose(seed)}<p>A line in all.</{tag}>" for seed in seeds
        ]
        assert extract_main_texts(*pages_with_shared_text) == [
            f"{prose(seed)} A line in all." for seed in seeds
        ]


def test_alignment_keeps_short_article_inside_boilerplate_container():
    layout = "<div class=sidebar-wrap><h1>{}</h1><p>{}</div><footer>" + prose(0, 30)
    articles = [
        *((prose(seed, 4), prose(seed + 50, 80)) for seed in range(1, 5)),
        ("Closed", "Back on Monday."),
    ]
    pages = [layout.format(*article) for article in articles]
    assert extract_main_texts(*pages) == [" ".join(article) for article in articles]
    assert extract_main_texts(pages[-1]) == [""]


def test_static_header_is_not_extracted_from_empty_page():
    layout = "<div class=header><h1>Daily Site</h1><p>All the news of the day.</div><div>{}</div>"
    articles = [*(prose(seed, 60) for seed in range(1, 5)), ""]
    assert extract_main_texts(*map(layout.format, articles)) == articles


def test_ad_at_varying_positions_does_not_split_article():
    def make_page(seed: int, parts: list[str]) -> str:
        blocks = [f"<div class=part><p>{part}<p>{part[::-1]}</div>" for part in parts]
        blocks.insert(seed % 4, f"<div class=ad>{prose(seed + 900, 9)}</div>")
        return "".join(blocks)

    articles = [
        [prose(10 * seed + i, word_count) for i, word_count in enumerate((200, 10, 10))]
        for seed in range(1, 9)
    ]
    expected = [
        " ".join(f"{part} {part[::-1]}" for part in parts) for parts in articles
    ]
    assert (
        extract_main_texts(
            *(make_page(seed, parts) for seed, parts in enumerate(articles))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &#x263A;\n\t c<b>d</b><br>e<script>'</p>'</script>f<!-- g --></p><P>h",
            "a&b ☺ cd ef h",
        ),
        (
            "<title>t</title><style>p{}</style><p hidden>x<p style='display: none'>y</p><p>shown",
            "shown",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>a<footer>f</footer></article>",
            "T a",
        ),
        (
            "<nav>n</nav><main><p>a<div class='adSlot'>x</div><form>f</form><aside>s</aside><p>b</main>",
            "a b",
        ),
        (
            "<article><p>a</article><section id=comments><article><p>a much longer remark</article></section>",
            "a",
        ),
        (
            "<h1>T</h1><article>a</article><div class=ad>x</div><article>b</article><article id=z>c</article>",
            "T a b",
        ),
        (
            "<form><div role=navigation>n</div><h1>T</h1><p>a</p><button>go</button></form>",
            "T a",
        ),
        (
            "<div class='has-sidebar'><div class='x3ad9'>a</div><div class=sidebar>s</div></div>",
            "a",
        ),
        (
            "<article><p>a<ul><li><a href=x>link</a><li>b</ul><table><tr><td>c<td>d</table></article>",
            "a link b c d",
        ),
        ("<b><p>a</b>b</p></i></div><![if x]>c<![nonsense]><p", "ab c"),
        ("<div class='cookie-notice'><p>We use cookies.</div><footer>f</footer>", ""),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER}A"),
        ("no markup at all", "no markup at all"),
    ],
    ids=lambda value: value[:30],
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_main_texts(page) == [text]


@pytest.mark.parametrize(
    "item",
    [
        "<div>{}",
        "<div>{}</div>",
        "<span>{} ",
        "<p><b>{}<br>",
        "<div><div>{}</div></div>",
    ],
)
def test_preserves_all_text_in_very_deep_and_very_wide_pages(item):
    words = [[f"w{page}x{i}" for i in range(3000)] for page in range(2)]
    pages = ["<article>" + "".join(map(item.format, page)) for page in words]
    assert extract_main_texts(*pages) == [" ".join(page) for page in words]


@pytest.mark.parametrize(
    "noise", ["<i></b>", "<!--", "<a b='", "< ", "&#", "</div>", "<p hidden>"]
)
def test_handles_huge_malformed_pages_efficiently(noise):
    assert extract_main_texts("<b><article>kept " + noise * 100_000)[0].startswith(
        "kept"
    )


def test_handles_random_tag_soup():
    tags = "p div li td tr ul table h1 article main header nav form a b svg button x-y title".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + [
        "word ",
        "<p hidden>",
        "<div class=ad>",
    ] * 4
    rng = random.Random(1)
    for _ in range(300):
        pages = ["".join(rng.choices(fragments, k=25)) for _ in range(3)]
        assert all(set(text.split()) <= {"word"} for text in extract_main_texts(*pages))


def test_extracts_articles_from_full_pages_table(spark, tables):
    def extract_article(page: str) -> str:
        text_runs = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return " ".join(" ".join(map(html.unescape, text_runs)).split())

    expected = [
        (page_id, url, extract_article(page))
        for page_id, url, page in read_table(spark, tables, "pages").collect()
    ]
    extracted_df = page_main_texts(spark, tables).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(extracted_df, [(*row, len(row[2])) for row in expected])


def test_splits_skewed_host_and_preserves_edge_case_rows(frame, without_broadcasts):
    site_rows = [
        (
            seed,
            f"https://Hot.example:8/{seed}",
            *make_site_page(UNLABELED_LAYOUTS[1], seed),
        )
        for seed in range(1, 201)
    ]
    edge_case_rows = [
        (None, None, None, ""),
        (0, "", "", ""),
        *[(-1, None, "<p>twice", "twice")] * 2,
        site_rows[0],
    ]
    pages_df = with_conflicting_columns(
        frame([row[:3] for row in site_rows + edge_case_rows], "pages")
    )
    rows = extract_main_text(pages_df).collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in site_rows + edge_case_rows
    )
    assert (
        max(row.aligned_pages for row in rows) < 64
        and max(row.template_chars for row in rows) > 0
    )
    assert extract_main_text(frame([], "pages")).isEmpty()


def assert_extracts_host_articles(
    frame, site_pages: list[tuple[str, str]], **options
) -> None:
    pages_df = frame(
        [
            (i, f"https://big.example/{i}", page)
            for i, (page, _) in enumerate(site_pages)
        ],
        "pages",
    )
    extracted_df = extract_main_text(pages_df, **options).select("page_id", "text")
    assert_same_rows(
        extracted_df, [(i, article) for i, (_, article) in enumerate(site_pages)]
    )


def test_removes_boilerplate_from_rare_layouts_on_large_host(frame):
    site_pages = [
        make_site_page(UNLABELED_LAYOUTS[1], seed) for seed in range(100, 3100)
    ]
    site_pages += [make_site_page(UNLABELED_LAYOUTS[0], seed) for seed in range(1, 9)]
    site_pages += [
        make_site_page(UNLABELED_LAYOUTS[3] + "<div></div>" * seed, seed)
        for seed in range(11, 19)
    ]
    assert_extracts_host_articles(frame, site_pages)


def test_static_text_is_counted_across_groups_and_duplicates_count_once(frame):
    layout = "<div><h1>{title}</h1>{body}<p>{notice}</p></div>"
    site_pages = [
        make_site_page(f"{layout}<div>{seed}.{copy}</div>", seed)
        for seed in range(1, 13)
        for copy in range(7)
    ]
    assert_extracts_host_articles(frame, site_pages, group_pages=1)
