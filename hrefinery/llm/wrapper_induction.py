"""Extract the main text of web pages using wrapper induction.

The full DOM trees of a host's pages are aligned into a template. Text that is constant within a slot is template
text; text that varies is content, unless the slot's name marks it as boilerplate. The article is the subtree where
content is concentrated across all pages, so a page with a short article gets the same extraction boundaries as the
other pages in its group.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, repeat, takewhile
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrefinery.functions import urls
from hrefinery.llm.batches import map_rows
from hrefinery.llm.corpus import whole_text
from hrefinery.llm.host_templates import (
    CONSTANT_THRESHOLD,
    DUPLICATE_THRESHOLD,
    SITEWIDE_THRESHOLD,
    MIN_SITEWIDE_PAGES,
    find_article_slots,
    assign_groups_and_templates,
)
from hrefinery.llm.html_tree import HEADINGS, TEXT, Node, parse
from hrefinery.llm.page_furniture import find_boilerplate_candidates, remove_boilerplate
from hrefinery.llm.tree_matching import RUNNING_TEXT, Slot, merge_pages
from hrefinery.operators.joins import join_lookup

# A region is an article candidate if it reaches either this share of the content or this character count.
_MIN_ARTICLE_SHARE = 0.2
_ARTICLE_CHARS = 800
_MIN_SHARE_OF_PARENT = 0.6
_MIN_PROSE_SHARE = 0.3


def extract_main_text(pages: DataFrame, group_pages: int = 32) -> DataFrame:
    """Return ``(page_id, url, text, aligned_pages, template_chars)`` for each ``(page_id, url, html)`` row.

    Constant text is counted across all pages of a host. Similar pages are then aligned in groups of about
    ``group_pages`` to locate their articles, which spreads large hosts across the cluster while keeping pages with
    a rare layout together. ``aligned_pages`` is the group size, and ``template_chars`` is the character count of the
    page's constant text and boilerplate.

    Pages with no host, or alone in their group, are extracted using only their markup. Null or empty HTML produces
    empty text. Duplicate rows and duplicate pages keep their text but count once when detecting constant text. Ties
    between regions go to the first one. Other columns are ignored, and empty input produces empty output.
    """
    host = F.lower(F.coalesce(urls.extract_host(F.col("url")), F.lit("")))
    keyed = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        whole_text("html").alias("html"),
    )
    keyed = keyed.withColumns(
        {"host": host, "page": F.xxhash64("page_id", "url", "html")}
    )
    joined = join_lookup(
        keyed,
        assign_groups_and_templates(keyed.filter("host != ''"), group_pages),
        ["host", "page"],
    )
    grouped = joined.select(
        "host",
        F.coalesce("group", "page").alias("group"),
        "page_id",
        "url",
        "html",
        "template",
    )
    ordered = grouped.repartition("host", "group").sortWithinPartitions(
        "host", "group", "page_id", "url", "html"
    )

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group_rows in groupby(rows, itemgetter(0, 1)):
            distinct_rows = [
                (*row[2:], sum(1 for _ in duplicates))
                for row, duplicates in groupby(group_rows)
            ]
            _, _, sources, templates, counts = zip(*distinct_rows, strict=True)
            wrapper = Wrapper(sources, templates)
            for (page_id, url, *_, count), page in zip(
                distinct_rows, wrapper.pages, strict=True
            ):
                output_row = (
                    page_id,
                    url,
                    wrapper.main_text(page),
                    sum(counts),
                    wrapper.template_chars(page),
                )
                yield from repeat(output_row, count)

    schema = "page_id bigint, url string, text string, aligned_pages int, template_chars bigint"
    return map_rows(ordered, extract_partition, schema)


class Wrapper:
    """A content extractor that classifies nodes by aligning a group of pages from one host.

    ``templates`` lists, for each page, the indices of the text blocks known to be constant across the host.
    """

    def __init__(
        self, sources: Iterable[str], templates: Iterable[Sequence[int] | None] = ()
    ):
        self.pages = [parse(html) for html in sources]
        page_blocks = (page.find(TEXT) for page in self.pages)
        host_template = {
            blocks[index]
            for indices, blocks in zip(templates, page_blocks)
            for index in indices or ()
        }
        self._all_chars = {
            page: sum(len(block.text) for block in page.walk()) for page in self.pages
        }
        boilerplate_candidates = find_boilerplate_candidates(self.pages)
        slots = list(merge_pages(self.pages, floating=boilerplate_candidates).walk())
        self._slot_of = {node: slot for slot in slots for _, node in slot.nodes}
        remove_boilerplate(self.pages, boilerplate_candidates, self._slot_of)
        self._template = host_template | _find_boilerplate_blocks(slots, self.pages)
        self._content: Counter[Node] = Counter()
        for page in self.pages:
            self._measure(page)
        self._usual_content = {
            slot: sum(self._content[n] for _, n in slot.nodes) / len(slot.nodes)
            for slot in slots
        }

    def main_text(self, page: Node) -> str:
        return " ".join(self._texts(self._article(page)))

    def template_chars(self, page: Node) -> int:
        return self._all_chars[page] - sum(
            len(block.text) for block in page.walk() if block not in self._template
        )

    def _measure(self, node: Node) -> int:
        """Compute and store the subtree's character count, excluding template and link text."""
        self._content[node] = (
            0
            if node in self._template
            else node.prose + sum(map(self._measure, node.children))
        )
        return self._content[node]

    def _weight(self, node: Node) -> float:
        """Return the mean content length of the node's slot, or the node's own content length if it has no slot."""
        return (
            self._usual_content[self._slot_of[node]]
            if node in self._slot_of
            else self._content[node]
        )

    def _article(self, page: Node) -> Node:
        """Locate the article: try ``<article>``, the title's ancestors, then the deepest node with most content."""
        region = next((node for node in page.find("main") if self._content[node]), page)
        return (
            self._marked_article(page)
            or self._around_title(region)
            or self._densest(region)
        )

    def _marked_article(self, page: Node) -> Node | None:
        """Return the ``<article>`` with the title, or else the largest one plus siblings of the same tag and names."""
        articles = [node for node in page.find("article") if self._content[node]]
        if titled_articles := [node for node in articles if self._title(node)]:
            return max(titled_articles, key=self._content.get)
        if not (
            candidates := [
                node
                for node in articles
                if self._is_article_sized(self._weight(node), page)
            ]
        ):
            return None
        largest = max(candidates, key=self._content.get)
        siblings = next(_iter_ancestors(largest, page)).children
        parts = [
            node
            for node in siblings
            if (node.tag, node.names) == (largest.tag, largest.names)
        ]
        return _make_container([*_get_preceding_headings(parts[0], siblings), *parts])

    def _around_title(self, region: Node) -> Node | None:
        if not (title := self._title(region)):
            return None
        candidates = (
            (node, self._weight(node) - self._weight(title))
            for node in _iter_ancestors(title, region)
        )
        return next(
            (
                node
                for node, body_chars in candidates
                if self._is_article_sized(body_chars, region)
            ),
            None,
        )

    def _densest(self, region: Node) -> Node:
        headings = []
        while dominant_child := self._core(region):
            headings += _get_preceding_headings(dominant_child, region.children)
            region = dominant_child
        return _make_container([*headings, *region.children])

    def _is_article_sized(self, chars: float, region: Node) -> bool:
        return chars >= min(_MIN_ARTICLE_SHARE * self._weight(region), _ARTICLE_CHARS)

    def _title(self, node: Node) -> Node | None:
        return next(
            (heading for heading in node.find("h1") if self._content[heading]), None
        )

    def _core(self, node: Node) -> Node | None:
        """Return the child with most of the content, unless it shares a slot with siblings or is a single paragraph."""
        largest = max(node.children, key=self._weight, default=None)
        if largest not in self._slot_of or not self._content[largest]:
            return None
        slot = self._slot_of[largest]
        children_in_slot = sum(
            self._slot_of.get(child) is slot for child in node.children
        )
        is_standalone = slot.label != RUNNING_TEXT and children_in_slot == 1
        has_multiple_blocks = any(
            len(slot_node.find(TEXT)) > 1 for _, slot_node in slot.nodes
        )
        is_dominant = self._weight(largest) >= _MIN_SHARE_OF_PARENT * sum(
            map(self._weight, node.children)
        )
        return (
            largest if is_standalone and has_multiple_blocks and is_dominant else None
        )

    def _texts(self, node: Node) -> Iterator[str]:
        for child in node.children:
            if child.tag == TEXT:
                if child not in self._template:
                    yield child.text
            elif not _is_link_list(child, node):
                yield from self._texts(child)


def _find_distinct_pages(pages: list[Node]) -> set[int]:
    """Return page indices, excluding near-duplicates of earlier pages, which would make an article look constant."""
    distinct: dict[int, set[str]] = {}
    for index, page in enumerate(pages):
        texts = {block.text for block in page.find(TEXT)}
        overlap_threshold = DUPLICATE_THRESHOLD * sum(map(len, texts))
        if all(
            sum(map(len, texts & seen_texts)) < overlap_threshold
            for seen_texts in distinct.values()
        ):
            distinct[index] = texts
    return set(distinct)


def _find_boilerplate_blocks(slots: list[Slot], pages: list[Node]) -> set[Node]:
    """Return the template's text blocks, given all ``slots`` and the ``pages`` with boilerplate elements removed.

    In a near-constant slot, all repeated text is template text. Articles may share a paragraph by chance, so in other
    slots the text must appear on nearly all pages of a large enough sample. Body text in a marked article is always
    kept.
    """
    distinct_pages = _find_distinct_pages(pages)
    remaining = {node for page in pages for node in page.walk()}
    article_slots = find_article_slots(slots)
    slot_blocks = {
        slot: [(page, block) for page, node in slot.nodes for block in node.find(TEXT)]
        for slot in slots
        if slot.label == RUNNING_TEXT and slot not in article_slots
    }
    # With only a few pages, the largest slot is more likely a republished article than template text.
    is_ambiguous = len(distinct_pages) < MIN_SITEWIDE_PAGES and not any(
        node.tag == "article" for node in remaining
    )
    prose = {
        slot: sum(block.prose for _, block in blocks if block in remaining)
        for slot, blocks in slot_blocks.items()
    }
    largest = max(prose, key=prose.get, default=None)
    boilerplate = set()
    for slot, blocks in slot_blocks.items():
        page_texts = {
            (page, block.text) for page, block in blocks if page in distinct_pages
        }
        doc_frequency = Counter(text for _, text in page_texts)
        repeated_chars = sum(
            len(text) for _, text in page_texts if doc_frequency[text] > 1
        )
        varies = repeated_chars < CONSTANT_THRESHOLD * sum(
            len(text) for _, text in page_texts
        ) or (is_ambiguous and slot is largest)
        min_pages = (
            max(MIN_SITEWIDE_PAGES, SITEWIDE_THRESHOLD * len(distinct_pages))
            if varies
            else 2
        )
        boilerplate.update(
            block for _, block in blocks if doc_frequency[block.text] >= min_pages
        )
    return boilerplate


def _get_preceding_headings(node: Node, siblings: list[Node]) -> list[Node]:
    """Return the sibling headings immediately preceding a node."""
    preceding = reversed(siblings[: siblings.index(node)])
    return list(takewhile(lambda sibling: sibling.tag in HEADINGS, preceding))[::-1]


def _make_container(children: list[Node]) -> Node:
    container = Node("div")
    container.children = children
    return container


def _iter_ancestors(node: Node, root: Node) -> Iterator[Node]:
    parents = {child: parent for parent in root.walk() for child in parent.children}
    while node in parents:
        node = parents[node]
        yield node


def _is_link_list(node: Node, parent: Node) -> bool:
    """Return whether a node is a container with high link density, such as a menu or teaser list.

    Plain lists directly inside an ``<article>`` are exempt.
    """
    is_container = node.tag in ("div", "section", "ol", "ul")
    if not is_container or (
        parent.tag == "article" and node.tag in ("ol", "ul") and not node.names
    ):
        return False
    blocks = node.find(TEXT)
    return sum(block.prose for block in blocks) < _MIN_PROSE_SHARE * sum(
        len(block.text) for block in blocks
    )
