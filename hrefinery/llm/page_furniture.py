"""Detect and remove boilerplate from aligned pages based on their markup.

Adverts, teasers and reader comments vary between pages just as articles do, so comparing text cannot detect them.
"""

import re
from collections import Counter
from collections.abc import Mapping

from hrefinery.llm.html_tree import HEADINGS, Node
from hrefinery.llm.tree_matching import Slot

BoilerplateSignals = dict[Node, frozenset[str]]

# Tag names, landmark roles and keywords commonly used in classes and ids.
_HEADER_KEYWORDS = frozenset("banner header masthead".split())
_LAYOUT_KEYWORDS = _HEADER_KEYWORDS | frozenset("form menu nav sidebar widget".split())
_BOILERPLATE_KEYWORDS = _LAYOUT_KEYWORDS | frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert alertdialog aside breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer login menubar modal navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply search share sharing signup social sponsor "
    "sponsored subscribe toolbar topbar".split()
)
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_ARTICLE_PART = re.compile("article|entry|post|story", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(
    r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9]++[A-Za-z])[A-Za-z0-9]+"
)


def find_boilerplate_candidates(pages: list[Node]) -> BoilerplateSignals:
    """Map each element whose tag, role, classes or id suggest boilerplate to its matching keywords."""
    return {
        node: keywords
        for page in pages
        for node in page.walk()
        if (keywords := _match_boilerplate_keywords(node))
    }


def remove_boilerplate(
    pages: list[Node], candidates: BoilerplateSignals, slot_by_node: Mapping[Node, Slot]
) -> None:
    """Remove ``candidates`` from aligned pages in place, except those that contain the article.

    The check can miss short articles, so an element is also kept if most candidates with the same slot and keywords
    contain their page's article.
    """
    votes: Counter[tuple] = Counter()
    removable: dict[Node, tuple] = {}
    for page in pages:
        page_prose_chars = _count_prose_chars(page)
        for node in filter(candidates.get, page.walk()):
            vote_key = slot_by_node.get(node, node), candidates[node]
            if _encloses_article(node, candidates[node], page_prose_chars):
                votes[vote_key] += 1
            else:
                votes[vote_key] -= 1
                removable[node] = vote_key
    boilerplate = {
        node: candidates[node]
        for node, vote_key in removable.items()
        if votes[vote_key] <= 0
    }
    for page in pages:
        _prune(page, boilerplate, in_article=False)


def _prune(node: Node, boilerplate: BoilerplateSignals, in_article: bool) -> None:
    retained_children = []
    for child in node.children:
        if child not in boilerplate:
            _prune(child, boilerplate, in_article or child.tag in ("article", "main"))
            retained_children.append(child)
        elif (
            boilerplate[child] <= _HEADER_KEYWORDS
            and in_article
            and any(n.tag in HEADINGS for n in child.walk())
        ):
            _prune(child, boilerplate, in_article)
            retained_children += child.children
        elif boilerplate[child] <= _HEADER_KEYWORDS and _ARTICLE_PART.search(
            child.names
        ):
            retained_children += child.find("h1")[:1]
    node.children = retained_children


def _match_boilerplate_keywords(node: Node) -> frozenset[str]:
    if not node.names or node.tag in ("h1", "main"):
        return _BOILERPLATE_KEYWORDS.intersection([node.tag])
    words = _WORD.findall(_GENERATED_NAME.sub("", _STATE_CLASS.sub("", node.names)))
    return _BOILERPLATE_KEYWORDS.intersection([node.tag, *map(str.lower, words)])


def _encloses_article(
    node: Node, keywords: frozenset[str], page_prose_chars: int
) -> bool:
    """Check whether a boilerplate candidate contains the article.

    Some sites wrap the whole page in a form, or in an element with a name such as ``content-sidebar-wrap``.
    """
    tags = [n.tag for n in node.walk()]
    prose_chars = _count_prose_chars(node)
    if "main" in tags or (node.tag == "article" and "h1" in tags):
        return True
    if node.tag != "form" and node.tag in _BOILERPLATE_KEYWORDS:
        return "article" in tags and "h1" in tags and 2 * prose_chars > page_prose_chars
    if "h1" in tags and ("p" in tags or "article" in tags):
        return 2 * prose_chars > page_prose_chars
    return (
        keywords <= _LAYOUT_KEYWORDS
        and tags.count("p") > 1
        and prose_chars >= 0.98 * page_prose_chars
    )


def _count_prose_chars(node: Node) -> int:
    return sum(n.prose for n in node.walk())
