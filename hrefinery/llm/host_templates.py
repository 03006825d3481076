"""Detect template text and group structurally similar pages across all pages of a host.

Pages with the same slot tree share a ``layout`` and align slot for slot, so their text counts can be aggregated across
partitions. Layouts that differ only in names, order and repetition share an ``outline``.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hrefinery.llm.batches import map_rows
from hrefinery.llm.html_tree import TEXT, parse
from hrefinery.llm.page_furniture import find_boilerplate_candidates, remove_boilerplate
from hrefinery.llm.tree_matching import RUNNING_TEXT, Slot, merge_pages
from hrefinery.operators.joins import Lookup, join_lookup, prepare_lookup
from hrefinery.workspace import materialize, temporary_stages

# Minimum fraction of repeated text for a page to count as a near-duplicate, and for a slot to count as constant.
DUPLICATE_THRESHOLD = 0.8
CONSTANT_THRESHOLD = 0.8
# Even in a variable slot, a text counts as template if it appears on at least this fraction and number of pages.
SITEWIDE_THRESHOLD = 0.9
MIN_SITEWIDE_PAGES = 6

_BLOCK_FIELDS = (
    "block: int, slot: int, path: bigint, text: bigint, chars: int, in_article: boolean"
)
_PAGE_FEATURES_SCHEMA = f"host string, page bigint, outline bigint, layout bigint, blocks array<struct<{_BLOCK_FIELDS}>>"


def assign_groups_and_templates(pages: DataFrame, pages_per_group: int) -> Lookup:
    """Return ``(host, page, group, template)`` for each distinct ``(host, page, html)`` row, keyed by ``page``.

    ``template`` holds the indices of the page's text blocks that are constant on its host, or null if there are none.
    Each ``group`` contains about ``pages_per_group`` similar pages. Only hashes of the texts are stored and shuffled.
    """

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (host, page, *_extract_page_features(html)) for host, page, html in rows
        )

    with temporary_stages():
        features = materialize(
            map_rows(
                pages.select("host", "page", "html"),
                extract_features,
                _PAGE_FEATURES_SCHEMA,
            )
        )
        groups = _group_by_layout(features.drop("blocks").distinct(), pages_per_group)
        templates = _detect_templates(
            features.select("host", "page", "layout", F.inline("blocks"))
        )
        return prepare_lookup(groups.join(templates, ["host", "page"], "left"))


def find_article_slots(slots: list[Slot]) -> set[Slot]:
    """Return the slots that are direct children of an article element."""
    return {
        child
        for slot in slots
        if slot.label.partition(".")[0] == "article"
        for child in slot.children
    }


def _extract_page_features(html: str) -> tuple[int, int, list[tuple]]:
    """Return a page's outline, layout and text blocks. Blocks are omitted if all text is article or boilerplate."""
    page = parse(html)
    block_indices = {block: index for index, block in enumerate(page.find(TEXT))}
    boilerplate_candidates = find_boilerplate_candidates([page])
    slots, paths, tag_paths = zip(
        *_iter_path_hashes(merge_pages([page], floating=boilerplate_candidates)),
        strict=True,
    )
    remove_boilerplate(
        [page],
        boilerplate_candidates,
        {node: slot for slot in slots for _, node in slot.nodes},
    )
    remaining_blocks = set(page.find(TEXT))
    article_slots = find_article_slots(slots)
    blocks = [
        (
            block_indices[block],
            slot_index,
            paths[slot_index],
            _hash(block.text),
            len(block.text),
            slot in article_slots,
        )
        for slot_index, slot in enumerate(slots)
        if slot.label == RUNNING_TEXT
        for _, node in slot.nodes
        for block in node.walk()
        if block in remaining_blocks
    ]
    has_non_article_text = not all(in_article for *_, in_article in blocks)
    return (
        _hash(str(sorted(set(tag_paths)))),
        _hash(str(paths)),
        blocks if has_non_article_text else [],
    )


def _iter_path_hashes(
    slot: Slot, path: int = 0, tag_path: int = 0
) -> Iterator[tuple[Slot, int, int]]:
    """Yield each slot with a hash of its label path from the root and a hash of its tag-only path."""
    path = _hash(f"{path} {slot.label}")
    tag_path = _hash(f"{tag_path} {slot.label.partition('.')[0]}")
    yield slot, path, tag_path
    for child in slot.children:
        yield from _iter_path_hashes(child, path, tag_path)


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def _detect_templates(blocks: DataFrame) -> DataFrame:
    """Return ``(host, page, template)`` from texts that recur at the same path on a host's pages, in any layout.

    In a near-constant slot, a text counts as template if it appears on many pages of the host, or on at least two in
    that same slot of a common layout. In other slots it must appear on nearly all pages of a common layout.
    """
    text_keys = ["host", "path", "text"]
    layout_keys = ["host", "layout"]
    slot_keys = ["host", "layout", "slot"]
    non_article_blocks = join_lookup(
        blocks.filter("NOT in_article"),
        _find_near_duplicate_pages(blocks),
        ["host", "page"],
    )
    unique_page_count = F.count_distinct(F.when(F.isnull("is_copy"), F.col("page")))
    recurring_texts = (
        non_article_blocks.groupBy(*text_keys)
        .agg(unique_page_count.alias("on_host"))
        .filter("on_host > 1")
    )
    slot_counts = non_article_blocks.groupBy(*slot_keys, "path", "text", "chars").agg(
        unique_page_count.alias("in_slot")
    )
    counts = materialize(join_lookup(slot_counts, recurring_texts, text_keys))

    weighted_chars = F.col("chars") * F.greatest("in_slot", F.lit(1))
    is_constant = F.sum(
        F.when(F.isnotnull("on_host"), weighted_chars).otherwise(0)
    ) >= CONSTANT_THRESHOLD * F.sum(weighted_chars)
    candidates = join_lookup(
        counts.filter("on_host > 1"),
        counts.groupBy(*slot_keys).agg(is_constant.alias("is_steady")),
        slot_keys,
    )
    candidates = join_lookup(
        candidates,
        non_article_blocks.groupBy(*layout_keys).agg(unique_page_count.alias("voters")),
        layout_keys,
    )
    min_pages = MIN_SITEWIDE_PAGES
    template_texts = candidates.filter(
        f"is_steady AND (on_host >= {min_pages} OR in_slot > 1 AND voters >= {min_pages})"
        f" OR in_slot >= greatest({min_pages}, {SITEWIDE_THRESHOLD} * voters)"
    )
    template_blocks = join_lookup(
        blocks,
        template_texts.select(*slot_keys, "text"),
        [*slot_keys, "text"],
        "left_semi",
    )
    return template_blocks.groupBy("host", "page").agg(
        F.collect_set("block").alias("template")
    )


def _find_near_duplicate_pages(blocks: DataFrame) -> DataFrame:
    """Return pages that mostly repeat earlier pages of their host. Counting them would make articles look constant."""
    texts = blocks.select("host", "page", "text", "chars")
    page_ranges = texts.groupBy("host", "text").agg(
        F.min("page").alias("earliest"), F.max("page").alias("latest")
    )
    with_first_page = join_lookup(
        texts.distinct(),
        page_ranges.filter("earliest < latest").drop("latest"),
        ["host", "text"],
    )
    is_duplicate = F.expr(
        f"sum(if(earliest < page, chars, 0)) >= {DUPLICATE_THRESHOLD} * sum(chars) AS is_copy"
    )
    return with_first_page.groupBy("host", "page").agg(is_duplicate).filter("is_copy")


def _group_by_layout(pages: DataFrame, pages_per_group: int) -> DataFrame:
    """Return ``(host, page, group)``. Each common layout forms a cluster (``kind``) that is hash-bucketed into groups.

    A rare layout is assigned, unsplit, to the most common layout of its outline; likewise a rare outline on its host.
    """
    outline_keys = ["host", "outline"]
    min_pages = MIN_SITEWIDE_PAGES
    layouts = pages.groupBy(*outline_keys, "layout").agg(
        F.count("*").alias("in_layout")
    )
    most_common_layout = F.expr("max(struct(in_layout, layout)).layout AS outline_kind")
    outlines = prepare_lookup(
        layouts.groupBy(*outline_keys).agg(
            F.sum("in_layout").alias("in_outline"), most_common_layout
        )
    )
    hosts = outlines.rows.groupBy("host").agg(
        F.expr("max(struct(in_outline, outline_kind)).outline_kind AS host_kind")
    )
    clusters = materialize(
        join_lookup(
            join_lookup(layouts, outlines, outline_keys), hosts, ["host"]
        ).selectExpr(
            "host",
            "layout",
            "in_layout",
            f"if(in_layout >= {min_pages}, layout, if(in_outline >= {min_pages}, outline_kind, host_kind)) AS kind",
            f"if(in_layout >= {min_pages}, NULL, if(in_outline >= {min_pages}, layout, outline)) AS together",
        )
    )
    group_counts = clusters.groupBy("host", "kind").agg(
        F.ceil(F.sum("in_layout") / pages_per_group).alias("groups")
    )
    clustered_pages = join_lookup(
        pages, join_lookup(clusters, group_counts, ["host", "kind"]), ["host", "layout"]
    )
    bucket = F.pmod(F.xxhash64(F.coalesce("together", "page")), F.col("groups"))
    return clustered_pages.select(
        "host", "page", F.xxhash64("kind", bucket).alias("group")
    )
