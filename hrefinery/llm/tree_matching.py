"""Merge the DOM trees of multiple pages into one template using simple tree matching (Yang, 1991)."""

import re
from collections import Counter
from collections.abc import Container, Iterator
from itertools import groupby, islice, pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_128_digest

from hrefinery.llm.html_tree import HEADINGS, TEXT, Node

RUNNING_TEXT = "#running-text"

_PROSE_TAGS = HEADINGS | {TEXT, "blockquote", "dl", "ol", "p", "pre", "ul"}
_NAME_PREFIX_PATTERN = re.compile(r"\s*([^\s0-9]*)")


class Slot:
    """A template position and the ``nodes`` aligned to it, as ``(page index, node)`` pairs.

    Consecutive plain paragraphs, lists and headings collapse into one slot, as do consecutive siblings with the same
    name, because their count varies between pages. ``shape`` is a structural hash, equal for identical label trees.
    """

    def __init__(
        self, label: str, nodes: list[tuple[int, Node]], children: list["Slot"]
    ):
        self.label = label
        self.nodes = nodes
        self.children = children
        self.measure()

    def measure(self) -> None:
        self.size = 1 + sum(child.size for child in self.children)
        label_hash = xxh3_128_digest(self.label.encode())
        self.shape = xxh3_128_digest(
            b"".join([label_hash, *(child.shape for child in self.children)])
        )

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()


class Matching(NamedTuple):
    """An alignment of two trees: the matched node count and ``(left index, right index, matching)`` per child pair."""

    size: int
    children: list[tuple[int, int, "Matching"]]


_NO_MATCH = Matching(0, [])


def merge_pages(pages: list[Node], floating: Container[Node] = ()) -> Slot:
    """Build a template from one or more pages by aligning each page with the template built so far.

    ``floating`` nodes, such as ads, can appear anywhere among their siblings. They are sorted last for alignment so
    that they do not split a run of siblings.
    """
    name_counts = Counter(
        name
        for page in pages
        for name in {_get_name_prefix(node) for node in page.walk() if node.names}
    )
    shared_names = {
        name for name, count in name_counts.items() if count > 1 or len(pages) == 1
    }
    template, *others = (
        _build_slot_tree(page, index, shared_names, floating)
        for index, page in enumerate(pages)
    )
    for other in others:
        _merge_into_template(template, other, match(template, other))
    return template


def match(left: Slot, right: Slot) -> Matching:
    """Return the maximum matching of nodes with equal labels that preserves ancestry and sibling order.

    The result is exact for any tree size. Scores are memoized per pair of shapes, and equal shapes skip the DP table.
    """
    return _Matcher().match(left, right)


class _Matcher:
    """Dynamic programming (DP) matcher. Cell ``(i, j)`` is the best score for children ``[i:]`` against ``[j:]``."""

    def __init__(self):
        self._sizes: dict[tuple[bytes, bytes], int] = {}

    def match(self, left: Slot, right: Slot) -> Matching:
        if left.label != right.label:
            return _NO_MATCH
        lefts, rights = left.children, right.children
        children = [
            (i, j, self.match(lefts[i], rights[j]))
            for i, j in self._pairs(lefts, rights)
        ]
        return Matching(1 + sum(matching.size for _, _, matching in children), children)

    def _size(self, left: Slot, right: Slot) -> int:
        if left.label != right.label:
            return 0
        if left.shape == right.shape or not (left.children and right.children):
            return min(left.size, right.size)
        if (cache_key := (left.shape, right.shape)) not in self._sizes:
            self._sizes[cache_key] = 1 + max(
                row.item(0) for row in self._rows(left.children, right.children)
            )
        return self._sizes[cache_key]

    def _pairs(
        self, lefts: list[Slot], rights: list[Slot]
    ) -> Iterator[tuple[int, int]]:
        """Yield the index pairs of matched children. Directly pairing a prefix of equal shapes is always optimal."""
        min_length = min(len(lefts), len(rights))
        prefix_length = next(
            (k for k in range(min_length) if lefts[k].shape != rights[k].shape),
            min_length,
        )
        yield from ((k, k) for k in range(prefix_length))
        if prefix_length == min_length:
            return
        lefts, rights, j = lefts[prefix_length:], rights[prefix_length:], 0
        for i, (row, next_row) in enumerate(
            pairwise(self._rows_from_top(lefts, rights))
        ):
            while row[j]:
                if (size := self._size(lefts[i], rights[j])) and row[j] == next_row[
                    j + 1
                ] + size:
                    yield prefix_length + i, prefix_length + j
                    j += 1
                    break
                if row[j] == next_row[j]:
                    break
                j += 1

    def _rows(
        self, lefts: list[Slot], rights: list[Slot], last_row: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the DP table rows bottom-up, starting with ``last_row``."""
        slot_by_shape = {right.shape: right for right in rights}
        index_by_shape = {shape: index for index, shape in enumerate(slot_by_shape)}
        columns = np.array([index_by_shape[right.shape] for right in rights])
        row = np.zeros(len(rights) + 1, np.int32) if last_row is None else last_row
        yield row
        for left in reversed(lefts):
            sizes = np.array(
                [self._size(left, right) for right in slot_by_shape.values()], np.int32
            )
            best = row.copy()
            np.maximum(row[:-1], row[1:] + sizes[columns], out=best[:-1])
            row = np.maximum.accumulate(best[::-1])[::-1]
            yield row

    def _rows_from_top(
        self, lefts: list[Slot], rights: list[Slot]
    ) -> Iterator[np.ndarray]:
        """Yield the DP rows top-down, recomputing each block from a checkpoint row to avoid storing the full table."""
        block_size = isqrt(len(lefts))
        checkpoints = zip(
            range(len(lefts), 0, -block_size),
            islice(self._rows(lefts, rights), 0, None, block_size),
        )
        for end, last_row in reversed(list(checkpoints)):
            yield from list(
                self._rows(lefts[max(0, end - block_size) : end], rights, last_row)
            )[:0:-1]
        yield last_row


def _merge_into_template(template: Slot, other: Slot, matching: Matching) -> None:
    """Merge the nodes of matched slots into the template and insert unmatched slots after their preceding siblings."""
    template.nodes += other.nodes
    matched_indices = {j: i for i, j, _ in matching.children}
    for i, j, child_matching in matching.children:
        _merge_into_template(template.children[i], other.children[j], child_matching)
    buckets = [[], *([child] for child in template.children)]
    bucket_index = 0
    for j, child in enumerate(other.children):
        if j in matched_indices:
            bucket_index = matched_indices[j] + 1
        else:
            buckets[bucket_index].append(child)
    template.children = [child for children in buckets for child in children]
    template.measure()


def _build_slot_tree(
    node: Node, page_index: int, shared_names: set[str], floating: Container[Node]
) -> Slot:
    children = []
    for key, run in groupby(
        sorted(node.children, key=lambda child: child in floating), _run_key
    ):
        if key == RUNNING_TEXT:
            children.append(
                Slot(RUNNING_TEXT, [(page_index, block) for block in run], [])
            )
            continue
        first, *siblings = (
            _build_slot_tree(child, page_index, shared_names, floating) for child in run
        )
        for sibling in siblings:
            _merge_into_template(first, sibling, match(first, sibling))
        children.append(first)
    name = _get_name_prefix(node)
    return Slot(
        f"{node.tag}.{name}" if name in shared_names else node.tag,
        [(page_index, node)],
        children,
    )


def _run_key(node: Node) -> object:
    if node.names:
        return node.tag, node.names.split()[:1]
    return RUNNING_TEXT if node.tag in _PROSE_TAGS else node


def _get_name_prefix(node: Node) -> str:
    """Return the element's first name, truncated at the first digit to strip serial numbers."""
    return _NAME_PREFIX_PATTERN.match(node.names)[1]
