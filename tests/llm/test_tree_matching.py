"""Tests for tree matching. All pages are synthetic."""

import random

from hrefinery.llm.tree_matching import Slot, match
from tests.llm.samples import prose
from tests.llm.test_wrapper_induction import extract_main_texts, make_tree


def max_matching_size(left: Slot, right: Slot) -> int:
    if left.label != right.label:
        return 0
    row = [0] * (len(right.children) + 1)
    for left_child in left.children:
        prev_row, row = row, [0]
        for j, right_child in enumerate(right.children):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + max_matching_size(left_child, right_child),
                )
            )
    return 1 + row[-1]


def test_finds_maximum_matching_for_small_and_large_trees():
    rng = random.Random(3)

    def make_random_tree(depth: int) -> Slot:
        return make_tree(
            rng.choice("ab"),
            *(make_random_tree(depth - 1) for _ in range(rng.randint(0, depth))),
        )

    for width in [*range(12)] * 10 + [150]:
        left, right = (
            make_tree(
                "r", *(make_random_tree(3) for _ in range(width + rng.randrange(3)))
            )
            for _ in range(2)
        )
        assert match(left, right).size == max_matching_size(left, right)


def test_optional_block_does_not_misalign_slots_in_large_page():
    table = "<table>" + "<tr><td><a href=x>1</a><td><a href=y>2</a>" * 100 + "</table>"
    legal_notice = f"<div><section><p>{prose(0, 60)}<p>{prose(1, 60)}</section></div>"
    articles = [(prose(seed, 40), prose(seed + 50, 40)) for seed in range(2, 10)]
    pages = [
        f"<div><p>{first}<p>{second}</div>{legal_notice}{table}"
        for first, second in articles
    ]
    pages[3] = "<div></div>" + pages[3]
    assert extract_main_texts(*pages) == [" ".join(article) for article in articles]
