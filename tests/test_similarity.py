"""Check that lists sharing only a rare target are pruned without shuffling their targets, and no similar pair is missed."""

import random
from itertools import combinations

import pytest

from hrefinery.graph import similarity
from hrefinery.graph.similarity import LinkLists
from tests.helpers import assert_same_rows


@pytest.fixture
def lists_of(frame):
    def build_link_lists(target_sets: dict[str, set[int]]) -> LinkLists:
        edges = [
            (name, f"t{target}")
            for name, targets in target_sets.items()
            for target in targets
        ]
        return LinkLists.from_links(
            frame(edges, "source_domain string, target_domain string")
        )

    return build_link_lists


def test_low_overlap_candidates_are_pruned_before_exact_comparison(
    lists_of, monkeypatch
):
    rng = random.Random(10)
    join_row_counts = []
    sliced_join = similarity._sliced_join

    def sliced_join_spy(left, right, key, size):
        joined_df = sliced_join(left, right, key, size)
        if key == "list_a":
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(similarity, "_sliced_join", sliced_join_spy)
    target_sets = {f"d{i}": set(rng.sample(range(4000), 300)) for i in range(60)}
    target_sets["twin"] = target_sets["d0"] | {4000}
    assert_same_rows(lists_of(target_sets).lists_with_a_twin(), [("d0",), ("twin",)])
    assert sum(join_row_counts) < 1000


def test_pairs_at_threshold_are_kept_across_bitmap_lengths(
    lists_of, monkeypatch, without_broadcasts
):
    """With a per-task limit of 80, the 100-target list is indexed in blocks and the 70-target list is not."""
    monkeypatch.setattr(similarity, "_LONGEST_LIST_IN_ONE_TASK", 80)
    monkeypatch.setattr(similarity, "_MOST_BITMAP_WORDS", 16)
    target_sets = {
        f"{size} of {full_size}": set(range(1000 * full_size, 1000 * full_size + size))
        for full_size in (10, 40, 70, 100, 150, 300, 900)
        for size in (full_size, 7 * full_size // 10, 7 * full_size // 10 - 1)
    }
    overlaps = (
        (
            a,
            b,
            len(target_sets[a] & target_sets[b]),
            len(target_sets[a] | target_sets[b]),
        )
        for b, a in combinations(target_sets, 2)
    )
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in overlaps
        if 10 * overlap >= 7 * union_size
    ]
    assert len(expected) == 14
    assert_same_rows(lists_of(target_sets).similar_lists(), expected)
