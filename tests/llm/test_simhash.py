import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hrefinery.llm import simhash
from hrefinery.llm.corpus import DOCUMENT_COLUMNS
from hrefinery.llm.queries import simhash_components
from tests.helpers import assert_same_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, prose


def expected_groups(rows) -> list[tuple]:
    """Return ``(doc_id, unsigned fingerprint, component_id)`` for each row, using all-pairs comparison."""
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text, *_ in rows]
    component_ids = {}
    for component in brute_force.connected_components(
        {value for _, value in fingerprints}, brute_force.within_hamming_distance(2)
    ):
        doc_ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [(doc_id, value, component_ids[value]) for doc_id, value in fingerprints]


def to_signed_fingerprints(rows) -> list[tuple]:
    return [
        (doc_id, (value + 2**63) % 2**64 - 2**63, component_id)
        for doc_id, value, component_id in rows
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_flips_within_radius_are_disjoint_from_some_mask_at_every_level(radius):
    fixed_bits = 0
    for _level in range(3):
        masks = simhash.build_covering_masks(radius, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        fixed_bits = masks[-1]


def test_corpus_components_match_all_pairs_comparison(spark, tables, table_texts):
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_groups(table_texts.items())
    ]
    assert_same_rows(simhash_components(spark, tables), expected)


@pytest.mark.parametrize("bucket_size", [3, 256])
def test_oversized_buckets_preserve_connectivity(frame, bucket_size):
    rng = random.Random(1)
    base_hash = rng.getrandbits(63)
    flip_bits = [1 << bit for bit in rng.sample(range(63), 17)] + [-(2**63)]
    values = {
        base_hash ^ sum(rng.sample(flip_bits, rng.randint(2, 7))) for _ in range(400)
    }
    fingerprints_df = frame(
        [(value,) for value in [*values, *values]], "fingerprint bigint"
    )
    edges = set(
        to_sorted_rows(simhash.find_spanning_edges(fingerprints_df, 2, bucket_size))
    )
    actual = brute_force.connected_components(
        values, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    expected = brute_force.connected_components(
        values, brute_force.within_hamming_distance(2)
    )
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))
    assert (
        len(expected) > 1 and max(map(len, expected)) > 50 and len(edges) < len(values)
    )


def test_groups_transitive_near_duplicates_alongside_hot_key(
    docs_of, without_broadcasts
):
    words = prose(1, 1500).split()
    texts = [" ".join(words[start : start + 1200]) for start in range(0, 120, 2)] + [
        "a hot text"
    ] * 40
    expected = expected_groups(enumerate(texts))
    assert any(
        not brute_force.within_hamming_distance(2)(value, expected[component_id][1])
        for _, value, component_id in expected
    )
    assert_same_rows(
        simhash.find_near_duplicate_groups(docs_of(texts)),
        to_signed_fingerprints(expected),
    )


def test_groups_edge_case_documents(odd_docs):
    assert_same_rows(
        simhash.find_near_duplicate_groups(odd_docs),
        to_signed_fingerprints(expected_groups(EDGE_CASE_DOCUMENTS)),
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    dropped_ids = {1, 2, 2**63 - 1}
    expected = {
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[0] not in dropped_ids and row[:2] != (None, None)
    }
    assert deduped_df.columns == odd_docs.columns
    assert_same_rows(
        deduped_df.filter(F.col("fingerprint.kept") == 1).select(*DOCUMENT_COLUMNS),
        expected,
    )


def test_empty_table(no_docs):
    assert (
        simhash.find_near_duplicate_groups(no_docs).isEmpty()
        and simhash.drop_near_duplicates(no_docs).isEmpty()
    )
