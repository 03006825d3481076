import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hrefinery.llm.corpus import BENCHMARK_SCHEMA, read_benchmark
from hrefinery.llm.decontamination import drop_contaminated, with_benchmark_matches
from hrefinery.llm.edit_matching import ItemMatcher, substring_edit_distance
from hrefinery.llm.queries import benchmark_contamination
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)


def normalize_text(text: str) -> str:
    return re.sub(r"[\W_]+", " ", f" {text.casefold()} ")


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "á", " "])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=90))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == brute_force.substring_distance(
        pattern, text
    )


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.3])
def test_matcher_has_no_false_negatives_or_false_positives(error_rate):
    rng = random.Random(1)
    items = [prose(seed, num_words) for seed, num_words in enumerate([1, 3, 9, 22])] + [
        "abab " * 14
    ]
    variants = [
        apply_random_edits(
            item, rng.randint(0, int(2 * error_rate * len(item)) + 1), rng
        )
        for item in items * 8
    ]
    texts = [
        f"{prose(seed + 9, seed % 3)} {variant} {prose(seed + 99, seed % 2)}"
        for seed, variant in enumerate(variants)
    ]
    texts += [items[3][:70], items[3][70:], ""]

    def expected_matches(text: str) -> dict[int, int]:
        distances = (
            brute_force.substring_distance(normalize_text(item), normalize_text(text))
            for item in items
        )
        return {
            i: edits
            for i, edits in enumerate(distances)
            if edits <= int(error_rate * len(items[i].strip()))
        }

    actual = ItemMatcher(items, error_rate).find(texts)
    assert (
        actual == list(map(expected_matches, texts)) and any(actual) and not all(actual)
    )


def test_flags_corpus_documents_containing_benchmark_items(spark, tables, table_texts):
    items = [
        normalize_text(row.text) for row in read_benchmark(spark, tables).collect()
    ]
    expected = [
        (doc_id, any(map(normalize_text(text).__contains__, items)))
        for doc_id, text in table_texts.items()
    ]
    assert_same_rows(
        benchmark_contamination(spark, tables).select("doc_id", "contaminated"),
        expected,
    )
    assert any(flagged for _, flagged in expected)


@pytest.mark.parametrize("block_chars", [150, 1 << 20])
def test_matches_are_independent_of_block_size(frame, docs_of, block_chars):
    german = "Die große Straße führt am Fluss entlang bis zur Brücke"
    other = prose(7, 30)
    items = [
        (5, german),
        (5, german),
        (3, other),
        (6, None),
        (7, " ?! "),
        (4, german),
        (None, "an item without an id"),
    ]
    texts = [
        f"SO: {german.upper()}!! {other}",
        german.replace("Fluss", "Flus"),
        "An item, without an ID.",
        german[:30],
    ]
    matched_df = with_benchmark_matches(
        with_conflicting_columns(docs_of(texts)),
        frame(items, BENCHMARK_SCHEMA),
        0.1,
        block_chars,
    )
    expected = [[(0, 3), (0, 4), (0, 5)], [(1, 4), (1, 5)], [(0, None)], []]
    assert sorted(matched_df.select("doc_id", "matches").collect()) == list(
        enumerate(expected)
    )


def test_filters_edge_case_documents_without_shuffle(frame, odd_docs, no_docs):
    benchmark_df = frame(
        [(1, EDGE_CASE_TEXTS[-1][-200:]), (2, prose(2))], BENCHMARK_SCHEMA
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row[:2] for row in EDGE_CASE_DOCUMENTS if row[0] not in (9, 20)],
    )
    assert clean_df.schema == odd_docs.schema and "Exchange" not in get_query_plan(
        clean_df
    )
    assert drop_contaminated(odd_docs, frame([], BENCHMARK_SCHEMA)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert drop_contaminated(no_docs, benchmark_df).isEmpty()
