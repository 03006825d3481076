import math
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hrefinery.llm import packing
from hrefinery.llm.corpus import get_tokenizer_path
from hrefinery.llm.queries import packed_pieces
from tests.helpers import assert_same_rows, sort_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS

VOCABULARY = "byte_bpe_50k.json"


def expected_chunks(doc_id: int | None, text: str | None, capacity: int) -> list[tuple]:
    ids = brute_force.tokenize(VOCABULARY, text, 0)
    spans = [
        (max(0, end - capacity), end) for end in reversed(range(len(ids), 0, -capacity))
    ]
    return [
        (doc_id, chunk_index, start, end - start, ids[start:end])
        for chunk_index, (start, end) in enumerate(spans)
    ]


def validate_sequence_lengths(placements) -> list[int]:
    """Assert that sequence IDs and chunk offsets are contiguous, then return the sorted sequence lengths."""
    by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        by_sequence[sequence_id].append((offset, length))
    assert list(by_sequence) == list(range(len(by_sequence)))
    for chunks in by_sequence.values():
        offsets, lengths = zip(*chunks, strict=True)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    return sorted(sum(chunks[-1]) for chunks in by_sequence.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_plan_matches_brute_force_packing(histogram):
    plan = packing.plan_placements(histogram, 30)
    slots = [
        (entry, *divmod(i, entry.per_sequence))
        for entry in plan
        for i in range(entry.pieces)
    ]
    placements = [
        (
            entry.first_sequence + step,
            entry.first_offset + slot * entry.length,
            entry.length,
        )
        for entry, step, slot in slots
    ]
    ranks = sorted(
        (entry.length, entry.first_rank + i)
        for entry in plan
        for i in range(entry.pieces)
    )
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    assert validate_sequence_lengths(placements) == brute_force.packed_sequence_lengths(
        list(Counter(histogram).elements()), 30
    )


def test_corpus_packing_is_near_optimal(spark, tables, table_texts):
    rows = packed_pieces(spark, tables).collect()
    expected = [
        chunk for row in table_texts.items() for chunk in expected_chunks(*row, 2048)
    ]
    assert sorted(row[:5] for row in rows) == [
        (*chunk[:4], brute_force.checksum(chunk[4])) for chunk in expected
    ]
    sequence_lengths = validate_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sequence_lengths == brute_force.packed_sequence_lengths(
        [row.length for row in rows], 2048
    )
    assert max(sequence_lengths) == 2048 and len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths) / 2048
    )


def test_assembles_edge_case_documents_into_assigned_sequences(odd_docs):
    packed_df = packing.pack_pieces(
        packing.split_documents(odd_docs, get_tokenizer_path(VOCABULARY), 0, 100), 100
    )
    expected = [
        chunk for row in EDGE_CASE_DOCUMENTS for chunk in expected_chunks(*row[:2], 100)
    ]
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (*chunk[:4], brute_force.as_bytes(chunk[4])) for chunk in expected
    )
    assert sum(map(len, sequences.values())) == 4 * sum(chunk[3] for chunk in expected)


def test_packing_skewed_lengths_is_independent_of_partitioning(
    spark, without_broadcasts
):
    columns = (
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 1 + id % 20, 7) AS length",
        "-id AS rank",
        "'x' AS offset",
    )
    single_partition_df, multi_partition_df = (
        packing.pack_pieces(spark.range(3000, numPartitions=n).selectExpr(*columns), 20)
        for n in (1, 5)
    )
    rows = single_partition_df.collect()
    assert_same_rows(multi_partition_df, rows)
    assert all(row.rank == -row.doc_id for row in rows)
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert validate_sequence_lengths(placements) == brute_force.packed_sequence_lengths(
        [row.length for row in rows], 20
    )


def test_handles_empty_input_and_rejects_invalid_lengths(frame, no_docs):
    assert packing.pack_pieces(
        packing.split_documents(no_docs, get_tokenizer_path(VOCABULARY), 0, 10), 10
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            frame(
                [(1, 0, n) for n in (None, 0, 10, 11)],
                "doc_id bigint, piece int, length bigint",
            ),
            10,
        )
