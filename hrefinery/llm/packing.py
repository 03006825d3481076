"""Pack documents into training sequences using large-item matching and best-fit decreasing.

At most two pieces longer than a third of the capacity fit in a sequence. These are paired greedily: the longest
piece with the longest other piece that fits. Shorter pieces are then placed, longest first, in the smallest gap
that fits.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram, whose size depends on
the capacity rather than the corpus. Spark then ranks the pieces within each length and joins them to the plan.
The result is equivalent to packing the whole corpus at once, regardless of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrefinery.llm.token_ids import ID_BYTES, map_encoded
from hrefinery.operators.joins import lookup_from_row_count, join_lookup
from hrefinery.workspace import materialize

_RANKING_SALTS = 1024


class Placement(NamedTuple):
    """An assignment of ``pieces`` equal-length pieces, starting at ``first_rank``, to consecutive sequences. Each
    sequence receives ``per_sequence`` pieces, starting at ``first_offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into pieces if they exceed ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``. Every piece after a document's first has ``capacity`` tokens.
    A null or empty text yields one piece containing only ``end_id``. Rows with a null or duplicate ``doc_id`` are
    processed normally, and other columns are ignored.
    """

    def split_into_pieces(encoded_docs: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, ids in encoded_docs:
            ends = reversed(range(len(ids) // ID_BYTES, 0, -capacity))
            for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
                yield doc_id, piece_index, start, end - start, ids[
                    start * ID_BYTES : end * ID_BYTES
                ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_encoded(docs, tokenizer_path, end_id, split_into_pieces, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` to ``(doc_id, piece, length, ...)`` rows.

    Every row gets a unique position, including duplicates. Pieces of equal length are ordered by a hash of their
    key. Existing columns with these two names are replaced, others are preserved, and empty input stays empty.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_RANKING_SALTS))
    salted = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length", salt.alias("salt")
    )
    salted = materialize(salted)
    salt_counts = salted.groupBy("length", "salt").count()
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(salted.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Lengths may be skewed (e.g. mostly full pieces), so rank within each salt and offset by the earlier salts' counts.
    salt_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = salted.join(
        salt_counts.select("length", "salt", salt_offset.alias("before")),
        ["length", "salt"],
    )
    ranked = ranked.select(
        "row", "length", (F.col("before") + local_rank).alias("rank")
    )

    plan = plan_placements(histogram, capacity)
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan_df = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([entry._asdict() for entry in plan], schema)
    )
    joined = join_lookup(
        ranked, lookup_from_row_count(plan_df, len(plan)), ["length"], "inner"
    )
    return joined.filter(
        "rank >= first_rank AND rank < first_rank + pieces"
    ).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into ``(sequence_id, doc_ids, offsets, ids)`` training rows."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def plan_placements(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Compute the packing plan from a histogram of piece lengths."""
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths if plan.left(longest) > 1 else large_lengths[:-1]
        num_fitting = bisect_right(candidates, capacity - longest)
        match = [longest, candidates[num_fitting - 1]] if num_fitting else [longest]
        plan.open_with(
            match, min(plan.left(length) // match.count(length) for length in match)
        )
        large_lengths = [
            length
            for length in large_lengths
            if length not in match or plan.left(length)
        ]
    for length in sorted(histogram, reverse=True):
        while plan.left(length):
            plan.best_fit(length)
    return plan.placements


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class _PackingPlan:
    def __init__(self, histogram: dict[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._runs: list[_SequenceRange] = []
        self._opened = 0

    def left(self, length: int) -> int:
        return self._histogram[length] - self._placed[length]

    def open_with(self, lengths: list[int], num_sequences: int) -> None:
        seq_range = self._open(num_sequences)
        for length in lengths:
            seq_range = self._put(seq_range, length, 1)
        insort(self._runs, seq_range)

    def best_fit(self, length: int) -> None:
        """Fill the best-fitting sequences in bulk, since each remains the best fit until no further piece fits."""
        remaining = self.left(length)
        best_index = bisect_left(self._runs, (length,))
        fits = best_index < len(self._runs)
        seq_range = (
            self._runs.pop(best_index)
            if fits
            else self._open(max(1, remaining // (self._capacity // length)))
        )
        per_sequence = min(seq_range.gap // length, remaining)
        num_used = min(seq_range.size, remaining // per_sequence)
        insort(
            self._runs,
            self._put(seq_range._replace(size=num_used), length, per_sequence),
        )
        if num_used < seq_range.size:
            insort(
                self._runs,
                _SequenceRange(
                    seq_range.gap, seq_range.first + num_used, seq_range.size - num_used
                ),
            )

    def _open(self, num_sequences: int) -> _SequenceRange:
        self._opened += num_sequences
        return _SequenceRange(
            self._capacity, self._opened - num_sequences, num_sequences
        )

    def _put(
        self, seq_range: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        num_pieces = seq_range.size * per_sequence
        offset = self._capacity - seq_range.gap
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_pieces,
                seq_range.first,
                per_sequence,
                offset,
            )
        )
        self._placed[length] += num_pieces
        return seq_range._replace(gap=seq_range.gap - length * per_sequence)
