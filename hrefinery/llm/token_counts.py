"""Exact token counts using a two-tier map-side lookup.

The first tier is a compact broadcast hash table mapping the corpus's frequent pre-tokens to their token counts.
Misses are encoded and cached on the worker. No texts or pre-token occurrences are shuffled: to find the frequent
pre-tokens, each task emits a single fixed-size summary.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from hrefinery.llm.batches import (
    cache_per_worker,
    slice_text_columns,
    with_computed_columns,
)
from hrefinery.llm.corpus import whole_text
from hrefinery.llm.pre_tokens import PreTokens, WorkerCache

_KEY_BYTES = 15
_UINT64_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SUMMARY_SCHEMA = "words array<string>, counts array<bigint>"
_SUMMARIES_PER_MERGE = 16


def with_token_counts(
    docs_df: DataFrame, model_path: str, table_entries: int = 1 << 16
) -> DataFrame:
    """Add ``n_tokens``: the SentencePiece token count of the full ``text``, excluding BOS and EOS tokens.

    ``table_entries`` caps the broadcast table, at 34 to 68 bytes per entry. It only affects performance, and 0 skips
    the pass that builds the table. Null and empty texts have 0 tokens. All rows are preserved, including duplicates,
    empty input produces empty output, and an existing ``n_tokens`` column is replaced. Raises ``ValueError`` if the
    model has pieces that cross word boundaries.
    """
    model_proto = Path(model_path).read_bytes()
    piece_counter = _SentencePieceCounter(model_proto)
    if piece_counter.span_words():
        raise ValueError(
            f"{model_path} does not encode the words of a text independently"
        )
    words = frequent_pre_tokens(docs_df, table_entries) if table_entries else []
    table = LengthTable.build(words, piece_counter.count_within_text(words))
    get_counter = cache_per_worker(
        docs_df.sparkSession, _TwoTierCounter, model_proto, table.keys, table.lengths
    )
    return with_computed_columns(
        docs_df,
        lambda texts: [get_counter().count(texts)],
        "n_tokens bigint",
        whole_text(),
    )


def frequent_pre_tokens(docs_df: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` short pre-tokens that are frequent in the corpus, by tree-reducing partition summaries."""
    texts_df = docs_df.select(whole_text().alias("text"))
    n_partitions = texts_df.rdd.getNumPartitions()
    summaries_df = texts_df.mapInArrow(
        partial(_summarize_texts, limit=limit), _SUMMARY_SCHEMA
    )
    while n_partitions > 1:
        n_partitions = -(-n_partitions // _SUMMARIES_PER_MERGE)
        summaries_df = summaries_df.repartition(n_partitions).mapInArrow(
            partial(_merge_summaries, limit=limit), _SUMMARY_SCHEMA
        )
    return [
        word
        for summary in summaries_df.select("words").collect()
        for word in summary.words
    ]


class LengthTable:
    """An open-addressing hash table mapping short pre-tokens to their token counts.

    Each key packs the pre-token's bytes and byte length into two 64-bit words, so collisions never cause false hits.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        self.keys = keys
        self.lengths = lengths

    @classmethod
    def build(cls, words: list[str], lengths: list[int]) -> "LengthTable":
        capacity = 1 << (2 * len(words) - 1).bit_length()
        table = cls(np.zeros((2, capacity), np.uint64), np.full(capacity, -1, np.int8))
        keys = cls._keys_of(PreTokens.of(pa.array(words, pa.string())))
        for key, slot, length in zip(
            keys.T, table._first_slots(keys).tolist(), lengths, strict=True
        ):
            while table.lengths[slot] >= 0:
                slot = (slot + 1) % capacity
            table.keys[:, slot], table.lengths[slot] = key, length
        return table

    def lookup(self, pre_tokens: PreTokens) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        low, high = keys = self._keys_of(pre_tokens)
        result = np.full(len(low), -1, np.int64)
        pending = np.arange(len(low))
        slots = self._first_slots(keys)
        while len(pending):
            lengths = self.lengths[slots]
            is_hit = (self.keys[0][slots] == low[pending]) & (
                self.keys[1][slots] == high[pending]
            )
            result[pending[is_hit]] = lengths[is_hit]
            is_collision = ~is_hit & (lengths >= 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.lengths)
        return result

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = (keys[0] * _GOLDEN_RATIO ^ keys[1]) * _GOLDEN_RATIO
        return (hashes >> np.uint64(65 - len(self.lengths).bit_length())).astype(
            np.int64
        )

    @staticmethod
    def _keys_of(pre_tokens: PreTokens) -> np.ndarray:
        """Pack pre-tokens into keys. Oversized pre-tokens get a sentinel size that matches no stored key."""
        starts = pre_tokens.cuts[:-1]
        sizes = np.minimum(np.diff(pre_tokens.cuts), _KEY_BYTES + 1)
        uint64_view = np.ndarray(
            len(pre_tokens.data) - 7, "<u8", pre_tokens.data, strides=(1,)
        )
        low = uint64_view[starts] & _UINT64_BYTE_MASKS[np.minimum(sizes, 8)]
        high = uint64_view[starts + 8] & _UINT64_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        return np.stack([low, high | sizes.astype(np.uint64) << np.uint64(56)])


class _SentencePieceCounter:
    """A token counter backed by a SentencePiece model.

    The model treats the start of a text specially, so non-initial words are counted after a dummy prefix.
    """

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)

    def span_words(self) -> bool:
        return any(
            re.search("[^▁]▁", self._model.id_to_piece(piece_id))
            for piece_id in range(self._model.vocab_size())
        )

    def count_at_start(self, words: list[str]) -> list[int]:
        return (
            [len(ids) for ids in self._model.encode(words, num_threads=1)]
            if words
            else []
        )

    def count_within_text(self, words: list[str]) -> list[int]:
        prefix_count, *counts = self.count_at_start(
            [f"a{word}" for word in ["", *words]]
        )
        return [count - prefix_count for count in counts]


class _TwoTierCounter:
    def __init__(self, model_proto: bytes, keys: np.ndarray, lengths: np.ndarray):
        self._pieces = _SentencePieceCounter(model_proto)
        self._table = LengthTable(keys, lengths)
        self._cache = WorkerCache(self._pieces.count_within_text, pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens = PreTokens.of(texts)
        words = pre_tokens.strings()
        lengths = self._table.lookup(pre_tokens)
        first_word_indices = np.unique(pre_tokens.bounds)[:-1]
        lengths[first_word_indices] = self._pieces.count_at_start(
            words.take(first_word_indices).to_pylist()
        )
        miss_indices = np.flatnonzero(lengths < 0)
        lengths[miss_indices] = self._cache.lookup(words.take(miss_indices)).to_numpy()
        return np.diff(np.concatenate([[0], np.cumsum(lengths)])[pre_tokens.bounds])


def _summarize_texts(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    yield _build_top_words_summary(
        (
            _count_pre_tokens(batch["text"][row_slice])
            for batch in batches
            for row_slice in slice_text_columns(batch["text"])
        ),
        limit,
    )


def _merge_summaries(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    count_tables = (
        pa.table({"word": batch["words"].flatten(), "count": batch["counts"].flatten()})
        for batch in batches
    )
    yield _build_top_words_summary(count_tables, limit)


def _count_pre_tokens(texts: pa.Array) -> pa.Table:
    words, counts = PreTokens.of(texts).strings().value_counts().flatten()
    fits_table = pc.and_(
        pc.starts_with(words, " "), pc.less_equal(pc.binary_length(words), _KEY_BYTES)
    )
    return pa.table({"word": words.cast(pa.string()), "count": counts}).filter(
        fits_table
    )


def _build_top_words_summary(
    count_tables: Iterable[pa.Table], limit: int
) -> pa.RecordBatch:
    """Merge word counts into a single-row summary, keeping only the top ``limit`` words after each merge."""
    top_words = pa.table(
        {"word": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
    )
    for count_table in count_tables:
        totals = (
            pa.concat_tables([top_words, count_table])
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        top_words = pa.table({"word": totals["word"], "count": totals["count_sum"]})
        top_words = top_words.sort_by([("count", "descending")]).slice(0, limit)
    list_arrays = [
        pa.ListArray.from_arrays([0, len(top_words)], column.combine_chunks())
        for column in top_words.columns
    ]
    return pa.record_batch(list_arrays, ["words", "counts"])
