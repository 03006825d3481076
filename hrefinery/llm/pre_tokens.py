"""Split texts into pre-tokens (the words that a tokenizer encodes independently) and cache their encodings."""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PADDING_BYTES = 16

_SPACE = 0x20
_LINE_FEED = 0x0A
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))
_MAX_CHUNKS = 64


class PreTokens(NamedTuple):
    """A batch of pre-tokenized texts.

    Pre-token ``i`` is ``data[cuts[i]:cuts[i + 1]]``. Text ``t`` consists of pre-tokens ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PreTokens":
        """Split before each space that follows a visible character. Concatenating the pre-tokens restores the text."""
        content, text_offsets = get_string_buffers(texts)
        data = np.concatenate([content, np.zeros(PADDING_BYTES, np.uint8)])
        space_offsets = np.flatnonzero(content == _SPACE)
        prev1, prev2, prev3 = (data[space_offsets - distance] for distance in (1, 2, 3))
        # In UTF-8, non-ASCII whitespace and SentencePiece's space marker start with C2, E1, E2 or E3.
        may_follow_space = (
            (prev1 <= _SPACE) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[space_offsets[~may_follow_space]] = is_boundary[text_offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        return cls(data, split_offsets, np.searchsorted(split_offsets, text_offsets))

    def cut_at_punctuation(self) -> "PreTokens":
        """Also split before punctuation that follows a word, and before a word that follows a single line feed.

        This greatly reduces the number of distinct pre-tokens.
        """
        punct_offsets = np.flatnonzero(_IS_PUNCTUATION.take(self.data))
        line_starts = np.flatnonzero(self.data == _LINE_FEED) + 1
        last_bytes = self.data[line_starts - 2]
        is_boundary = np.zeros(len(self.data), bool)
        is_boundary[self.cuts] = is_boundary[
            punct_offsets[_IS_LETTER[self.data[punct_offsets - 1]]]
        ] = True
        is_boundary[
            line_starts[
                _IS_LETTER[self.data[line_starts]]
                & (_IS_LETTER[last_bytes] | _IS_PUNCTUATION[last_bytes])
            ]
        ] = True
        split_offsets = np.flatnonzero(is_boundary)
        return PreTokens(
            self.data,
            split_offsets,
            np.searchsorted(split_offsets, self.cuts[self.bounds]),
        )

    def strings(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self.cuts) - 1, pa.py_buffer(self.cuts), pa.py_buffer(self.data)
        )


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an Arrow string array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WorkerCache:
    """A cache of results per pre-token, stored in Arrow arrays, which use a quarter of the memory of a dict.

    On reaching ``capacity_bytes``, the newest half is evicted. Frequent words appear early, so they stay cached.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        result_type: pa.DataType,
        capacity_bytes: int = 16 << 20,
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._known = pa.schema(
            {"word": pa.string(), "result": result_type}
        ).empty_table()

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the result for each word. Cache misses are deduplicated and computed in a single call."""
        if self._known.nbytes >= self._capacity_bytes:
            self._known = self._known.slice(0, len(self._known) // 2).combine_chunks()
        elif self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.string())
        hits = self._known.filter(pc.is_in(self._known["word"], unique_words))
        misses = unique_words.filter(pc.invert(pc.is_in(unique_words, hits["word"])))
        computed = pa.table(
            [misses, self._compute(misses.to_numpy(False).tolist())],
            schema=self._known.schema,
        )
        self._known = pa.concat_tables([self._known, computed])
        results = pa.concat_tables([hits, computed])
        return (
            results["result"]
            .combine_chunks()
            .take(pc.index_in(unique_words, results["word"]).take(encoded.indices))
        )
