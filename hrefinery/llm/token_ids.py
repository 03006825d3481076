"""Encode texts as token ids using the ``tokenizers`` library.

Ids are serialized as binary arrays of little-endian uint32. Decode them with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import re
import string
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hrefinery.llm.batches import (
    SLICE_BYTES,
    chunk_by_size,
    map_rows,
    cache_per_worker,
    row_bytes,
)
from hrefinery.llm.corpus import whole_text
from hrefinery.llm.pre_tokens import PreTokens, WorkerCache, get_string_buffers

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = "It's one of the  best,\n \n in the U.S. of A : 1 000 ( naïve ) 日本 語 \t end.\nAnd\nso (on); why?! "


def map_encoded(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Tokenize documents and apply ``transform`` to each partition's iterator of ``(doc_id, ids)``.

    The full ``text`` is encoded without special tokens, truncation or padding, and ``end_id`` is appended. Null texts
    are treated as empty, and other columns are ignored. Encoding and ``transform`` are fused into one step because
    each Python step in a task needs its own worker and memory.

    The tokenizer file is read on the driver and broadcast. Each distinct word is encoded only once, so a tokenizer
    whose tokens cross word boundaries raises ``ValueError``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not WordEncoder(tokenizer_json).agrees_with_library():
        raise ValueError(
            f"{tokenizer_path} does not encode the words of a text independently"
        )
    get_encoder = cache_per_worker(docs_df.sparkSession, WordEncoder, tokenizer_json)
    end_bytes = _pack_ids([end_id])

    def encode_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in chunk_by_size(rows, row_bytes, SLICE_BYTES):
            doc_ids, texts = zip(*chunk, strict=True)
            encodings = get_encoder().encode(pa.array(texts, pa.large_string()))
            yield from (
                (doc_id, ids + end_bytes)
                for doc_id, ids in zip(doc_ids, encodings, strict=True)
            )

    return map_rows(
        docs_df.select("doc_id", whole_text().alias("text")),
        lambda rows: transform(encode_rows(rows)),
        schema,
    )


class WordEncoder:
    """An encoder that produces the same ids as the ``tokenizers`` library, caching recently seen words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_char_translation(self._tokenizer)
        self._cache = WorkerCache(self._encode_words, pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        pre_tokens = PreTokens.of(texts).cut_at_punctuation()
        ids, offsets = get_string_buffers(self._cache.lookup(pre_tokens.strings()))
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(offsets[pre_tokens.bounds].tolist())
        ]

    def agrees_with_library(self) -> bool:
        """Return whether the ids match the library's on a probe text with varied word boundaries and special tokens."""
        special_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(f"a{token} {token}\n" for token in special_tokens)
        return self.encode(pa.array([probe])) == [_pack_ids(self._library_ids(probe))]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, passing runs of Latin letters directly to the model (3x faster than the full pipeline)."""
        translation = self._spelling
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                _pack_ids([token.id for token in tokenize(word.translate(translation))])
                if translation and _PLAIN_WORD.fullmatch(word)
                else _pack_ids(self._library_ids(word))
            )
            for word in words
        ]

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _build_char_translation(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a translation table that reproduces the tokenizer's preprocessing of a leading space and Latin letters.

    Returns None if preprocessing cannot be expressed as a per-character mapping.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None:
        return None
    translation = {
        ord(character): "".join(pre_tokenize(character)) for character in f" {_LETTERS}"
    }
    probes = (_LETTERS, f" {_LETTERS[::-1]}")
    has_alpha_added_token = any(
        token.content.strip().isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_valid = not has_alpha_added_token and all(
        pre_tokenize(probe) == [probe.translate(translation)] for probe in probes
    )
    return translation if is_valid else None


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
