"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 stores the low-order bits of every value. Its continuation bitmap flags the values that have more bits, which
are stored in the next level in the same order. A rank directory counts the set bits before each bitmap block, so
finding a value's index in the next level takes one directory entry and one block.

Layout, little-endian: the number of levels (u32); each level's width in bits and number of chunks (u32 each);
then for each level its packed chunks and, except for the last, its bitmap and its directory (u32 entries).
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_BLOCK_BITS = 512
_RANK_BYTES = 4
_CHUNK_SIZE = 1 << 16


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**32 unsigned 32-bit integers, using the level widths that minimise the encoded size."""
    values = values.astype("<u4", copy=False)
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections += [
            _pack_bits(values[start : start + _CHUNK_SIZE], width)
            for start in range(0, len(values), _CHUNK_SIZE)
        ]
        if level < len(widths):
            has_more_bits = values >= 1 << width
            popcounts = np.add.reduceat(
                has_more_bits, np.arange(0, len(values), _BLOCK_BITS), dtype=np.uint16
            )
            sections += [
                np.packbits(has_more_bits, bitorder="little"),
                (np.cumsum(popcounts) - popcounts).astype("<u4"),
            ]
            values = np.compress(has_more_bits, values) >> width
    return b"".join([struct.pack(f"<{len(header)}I", *header), *sections])


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the level widths that minimise the total size, using dynamic programming from the highest bit down."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    bits_per_flag = 1 + 8 * _RANK_BYTES / _BLOCK_BITS
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                num_chunks * (high - low + bits_per_flag * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


class _Level(NamedTuple):
    width: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class AddressableCodes:
    """Random-access reader for values encoded at ``offset``. Reads on demand through ``read_at(size, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        self._read_at = read_at
        (level_count,) = struct.unpack("<I", read_at(4, offset))
        level_headers = struct.iter_unpack("<II", read_at(8 * level_count, offset + 4))
        offset += 4 + 8 * level_count
        self._levels = []
        for width, count in level_headers:
            bitmap_offset = offset + _bits_to_bytes(count * width)
            ranks_offset = bitmap_offset + _bits_to_bytes(count)
            self._levels.append(_Level(width, offset, bitmap_offset, ranks_offset))
            offset = ranks_offset + _RANK_BYTES * -(-count // _BLOCK_BITS)

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Decode ``count`` values starting at index ``start``, with up to three reads per level accessed."""
        return self._read(0, start, count)

    def _read(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._chunks(level, start, count)
        if depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, _BLOCK_BITS)
            bitmap = self._read_at(
                _bits_to_bytes(bit_offset + count),
                level.bitmap_at + block * _BLOCK_BITS // 8,
            )
            flags = np.unpackbits(
                np.frombuffer(bitmap, np.uint8),
                count=bit_offset + count,
                bitorder="little",
            ).view(bool)
            continued_indices = np.flatnonzero(flags[bit_offset:])
            if len(continued_indices):
                (rank,) = struct.unpack(
                    "<I",
                    self._read_at(_RANK_BYTES, level.ranks_at + block * _RANK_BYTES),
                )
                rank += int(np.count_nonzero(flags[:bit_offset]))
                values[continued_indices] |= (
                    self._read(depth + 1, rank, len(continued_indices)) << level.width
                )
        return values

    def _chunks(self, level: _Level, start: int, count: int) -> np.ndarray:
        first_byte, first_bit = divmod(start * level.width, 8)
        end_bit = first_bit + count * level.width
        data = self._read_at(
            _bits_to_bytes(end_bit), level.chunks_at + first_byte
        ) + bytes(8)
        words = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
        bit_offsets = np.arange(first_bit, end_bit, level.width)
        return (
            words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << level.width) - 1
        ).astype("<u4")


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(
        np.ascontiguousarray(values).view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bits[:, :width], bitorder="little")


def _bits_to_bytes(bits: int) -> int:
    return -(-bits // 8)
