"""Approximate substring matching using pigeonhole filtering and Myers's bit-parallel algorithm (1999).

If an item occurs with at most ``k`` edits, one of its ``k + 1`` pieces matches exactly, so only the windows around
exact piece hits need verification. The same principle applies again (Navarro and Baeza-Yates, 1999): some group of
``g`` consecutive pieces occurs with fewer than ``g`` edits. A group fits in a machine word, so a vectorised group check
runs first, and only the few hits that pass are verified against the full item. Neither filter has false negatives.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice, pairwise
from typing import TypeVar

import ahocorasick
import numpy as np

from hrefinery.llm.batches import slice_by_size
from hrefinery.llm.folding import WordNormaliser, from_code_points

Bits = TypeVar("Bits", int, np.ndarray)

_WORD_BITS = 64
# The group filter compares code points modulo this size. Collisions can lower a distance but never raise it.
_ALPHABET_SIZE = 128
_HITS_PER_BATCH = 8192
_POSTING_DTYPE = np.dtype(
    [(name, np.int32) for name in ("item", "end_in_item", "group", "end_in_group")]
)


class ItemMatcher:
    """Finds approximate matches of items in texts, comparing both as case-folded, single-spaced alphanumeric words."""

    def __init__(self, items: Sequence[str], error_rate: float):
        self._folder = WordNormaliser(np.char.isalnum)
        code_points, offsets = self._folder.fold(items)
        self._items = [
            from_code_points(code_points[start:stop])
            for start, stop in pairwise(offsets)
        ]
        self._budgets = [int(error_rate * len(item.strip())) for item in self._items]

        postings: dict[str, list[tuple]] = defaultdict(list)
        groups: list[tuple[str, int]] = []
        for index, (item, max_edits) in enumerate(
            zip(self._items, self._budgets, strict=True)
        ):
            for boundaries in (
                _group_piece_boundaries(len(item), max_edits + 1)
                if item.strip()
                else ()
            ):
                for start, stop in pairwise(boundaries):
                    postings[item[start:stop]].append(
                        (index, stop, len(groups), stop - boundaries[0])
                    )
                groups.append(
                    (
                        item[boundaries[0] : boundaries[-1]][:_WORD_BITS],
                        len(boundaries) - 2,
                    )
                )

        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, piece in enumerate(postings):
            self._pieces.add_word(piece, index)
        self._pieces.make_automaton()
        self._uses = np.array(
            list(chain.from_iterable(postings.values())), _POSTING_DTYPE
        )
        self._first_use = np.cumsum([0, *map(len, postings.values())])
        self._group_lengths = np.array([len(text) for text, _ in groups], np.uint64)
        self._group_budgets = np.array([max_edits for _, max_edits in groups], np.int64)
        self._group_masks = np.zeros(len(groups) * _ALPHABET_SIZE, np.uint64)
        for index, (text, _) in enumerate(groups):
            for character, mask in _build_position_masks(text).items():
                self._group_masks[
                    index * _ALPHABET_SIZE + ord(character) % _ALPHABET_SIZE
                ] |= mask

    def find(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """Return ``{item index: minimum edit distance}`` for each text, for the items within their edit limits."""
        code_points, offsets = self._folder.fold(texts)
        normalised = from_code_points(code_points)
        candidate_starts: dict[tuple[int, int], set[int]] = defaultdict(set)
        for ends, postings in self._plausible_hits(
            normalised, (code_points % _ALPHABET_SIZE).astype(np.uint8)
        ):
            text_indices = np.searchsorted(offsets, ends) - 1
            for text_index, item, start in zip(
                text_indices.tolist(),
                postings["item"].tolist(),
                (ends - postings["end_in_item"]).tolist(),
            ):
                candidate_starts[text_index, item].add(start)

        matches: list[dict[int, int]] = [{} for _ in texts]
        for (text_index, item_index), starts in candidate_starts.items():
            item, max_edits = self._items[item_index], self._budgets[item_index]
            windows = _merge_windows(
                (start - max_edits, start + len(item) + max_edits)
                for start in sorted(starts)
            )
            passages = (
                normalised[
                    max(start, offsets[text_index]) : min(stop, offsets[text_index + 1])
                ]
                for start, stop in windows
            )
            if (
                distance := min(
                    substring_edit_distance(item, passage) for passage in passages
                )
            ) <= max_edits:
                matches[text_index][item_index] = distance
        return matches

    def _plausible_hits(
        self, normalised: str, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and postings of the exact piece hits that pass the group filter."""
        hits = self._pieces.iter(normalised) if len(self._uses) else iter(())
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(hits, _HITS_PER_BATCH)), np.int64
            )
        ):
            last_positions, piece_ids = batch.reshape(-1, 2).T
            posting_counts = self._first_use[piece_ids + 1] - self._first_use[piece_ids]
            for hit_slice in slice_by_size(posting_counts, 2 * _HITS_PER_BATCH):
                counts = posting_counts[hit_slice]
                offsets = np.repeat(
                    self._first_use[piece_ids[hit_slice]] - np.cumsum(counts) + counts,
                    counts,
                )
                ends = np.repeat(last_positions[hit_slice] + 1, counts)
                postings = self._uses[np.arange(len(offsets)) + offsets]
                passed = self._groups_match(
                    symbols,
                    ends - postings["end_in_group"],
                    postings["group"].astype(np.int64),
                )
                yield ends[passed], postings[passed]

    def _groups_match(
        self, symbols: np.ndarray, starts: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        lengths = self._group_lengths[groups]
        max_edits = self._group_budgets[groups]
        mask_offsets = groups * _ALPHABET_SIZE
        window_starts = starts - max_edits
        width = int(lengths.max()) + 2 * int(max_edits.max())
        match_masks = (
            self._group_masks.take(
                mask_offsets + symbols.take(window_starts + i, mode="clip")
            )
            for i in range(width)
        )
        return (
            reduce(np.minimum, _iter_edit_distances(match_masks, lengths)) <= max_edits
        )


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    if pattern in text:
        return 0
    masks = _build_position_masks(pattern)
    return min(
        _iter_edit_distances(
            (masks.get(character, 0) for character in text), len(pattern)
        ),
        default=len(pattern),
    )


def _iter_edit_distances(match_masks: Iterable[Bits], length: Bits) -> Iterator[Bits]:
    """Yield, for each text position, the minimum edit distance between the pattern and a substring ending there.

    Each match mask has a bit set for every pattern position equal to that text character. Supports either one
    pattern of any length as Python integers, or many patterns of up to 64 characters as arrays.
    """
    high_bit = length - 1
    all_ones = ((1 << high_bit) - 1 << 1) + 1
    vertical_pos = all_ones
    vertical_neg = all_ones & 0
    distance = length
    for match_mask in match_masks:
        vertical = match_mask | vertical_neg
        horizontal = (
            (match_mask & vertical_pos) + vertical_pos ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | (horizontal | vertical_pos) ^ all_ones
        horizontal_neg = vertical_pos & horizontal
        distance = (
            distance
            + (horizontal_pos >> high_bit & 1)
            - (horizontal_neg >> high_bit & 1)
        )
        horizontal_pos = horizontal_pos << 1 & all_ones
        horizontal_neg = horizontal_neg << 1 & all_ones
        vertical_pos = horizontal_neg | (vertical | horizontal_pos) ^ all_ones
        vertical_neg = horizontal_pos & vertical
        yield distance


def _build_position_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def _group_piece_boundaries(length: int, num_pieces: int) -> Iterator[list[int]]:
    """Return the boundaries of evenly sized pieces, grouped to fit a machine word. A single piece may exceed it."""
    boundaries = [length * piece // num_pieces for piece in range(num_pieces + 1)]
    max_pieces_per_group = max(1, _WORD_BITS // -(-length // num_pieces))
    num_groups = -(-num_pieces // max_pieces_per_group)
    return (
        boundaries[
            num_pieces * i // num_groups : num_pieces * (i + 1) // num_groups + 1
        ]
        for i in range(num_groups)
    )


def _merge_windows(windows: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping windows, which must be of equal length and sorted in ascending order."""
    start, stop = next(windows)
    for next_start, next_stop in windows:
        if next_start > stop:
            yield start, stop
            start = next_start
        stop = next_stop
    yield start, stop
