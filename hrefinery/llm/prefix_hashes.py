"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

Entry ``i`` of a text's prefix array is the sum of ``(code point + 1) * base**position`` over its first ``i`` code
points, modulo a prime. The difference of two entries hashes the span between them, so any two spans can be compared in
constant time, and the longest common extension of two offsets is found by binary search. Using three primes gives a
collision probability of about 2**-96. The hashes are not resistant to adversarial collisions.
"""

from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrefinery.llm.batches import with_computed_columns
from hrefinery.llm.corpus import whole_text
from hrefinery.llm.folding import to_code_points

# The three largest primes below 2**32, each with an arbitrary base.
LANES = (
    (4_294_967_291, 2_654_435_761),
    (4_294_967_279, 2_246_822_519),
    (4_294_967_231, 3_266_489_917),
)

# Small enough that a block's sum of code point * power products cannot overflow uint64.
_BLOCK_SIZE = 2048
_PRIMES = np.array([[prime] for prime, _ in LANES], np.uint64)
_POWERS = np.array(
    [
        [pow(base, exponent, prime) for exponent in range(_BLOCK_SIZE + 1)]
        for prime, base in LANES
    ],
    np.uint64,
)
_INVERSES = np.array(
    [
        [pow(base, -exponent, prime) for exponent in range(_BLOCK_SIZE + 1)]
        for prime, base in LANES
    ],
    np.uint64,
)
# Matching code points required to realign two texts after a mismatch. Shorter matches often occur by chance.
ANCHOR_LENGTH = 16


def with_fingerprints(
    df: DataFrame, text: Column | str = "text", /, **other_cols: Column | str
) -> DataFrame:
    """Add a ``fingerprint`` of the full text, and optionally compare the text with other columns of the same row.

    Each ``name=column`` adds ``<name>_fingerprint``, ``<name>_prefix`` and ``<name>_suffix`` (the lengths in code
    points of the non-overlapping common prefix and suffix), and ``near_<name>`` (the fraction of the longer text
    covered by the prefix, the suffix and the matching spans between them; see :meth:`PrefixHashes.common_between`).
    Nulls are treated as empty, and two empty texts have similarity 1. All rows are preserved, no shuffle is needed,
    and existing columns with the same names are replaced. Each text uses 12 bytes of memory per code point, and
    several times that during comparison.
    """

    def compare_texts(base_text: str, *other_texts: str) -> list:
        hashes = PrefixHashes(base_text)
        values: list = [hashes.fingerprint()]
        for other in map(PrefixHashes, other_texts):
            prefix_len = hashes.common_extension(0, other, 0)
            max_len = max(hashes.length, other.length)
            suffix_len = hashes.common_suffix(
                other, at_most=min(hashes.length, other.length) - prefix_len
            )
            common_len = (
                prefix_len
                + hashes.common_between(other, prefix_len, suffix_len)
                + suffix_len
            )
            values += [
                other.fingerprint(),
                prefix_len,
                suffix_len,
                common_len / max_len if max_len else 1.0,
            ]
        return values

    def compute_batch(*text_arrays: pa.Array) -> list[tuple]:
        return list(
            zip(
                *map(compare_texts, *(column.to_pylist() for column in text_arrays)),
                strict=True,
            )
        )

    schema_template = (
        "{0}_fingerprint string, {0}_prefix bigint, {0}_suffix bigint, near_{0} double"
    )
    schema = ", ".join(["fingerprint string", *map(schema_template.format, other_cols)])
    return with_computed_columns(
        df, compute_batch, schema, *map(whole_text, [text, *other_cols.values()])
    )


def with_common_extensions(
    df: DataFrame, left: Column | str, right: Column | str, offsets_col: str
) -> DataFrame:
    """Add ``extensions``: the longest common extension of the two texts for each offset pair in ``offsets_col``.

    Two spans are equal if and only if the extension at their start offsets is at least their length. Offsets are
    zero-based code point indices. A null or out-of-range offset yields null, and a null array yields an empty array.
    Null texts are treated as empty, all rows are preserved, and an existing ``extensions`` column is replaced.
    """

    def compute_extensions(
        left_text: str, right_text: str, pairs: list[dict | None] | None
    ) -> list[int | None]:
        first = PrefixHashes(left_text)
        second = PrefixHashes(right_text)
        offsets = (
            (pair["left"], pair["right"]) if pair else (None, None)
            for pair in pairs or []
        )
        return [
            (
                first.common_extension(a, second, b)
                if first.has(a) and second.has(b)
                else None
            )
            for a, b in offsets
        ]

    def compute_batch(*columns: pa.Array) -> list[list]:
        return [
            list(map(compute_extensions, *(column.to_pylist() for column in columns)))
        ]

    offset_pairs = F.col(offsets_col).cast("array<struct<left: bigint, right: bigint>>")
    return with_computed_columns(
        df,
        compute_batch,
        "extensions array<bigint>",
        whole_text(left),
        whole_text(right),
        offset_pairs,
    )


class PrefixHashes:
    """Prefix hash arrays for a single text."""

    def __init__(self, text: str):
        code_points = to_code_points(text)
        self.length = len(code_points)
        self._sums = np.zeros((len(LANES), self.length + 1), np.uint32)
        scale = np.ones_like(_PRIMES)
        for start in range(0, self.length, _BLOCK_SIZE):
            block = code_points[start : start + _BLOCK_SIZE] + 1
            sums = np.cumsum(_POWERS[:, : len(block)] * block, axis=1) % _PRIMES
            if start:
                scale = scale * _POWERS[:, _BLOCK_SIZE:] % _PRIMES
                sums = (sums * scale + self._sums[:, start : start + 1]) % _PRIMES
            self._sums[:, start + 1 : start + 1 + len(block)] = sums

    def has(self, offset: int | None) -> bool:
        return offset is not None and 0 <= offset <= self.length

    def fingerprint(self) -> str:
        """Return the hashes of the full text as 24 hexadecimal digits."""
        return self._sums[:, -1].astype(">u4").tobytes().hex()

    def same_span(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        return self._matcher(other, other_start - start)(start, start + length)

    def common_extension(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> int:
        """Return the number of consecutive matching code points starting at the given offsets."""
        span_matches = self._matcher(other, other_start - start)
        return _longest_match_length(
            min(self.length - start, other.length - other_start),
            lambda n: span_matches(start, start + n),
        )

    def common_suffix(self, other: "PrefixHashes", at_most: int) -> int:
        span_matches = self._matcher(other, other.length - self.length)
        return _longest_match_length(
            at_most, lambda n: span_matches(self.length - n, self.length)
        )

    def common_between(
        self, other: "PrefixHashes", prefix_len: int, suffix_len: int
    ) -> int:
        """Count the code points in spans that match, in order, between the common prefix and suffix.

        After each mismatch, comparison resumes at the matching anchor pair that skips the fewest code points in total.
        """
        if min(self.length, other.length) - prefix_len - suffix_len < ANCHOR_LENGTH:
            return 0
        anchors, other_anchors = (
            hashes._anchors(prefix_len, hashes.length - suffix_len)
            for hashes in (self, other)
        )
        sorted_anchors = np.sort(anchors)
        other_sorted_anchors = np.sort(other_anchors)
        shared_anchors = sorted_anchors[
            _is_in_sorted(sorted_anchors, other_sorted_anchors)
        ]
        if not len(shared_anchors):
            return 0
        offsets, other_offsets = (
            np.flatnonzero(_is_in_sorted(values, shared_anchors))
            for values in (anchors, other_anchors)
        )
        other_offsets = other_offsets[
            np.argsort(other_anchors[other_offsets], kind="stable")
        ]
        lower_bounds, upper_bounds = (
            np.searchsorted(other_anchors[other_offsets], anchors[offsets], side)
            for side in ("left", "right")
        )

        def find_next_anchor_pair(
            start: int, other_start: int
        ) -> tuple[int, int] | None:
            best = None
            for i in range(bisect_left(offsets, start), len(offsets)):
                if best and offsets[i] + other_start >= sum(best):
                    break
                j = bisect_left(
                    other_offsets, other_start, lower_bounds[i], upper_bounds[i]
                )
                if j < upper_bounds[i] and (
                    not best or offsets[i] + other_offsets[j] < sum(best)
                ):
                    best = offsets.item(i), other_offsets.item(j)
            return best

        common_len = pos = other_pos = 0
        while pair := find_next_anchor_pair(pos, other_pos):
            pos, other_pos = pair
            remaining = (
                min(len(anchors) - pos, len(other_anchors) - other_pos)
                + ANCHOR_LENGTH
                - 1
            )
            match_len = min(
                remaining,
                self.common_extension(prefix_len + pos, other, prefix_len + other_pos),
            )
            common_len = common_len + match_len
            pos = pos + max(match_len, 1)
            other_pos = other_pos + match_len
        return common_len

    def _anchors(self, start: int, stop: int) -> np.ndarray:
        """Return a position-independent 64-bit key, packed from two hashes, for each anchor in ``[start, stop)``."""
        sums = self._sums[:2, start : stop + 1]
        primes = _PRIMES[:2]
        chunks = []
        scale = np.array(
            [[pow(base, -start, prime)] for prime, base in LANES[:2]], np.uint64
        )
        for offset in range(0, stop - start - ANCHOR_LENGTH + 1, _BLOCK_SIZE):
            block = sums[:, offset : offset + _BLOCK_SIZE + ANCHOR_LENGTH]
            span_hashes = (
                block[:, ANCHOR_LENGTH:] + primes - block[:, :-ANCHOR_LENGTH]
            ) % primes
            high, low = (
                span_hashes
                * _INVERSES[:2, : span_hashes.shape[1]]
                % primes
                * scale
                % primes
            )
            chunks.append(high << 32 | low)
            scale = scale * _INVERSES[:2, _BLOCK_SIZE:] % primes
        return np.concatenate(chunks)

    def _matcher(self, other: "PrefixHashes", shift: int) -> Callable[[int, int], bool]:
        """Return a predicate that checks whether a span of this text matches the span offset by ``shift`` in ``other``."""
        get_sum = self._sums.item
        get_other_sum = other._sums.item
        lanes = [
            (lane, prime, pow(base, shift, prime))
            for lane, (prime, base) in enumerate(LANES)
        ]

        def span_matches(start: int, stop: int) -> bool:
            for lane, prime, factor in lanes:
                shifted_hash = (get_sum(lane, stop) - get_sum(lane, start)) * factor
                if (
                    shifted_hash
                    - get_other_sum(lane, stop + shift)
                    + get_other_sum(lane, start + shift)
                ) % prime:
                    return False
            return True

        return span_matches


def _is_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _longest_match_length(limit: int, is_match: Callable[[int], bool]) -> int:
    """Binary search for the greatest length, up to ``limit``, at which two spans match."""
    return bisect_left(
        range(1, limit + 1), True, key=lambda length: not is_match(length)
    )
