"""Brute-force reference implementations of the operators."""

import re
import struct
import zlib
from functools import cache
from os.path import commonprefix

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from hrefinery.llm.corpus import get_tokenizer_path


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def tokenize(name: str, text: str | None, end_id: int) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(as_bytes(ids))


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, is_adjacent) -> list[set]:
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(is_adjacent(node, member) for member in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components


def within_hamming_distance(radius: int):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= radius


def substring_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_char != text_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def packed_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Bin-pack the chunks one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        longest = large_lengths.pop()
        paired_length = max(
            (length for length in large_lengths if longest + length <= capacity),
            default=0,
        )
        if paired_length:
            large_lengths.remove(paired_length)
        sequence_lengths.append(longest + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


def personal_data(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in _PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def text_similarity(left: str, right: str, anchor_len: int = 16) -> float:
    """Return the fraction of the longer text covered by the common prefix, suffix and matching blocks between them."""
    max_len = max(len(left), len(right))
    prefix = len(commonprefix([left, right]))
    suffix = len(commonprefix([left[prefix:][::-1], right[prefix:][::-1]]))
    left, right, matched_len = (
        left[prefix : len(left) - suffix],
        right[prefix : len(right) - suffix],
        prefix + suffix,
    )
    while True:
        first_offsets = {
            right[b : b + anchor_len]: b
            for b in reversed(range(len(right) - anchor_len + 1))
        }
        pairs = [
            (a, first_offsets[span])
            for a in range(len(left))
            if (span := left[a : a + anchor_len]) in first_offsets
        ]
        if not pairs:
            return matched_len / max_len if max_len else 1.0
        a, b = min(pairs, key=sum)
        length = len(commonprefix([left[a:], right[b:]]))
        left, right, matched_len = (
            left[a + length :],
            right[b + length :],
            matched_len + length,
        )
