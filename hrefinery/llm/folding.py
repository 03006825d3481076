"""Text normalisation for comparisons that ignore case, punctuation and whitespace."""

import sys
from collections.abc import Callable, Sequence

import numpy as np

SPACE = ord(" ")


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4", copy=False).tobytes().decode("utf-32-le")


class WordNormaliser:
    """Case-folds texts and collapses each run of characters failing a predicate, like ``np.char.isalpha``, to a space."""

    def __init__(self, is_word_character: Callable[[np.ndarray], np.ndarray]):
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._replacements = np.where(
            is_word_character(code_points.view("<U1")), code_points, SPACE
        ).astype("<u4")

    def fold(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the normalised texts and the offsets of their boundaries.

        Each text starts and ends with a space; a text with no words becomes a single space.
        """
        padded = [f" {text.casefold()} " for text in texts]
        offsets = np.cumsum([0, *map(len, padded)])
        code_points = self._replacements.take(to_code_points("".join(padded)))
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        keep_indices = np.flatnonzero(keep_mask)
        return code_points.take(keep_indices), np.searchsorted(keep_indices, offsets)
