"""Batch text normalization to lowercase words separated by single spaces."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")
TEXT_END = ord("\n")


class NormalizedTexts(NamedTuple):
    """Normalized texts concatenated into one code point array. Each is `" word word "`, followed by `TEXT_END`."""

    symbols: np.ndarray
    starts: np.ndarray
    origins: np.ndarray

    def as_string(self) -> str:
        """Decode `symbols` into a string with the same indices."""
        return self.symbols.tobytes().decode("utf-32-le")

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def offset_in_text(self, position: int, text_idx: int) -> int:
        """Map a normalized `position` back to its offset in the original text at `text_idx`."""
        return int(self.origins[position] - self.origins[self.starts[text_idx]]) - 1


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def normalize_texts(texts: Sequence[str], categories: str) -> NormalizedTexts:
    """Lowercase characters in the given major Unicode categories and collapse each run of others to one space."""
    symbols = _normalization_table(categories).take(
        code_points("".join(f" {text}  " for text in texts))
    )
    bounds = np.cumsum([0, *(len(text) + 3 for text in texts)])
    symbols[bounds[1:] - 1] = TEXT_END
    is_space = symbols == SPACE
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[1:] = ~(is_space[1:] & is_space[:-1])
    source_offsets = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        symbols.take(source_offsets),
        np.searchsorted(source_offsets, bounds),
        source_offsets,
    )


@cache
def _normalization_table(categories: str) -> np.ndarray:
    normalized = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else SPACE
        )
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(normalized, np.uint32)
