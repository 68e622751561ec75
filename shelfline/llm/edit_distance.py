"""Myers' bit-parallel algorithm (1999) for the minimum edit distance between a pattern and any substring of a text.

Each column of the edit-distance matrix is encoded as two bit vectors marking its positive and negative vertical
deltas (`vp` and `vn`). `hp` and `hn` mark the horizontal deltas from the previous column.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

WORD_BITS = 64


def _advance_column[Bits: (int, np.ndarray)](
    match_mask: Bits, vp: Bits, vn: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's vertical and horizontal delta vectors as `(vp, vn, hp, hn)`."""
    diagonal = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp, hn = vn | ~(diagonal | vp), diagonal & vp
    return (hn << 1) | ~(diagonal | hp << 1), diagonal & hp << 1, hp, hn


def closest_substring(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance and its earliest end offset in `text`, for a non-empty pattern of any length."""
    match_masks: dict[str, int] = defaultdict(int)
    for index, character in enumerate(pattern):
        match_masks[character] |= 1 << index
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn, distance = row_mask, 0, len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        vp, vn, hp, hn = _advance_column(match_masks[character], vp, vn)
        vp, vn = vp & row_mask, vn & row_mask
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        if distance < best[0]:
            best = (distance, end)
        if distance == 0:
            break
    return best


def batch_min_distances(
    lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the minimum substring edit distances for a batch of pattern-text pairs, with pattern lengths of 1 to 64.

    `match_masks` yields one array per text position, holding each pair's bitmask of matching pattern positions.
    """
    distance = lengths.astype(np.uint64)
    last_row, best = distance - 1, distance.copy()
    vn = np.zeros(len(lengths), np.uint64)
    vp = ~vn
    for match_mask in match_masks:
        vp, vn, hp, hn = _advance_column(match_mask, vp, vn)
        distance += hp >> last_row & 1
        distance -= hn >> last_row & 1
        np.minimum(best, distance, out=best)
    return best.astype(np.int64)
