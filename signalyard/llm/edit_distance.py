"""Banded edit distance of many pairs of strings at once, in bit masks.

For each number of edits one mask says which diagonals of the band that many
edits reach. Reading one more byte moves every mask with a few bit operations.
"""

from __future__ import annotations

import numpy as np


def _columns(texts: list[bytes], width: int, fill: int) -> np.ndarray:
    """Texts as a matrix with a row per position, filled up at the end."""
    rows = b"".join(t.ljust(width, bytes([fill])) for t in texts)
    return np.ascontiguousarray(np.frombuffer(rows, np.uint8).reshape(len(texts), width).T)


def within_edits(left: list[bytes], right: list[bytes], edits: np.ndarray, most: int = 2) -> np.ndarray:
    """Whether ``left[i]`` turns into ``right[i]`` by ``edits[i]`` (at most ``most``, up to 3) edits of a byte.

    Strings may hold any bytes but 0xFE and 0xFF, which UTF-8 never uses.
    """
    if not left:
        return np.zeros(0, bool)
    n_left, n_right = (np.fromiter(map(len, t), np.int64, len(left)) for t in (left, right))
    result = np.zeros(len(left), bool)
    shift = n_left - n_right + most  # the diagonal on which both strings end
    band = np.uint8((1 << 2 * most + 1) - 1)
    a = _columns(left, int(n_left.max()) + 2 * most + 1, 0xFF)
    a = np.concatenate([np.full((most, len(left)), 0xFF, np.uint8), a])
    length = int(n_right.max())
    b = _columns(right, length, 0xFE)
    # Before any byte of the right string, i edits reach i bytes of the left one.
    reach = [np.full(len(left), ((1 << e + 1) - 1) << most & int(band), np.uint8) for e in range(most + 1)]
    for j in range(length + 1):
        ended = np.flatnonzero((n_right == j) & (np.abs(n_left - n_right) <= most))
        if len(ended):
            masks = np.stack([r[ended] for r in reach])[np.minimum(edits[ended], most), np.arange(len(ended))]
            result[ended] = (masks >> shift[ended].astype(np.uint8)) & 1
        if j == length:
            break
        same = np.zeros(len(left), np.uint8)
        for k in range(2 * most + 1):  # diagonal k compares left byte j + k - most
            if j + k < len(a):
                same |= (a[j + k] == b[j]).astype(np.uint8) << k
        before = None
        for e in range(most + 1):
            now = reach[e] & same
            if e:
                now |= reach_before | (reach_before >> 1) | (before << 1)  # replaced, inserted, left out
                now &= band
            reach_before, reach[e], before = reach[e], now, now
    return result
