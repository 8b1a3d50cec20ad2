"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many values it holds and how wide they
are. A value of 2^60 or more is escaped: selector 0, then the value as a raw
word. Both directions work on whole arrays, one selector at a time.
"""

from __future__ import annotations

import numpy as np

# Selector: (values in a word, bits of each), most values first.
LAYOUT = {
    1: (60, 1), 2: (30, 2), 3: (20, 3), 4: (15, 4), 5: (12, 5), 6: (10, 6), 7: (8, 7),
    8: (7, 8), 9: (6, 10), 10: (5, 12), 11: (4, 15), 12: (3, 20), 13: (2, 30), 14: (1, 60),
}
ESCAPE = 0
COUNTS = np.array([1] + [LAYOUT[s][0] for s in range(1, 15)] + [0], np.int64)
LIMITS = np.array([1 << LAYOUT[s][1] for s in range(1, 15)], np.uint64)
# The narrowest selector for each small value, as a table.
SMALL = (np.searchsorted(LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right") + 1).astype(np.uint8)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each value, the selector of the fullest word that could start with it."""
    n = len(values)
    if n and values.max() < len(SMALL):
        width = SMALL[values]
    else:
        width = (np.searchsorted(LIMITS, values, side="right") + 1).astype(np.uint8)
    widest = np.concatenate([width, np.zeros(60, np.uint8)])  # words at the end are filled with zeros
    chosen = np.zeros(n, np.uint8)
    ahead = widest[:n].copy()
    by_count = {count: selector for selector, (count, _) in LAYOUT.items()}
    for count in range(1, 61):
        if count > 1:
            np.maximum(ahead, widest[count - 1 : count - 1 + n], out=ahead)
        if count in by_count:
            np.copyto(chosen, by_count[count], where=ahead <= by_count[count])
    return chosen


def encode(values: np.ndarray) -> np.ndarray:
    """Words for an array of unsigned integers; the caller keeps the number of values."""
    chosen = _selectors(values)
    steps, starts, at = COUNTS[chosen].tolist(), [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = chosen[starts]
    escaped = selectors == ESCAPE
    places = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    padded = np.concatenate([values.astype(np.uint64), np.zeros(60, np.uint64)])
    for selector, (count, bits) in LAYOUT.items():
        mine = np.flatnonzero(selectors == selector)
        if len(mine):
            word = np.full(len(mine), selector << 60, np.uint64)
            for k in range(count):
                word |= padded[starts[mine] + k] << np.uint64(k * bits)
            words[places[mine]] = word
    words[places[escaped] + 1] = padded[starts[escaped]]
    return words


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values held in ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    # A raw word follows each escape; its own top bits mean nothing.
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selectors == ESCAPE).tolist():
        if not raw[at]:
            raw[at + 1] = True
    counts = np.where(raw, 0, COUNTS[selectors])
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector, (count, bits) in LAYOUT.items():
        mine = np.flatnonzero((selectors == selector) & ~raw)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(mine) else 0):
            values[starts[mine] + k] = (words[mine] >> np.uint64(k * bits)) & mask
    escapes = np.flatnonzero((selectors == ESCAPE) & ~raw)
    values[starts[escapes]] = words[escapes + 1]
    return values[:n]
