"""Suffix order of byte strings, and sampled places at which equal strings line up."""

from __future__ import annotations

import functools

import numpy as np

ANCHOR = 16  # bytes hashed at each place
LONGEST = 1 << 10  # most strings in one stretch of text
MIX = 0x9E3779B97F4A7C15


def place_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of the ``ANCHOR`` bytes from each place on."""
    hashes, factor, width = data.astype(np.uint64) + np.uint64(1), MIX, 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(MIX)
    return hashes ^ (hashes >> np.uint64(32))


@functools.lru_cache(maxsize=4)
def _powers(factor: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _digests(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A digest of the place hashes from ``first`` up to ``last``, the same wherever they stand."""
    bits = len(hashes).bit_length()
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(MIX, bits)[: len(hashes)], out=sums[1:])
    return (sums[last] - sums[first]) * _powers(pow(MIX, -1, 1 << 64), bits)[first]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def anchored_strings(
    data: np.ndarray, borders: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The strings of ``length`` bytes in ``data`` that hold no border, by the smallest place hash in each.

    That hash is the anchor of a string, so equal strings have equal anchors.
    Strings that follow each other and share theirs make one stretch of text.
    Returns the anchor of each stretch, where it begins and ends, and its digest.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = place_hashes(data)
    smallest = _smallest(hashes, length - ANCHOR + 1)
    crossing = (borders[:, None] - np.arange(length)).ravel()
    smallest[crossing[(crossing >= 0) & (crossing < len(smallest))]] = 0
    first = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1])
    size = np.diff(first, append=len(smallest))
    first, size = first[smallest[first] > 0], size[smallest[first] > 0]
    # Text that repeats itself keeps its anchor for long; it is cut, so that no stretch grows with it.
    parts = -(-size // LONGEST)
    done = LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    first, size = np.repeat(first, parts) + done, np.minimum(np.repeat(size, parts) - done, LONGEST)
    end = first + size - 1 + length
    return smallest[first], first, end, _digests(hashes, first, end - ANCHOR + 1)


def has_earlier_factor(text: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Whether the longest previous factor at each start has ``length`` bytes or more.

    Previous means from a smaller owner. In suffix order, with ties by owner,
    the longest earlier match of a suffix is with the nearest suffix before or
    after it that has a smaller owner. Of suffixes that agree on ``length``
    bytes the smaller owners come first, so only the one before can match.
    """
    prefixes = np.lib.stride_tricks.sliding_window_view(text, length)[starts]
    padded = np.zeros((len(starts), -(-length // 8) * 8), np.uint8)
    padded[:, :length] = prefixes
    words = padded.view(">u8").astype(np.uint64)
    order = np.lexsort([owners, *words.T[::-1]])
    agree = np.concatenate([[False], (words[order[1:]] == words[order[:-1]]).all(axis=1)])
    block = np.cumsum(~agree) - 1
    least = owners[order[np.flatnonzero(~agree)]]
    found = np.zeros(len(starts), bool)
    found[order] = owners[order] > least[block]
    return found
