"""Words and runs of words in raw text, found and hashed as whole arrays.

Text is UTF-8 with A to Z in lower case. Punctuation and line breaks end a
piece, spaces and tabs a word, and no run of words leaves its piece.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

PIECE_ENDS = b".,;:!?\n\v\f\r"
PLAIN = bytes.maketrans(
    PIECE_ENDS + b"\t" + bytes(range(ord("A"), ord("Z") + 1)),
    b"\n" * len(PIECE_ENDS) + b" " + bytes(range(ord("a"), ord("z") + 1)),
)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = re.compile(b" +")
SLICE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Stretches:
    """Hashes of any stretches of some bytes, equal for equal ones, from one pass over the bytes."""

    def __init__(self, data: np.ndarray):
        # A polynomial over all bytes; dividing by the power at its start makes a stretch the same anywhere.
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=self.sums[1:])
        self.factors = _powers(INVERSE, len(data) + 1)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.factors[start])


class Words(NamedTuple):
    """Where the words of a slice begin and end, the piece each is in, and their hashes."""

    raw: bytes
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place where ``length`` words could begin, the hash of the run and whether it is in one piece."""
        n = max(0, len(self.start) - length + 1)
        hashes = self.hashes[:n]
        for k in range(1, length):
            hashes = _mixed(hashes * np.uint64(BASE) + self.hashes[k : k + n])
        return hashes, self.piece[:n] == self.piece[length - 1 : length - 1 + n]

    def text(self, first: int, length: int) -> str:
        """The run's words with one space between them."""
        raw = self.raw[self.start[first] : self.end[first + length - 1]]
        return (SPACES.sub(b" ", raw) if b"  " in raw else raw).decode()


def slices(texts: list[str]) -> list[bytes]:
    """The texts in plain form, joined and cut again at ends of pieces into about ``SLICE`` bytes.

    Only a piece that is longer makes a longer slice.
    """
    found, held, size = [], [], 0
    for text in texts:
        raw, at = text.encode().translate(PLAIN), 0
        while at < len(raw):
            end = len(raw)
            if end - at > SLICE:
                end = raw.rfind(b"\n", at, at + SLICE) + 1 or raw.find(b"\n", at) + 1 or end
            held.append(raw[at:end])
            size += end - at
            at = end
            if size >= SLICE:
                found.append(b"\n".join(held))
                held, size = [], 0
    return [*found, b"\n".join(held)] if held else found


def words_in(raw: bytes) -> Words:
    """The words of plain text."""
    data = np.frombuffer(raw, np.uint8)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = (data == 32) | (data == 10)
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edges[::2], edges[1::2]
    return Words(raw, start, end, np.cumsum(data == 10)[start] if len(data) else start, Stretches(data).hashes(start, end))
