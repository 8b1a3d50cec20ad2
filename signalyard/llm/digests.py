"""Digests that tell how much of two texts is the same, from their improbable stretches.

How evenly a window of bytes spreads over the byte values is its entropy. A
window counts as improbable where few windows of the whole corpus have its
entropy. The least probable windows of every neighbourhood are a text's
features; they go into a chain of Bloom filters, whose common bits, beyond
those that chance would bring, measure likeness.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 32  # bytes
NEIGHBOURS = 32  # windows that compete for a feature
LEAST_WINS = 12
LEVELS = 256  # of entropy
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
SHIFTS = np.arange(0, 55, 11, dtype=np.uint64)  # five places in a filter from one hash
SHORT, PART = 128, 8  # bytes
SLICE = 1 << 18
ROWS = 250

# Bits of information of a value seen k times in a window, and what one more adds, in units of 2^-16.
_INFORMATION = np.round(np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * (1 << 16)).astype(np.int32)
_ADDED = np.diff(_INFORMATION, prepend=0).astype(np.int32)


def _entropy_slice(data: np.ndarray) -> np.ndarray:
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for gap in range(1, WINDOW):
        same = data[gap:] == data[:-gap]
        before[gap:] += same
        after[:-gap] += same
    # Moving on by a byte takes the first out of the window and a new one in.
    steps = _ADDED[before[WINDOW:].astype(np.int64) + 1] - _ADDED[after[:-WINDOW].astype(np.int64) + 1]
    first = _INFORMATION[np.bincount(data[:WINDOW])].sum()
    order = np.concatenate([[first], steps]).cumsum()
    return ((_INFORMATION[WINDOW] - order) * (LEVELS - 1) // _INFORMATION[WINDOW]).astype(np.uint8)


def entropy_levels(raw: bytes) -> np.ndarray:
    """The entropy of the window from each byte on, as a level from 0 (one value) to ``LEVELS - 1`` (all different)."""
    data = np.frombuffer(raw, np.uint8)
    n = len(data) - WINDOW + 1
    slices = [_entropy_slice(data[at : at + SLICE + WINDOW - 1]) for at in range(0, n, SLICE)]
    return np.concatenate([np.zeros(0, np.uint8), *slices])


def window_rarity(texts: DataFrame) -> np.ndarray:
    """For each entropy level its place among all levels, the rarest first, counted over every window of ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for raws in _groups(batch.column(0).to_pylist()):
                sizes = np.fromiter(map(len, raws), np.int64, len(raws))
                levels = entropy_levels(b"".join(raws))
                inside = np.arange(len(levels)) + WINDOW <= np.repeat(sizes.cumsum(), sizes)[: len(levels)]
                counts += np.bincount(levels[inside], minlength=LEVELS)
        yield pa.record_batch([pa.array(np.arange(LEVELS), pa.int32()), pa.array(counts)], names=["level", "n"])

    found = texts.select("text").mapInArrow(counted, "level int, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS, np.int64)
    for level, n in found.collect():
        counts[level] = n
    rarity = np.empty(LEVELS, np.int64)
    rarity[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return rarity


def _groups(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts as bytes, about ``SLICE`` at a time, so that array work is shared by short ones."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= SLICE:
            yield held
            held, size = [], 0
    yield held


def features(raws: list[bytes], rarity: np.ndarray) -> list[list[int]]:
    """For each text the hashes of its features, in order and without repeats.

    A window is a feature if it is the rarest of ``LEAST_WINS`` neighbourhoods
    or more; the first of equally rare ones wins. Texts under ``SHORT`` bytes,
    and those that have no such window because they are all alike, take every
    stretch of ``PART`` bytes instead, or all of them if there are fewer.
    """
    joined, sizes = b"".join(raws), np.fromiter(map(len, raws), np.int64, len(raws))
    ends = sizes.cumsum()
    ranks = rarity[entropy_levels(joined)]
    chosen = np.zeros(0, np.int64)
    if len(ranks) >= NEIGHBOURS:
        best, span = ranks << 40 | np.arange(len(ranks)), 1
        while span < NEIGHBOURS:
            best, span = np.minimum(best[:-span], best[span:]), 2 * span
        # Neighbourhoods that reach into the next text do not count.
        reach = np.arange(len(best)) + NEIGHBOURS + WINDOW - 1
        places = (best & ((1 << 40) - 1))[reach <= np.repeat(ends, sizes)[: len(best)]]
        firsts = np.flatnonzero(np.diff(places, prepend=-1))
        chosen = places[firsts[np.diff(np.append(firsts, len(places))) >= LEAST_WINS]]
    hashes = [xxhash.xxh64_intdigest(joined[at : at + WINDOW]) for at in chosen.tolist()]
    cuts = np.searchsorted(chosen, np.concatenate([[0], ends])).tolist()
    found = []
    for raw, first, last in zip(raws, cuts, cuts[1:]):
        mine = hashes[first:last]
        if len(raw) < SHORT or not mine:
            mine = [xxhash.xxh64_intdigest(raw[at : at + PART]) for at in range(max(1, len(raw) - PART + 1))]
        found.append(list(dict.fromkeys(mine)))
    return found


def digests(texts: list[str | None], rarity: np.ndarray) -> list[str]:
    """The chain of Bloom filters of each text in base64. Equal texts have equal digests; None counts as empty."""
    return [_digest(np.array(hashes, np.uint64)) for raws in _groups(texts) for hashes in features(raws, rarity)]


def _digest(hashes: np.ndarray) -> str:
    filters = np.zeros((-(-len(hashes) // FEATURES_PER_FILTER), FILTER_BITS), bool)
    bits = (hashes[:, None] >> SHIFTS & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    filters[(np.arange(len(hashes)) // FEATURES_PER_FILTER)[:, None], bits] = True
    return base64.b64encode(np.packbits(filters)).decode()


def likeness(one: str, other: str) -> float:
    """How much of the smaller text's digest the other has, from 0 to 1.

    Each filter is compared with the one that shares most of its bits, and what
    two unrelated filters of their sizes would share is taken off.
    """
    if one == other:
        return 1.0
    chains = [np.unpackbits(np.frombuffer(base64.b64decode(d), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for d in (one, other)]
    small, large = sorted(chains, key=lambda c: (float(c.sum()), c.tobytes()))
    sizes, others = small.sum(axis=1), large.sum(axis=1)
    by_chance = np.outer(sizes, others) / FILTER_BITS
    most = np.minimum.outer(sizes, others)
    shared = (small @ large.T - by_chance) / np.maximum(most - by_chance, 1)
    # A filter can only be covered as far as the other's bits reach.
    covered = np.clip(shared, 0, 1) * np.minimum(1, most / sizes[:, None])
    return float(covered.max(axis=1) @ sizes / sizes.sum())


def add_digests(texts: DataFrame, rarity: np.ndarray, columns: dict[str, str], compared: dict[str, tuple[str, str]] = {}) -> DataFrame:
    """``texts`` with the digest of each text column in ``columns`` in place of it, under the name given there.

    Each name in ``compared`` becomes a column with the likeness of the two
    digest columns that stand beside it. Null texts count as empty.
    """
    kept = [c for c in texts.columns if c not in columns]
    types = {c: texts.schema[c].dataType.simpleString() for c in kept} | dict.fromkeys(columns.values(), "string") | dict.fromkeys(compared, "double")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                wanted = [c.to_pylist() for c in rows.columns[len(kept) :]]
                every = list(dict.fromkeys(text for column in wanted for text in column))
                known = dict(zip(every, digests(every, rarity)))  # a text in several columns is read once
                found = {name: [known[text] for text in column] for name, column in zip(columns.values(), wanted)}
                alike = [[likeness(*pair) for pair in zip(found[a], found[b])] for a, b in compared.values()]
                arrays = [*[pa.array(c, pa.string()) for c in found.values()], *[pa.array(c, pa.float64()) for c in alike]]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], *arrays], names=list(types))

    return texts.select(*[f"`{c}`" for c in (*kept, *columns)]).mapInArrow(digested, ", ".join(f"`{c}` {t}" for c, t in types.items()))
