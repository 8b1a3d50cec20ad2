"""Benchmark passages in documents, found by greedy string tiling.

Runs of words that a document shares with a benchmark item become tiles,
longest first, and no word is used twice. Their total length is compared with
the item's, so a passage counts even where its sentences changed places.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
MATCH_SCHEMA = "doc_id long, item_id long, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"
TILE = pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])
MATCH_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(TILE))]
)


def running_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` word numbers."""
    n = max(0, len(words) - length + 1)
    hashes = np.zeros(n, np.uint64)
    for k in range(length):
        hashes = hashes * BASE + words[k : k + n].astype(np.uint64)
    return hashes


def greedy_tiles(runs: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Choose from maximal matches ``(doc word, item word, words)`` tiles that do not overlap.

    The longest match left is taken each time. One that overlaps earlier tiles
    first loses those words, and what remains of at least ``least`` words competes on.
    """
    used_doc: set[int] = set()
    used_item: set[int] = set()
    waiting = [(-words, doc, item) for doc, item, words in runs]
    heapq.heapify(waiting)
    tiles = []
    while waiting:
        words, doc, item = heapq.heappop(waiting)
        words = -words
        free = [doc + k not in used_doc and item + k not in used_item for k in range(words)]
        if all(free):
            used_doc.update(range(doc, doc + words))
            used_item.update(range(item, item + words))
            tiles.append((doc, item, words))
            continue
        at = 0
        while at < words:
            end = at
            while end < words and free[end]:
                end += 1
            if end - at >= least:
                heapq.heappush(waiting, (at - end, doc + at, item + at))
            at = end + 1
    return sorted(tiles)


class BenchmarkIndex:
    """Word runs of some benchmark items, looked up by running hash."""

    def __init__(self, items: list[tuple[int, str]], least: int):
        self.least = least
        self.ids = [item for item, _ in items]
        found = [WORD.findall((text or "").lower()) for _, text in items]
        self.numbers = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for words in found for w in words))}
        self.lengths = [len(words) for words in found]
        self.words = np.array([self.numbers[w] for words in found for w in words], np.int64)
        self.starts = np.cumsum([0, *self.lengths])
        places = [
            self.starts[i] + np.arange(max(0, n - least + 1)) for i, n in enumerate(self.lengths)
        ]
        self.places = np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64)
        hashes = running_hashes(self.words, least)[self.places] if len(self.places) else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], self.places[order]
        # Items too short for a run of ``least`` words, by length and words.
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for i, n in enumerate(self.lengths):
            if 0 < n < least:
                item = tuple(self.words[self.starts[i] : self.starts[i + 1]].tolist())
                self.short.setdefault(n, {}).setdefault(item, []).append(i)

    def _whole(self, words: np.ndarray) -> list[tuple[int, float, list[tuple[int, int, int]]]]:
        """Short items that stand in the text word for word, at the first place of each."""
        found = []
        for n, items in self.short.items():
            first = np.isin(words[: len(words) - n + 1], [item[0] for item in items])
            left = dict(items)
            for at in np.flatnonzero(first).tolist():
                same = left.pop(tuple(words[at : at + n].tolist()), ())
                found += [(i, 1.0, [(at, 0, n)]) for i in same]
                if not left:
                    break
        return found

    def matches(self, text: str | None) -> list[tuple[int, float, list[tuple[int, int, int]]]]:
        """``(item number, coverage, tiles)`` of every item that shares a run of words with the text."""
        if not text:
            return []
        number = self.numbers.get
        words = np.array([number(w, 0) for w in WORD.findall(text.lower())], np.int64)
        whole = self._whole(words)
        hashes = running_hashes(words, self.least)
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
        seeds = np.flatnonzero(high > low)
        if not len(seeds):
            return whole
        sizes = (high - low)[seeds]
        doc = np.repeat(seeds, sizes)
        place = self.places[np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low[seeds], sizes)]
        same = np.all([words[doc + k] == self.words[place + k] for k in range(self.least)], axis=0)
        doc, place = doc[same], place[same]
        item = np.searchsorted(self.starts, place, side="right") - 1
        order = np.lexsort((doc, place - doc, item))
        doc, place, item = doc[order], place[order], item[order]
        # Seeds one word apart on the same diagonal belong to one maximal match.
        opens = np.ones(len(doc), bool)
        opens[1:] = (np.diff(item) != 0) | (np.diff(place - doc) != 0) | (np.diff(doc) != 1)
        firsts = np.flatnonzero(opens)
        spans = np.diff([*firsts, len(doc)]) + self.least - 1
        by_item: dict[int, list[tuple[int, int, int]]] = {}
        for at, span in zip(firsts.tolist(), spans.tolist()):
            i = int(item[at])
            by_item.setdefault(i, []).append((int(doc[at]), int(place[at] - self.starts[i]), span))
        tiled = {i: greedy_tiles(runs, self.least) for i, runs in by_item.items()}
        return whole + [(i, sum(t[2] for t in tiles) / self.lengths[i], tiles) for i, tiles in tiled.items()]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.5, block_chars: int = 20_000_000
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, coverage, tiles``.

    A row for each pair of ``doc_id, text`` and ``item_id, text`` whose tiles of
    at least ``min_words`` words cover ``min_coverage`` of the item's words or
    more. Words are lower-cased; null texts have none. An item of fewer than
    ``min_words`` words must stand in the document whole; one without words is never found. Items are sent to all tasks in
    blocks of about ``block_chars`` characters; a larger benchmark takes
    further passes over the documents.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    context = docs.sparkSession.sparkContext

    def scan(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = context.broadcast(BenchmarkIndex(sorted(map(tuple, rows), key=str), min_words))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (key, index.value.ids[i], coverage, [dict(zip(TILE.names, t)) for t in tiles])
                    for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for i, coverage, tiles in index.value.matches(text.as_py())
                    if coverage >= min_coverage
                ]
                columns = zip(*hits) if hits else [[]] * len(MATCH_ARROW)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, MATCH_ARROW.types)], schema=MATCH_ARROW)

        return docs.select("doc_id", "text").mapInArrow(found, MATCH_SCHEMA)

    return reduce(DataFrame.unionAll, [scan(b) for b in range(blocks)])
