"""Packing documents into training windows by best-fit decreasing.

Documents longer than a window are first cut into full windows; what remains
of each goes, longest first, into the open window it fills most tightly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from signalyard.llm.tokens import ID_TYPE, encoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
PIECE_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary())]
)


class OpenWindows:
    """Open windows under their remaining capacity, in a segment tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``need``, and that room."""
        counts, node = self.counts, need + self.leaves
        while not counts[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Window number and offset for each length (none above ``capacity``)."""
    windows, offsets, opened = [0] * len(lengths), [0] * len(lengths), 0
    tree = OpenWindows(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take_tightest(lengths[i])
        if found is None:
            found, opened = (opened, capacity), opened + 1
        windows[i], room = found
        offsets[i] = capacity - room
        if room > lengths[i]:
            tree.add(room - lengths[i], windows[i])
    return windows, offsets


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, batch_ids: int = 16_000_000
) -> DataFrame:
    """Pieces of ``doc_id, text``, each with its place in a sequence of at most ``window`` ids.

    Every document, empty and null texts included, ends with ``end_id`` and
    every row is packed, repeated and null ids too. A task packs the documents
    it reads, about ``batch_ids`` ids at a time, so nothing is shuffled and
    memory stays bounded; each such batch can leave a few windows unfilled.
    Sequence ids are unique but have gaps between tasks.
    """

    def packed(keys: list, texts: list[bytes], first_sequence: int) -> tuple[int, Iterator[pa.RecordBatch]]:
        pieces = [
            (row, start, min(window, len(texts[row]) // 4 - start))
            for row in range(len(texts))
            for start in range(0, len(texts[row]) // 4, window)
        ]
        places, offsets = best_fit_decreasing([length for _, _, length in pieces], window)
        order = np.lexsort((offsets, places)).tolist()

        def batches(size: int = 4096) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(order), size):
                some = [(i, *pieces[i]) for i in order[at : at + size]]
                columns = [
                    [keys[row] for _, row, _, _ in some],
                    [start for _, _, start, _ in some],
                    [length for _, _, _, length in some],
                    [len(texts[row]) // 4 for _, row, _, _ in some],
                    [first_sequence + places[i] for i, _, _, _ in some],
                    [offsets[i] for i, _, _, _ in some],
                    [texts[row][start * 4 : (start + length) * 4] for _, row, start, length in some],
                ]
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, PIECE_ARROW.types)], schema=PIECE_ARROW
                )

        return first_sequence + max(places) + 1, batches()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer), np.array([end_id], ID_TYPE).tobytes()
        sequence = TaskContext.get().partitionId() << 40
        keys: list[int | None] = []
        texts: list[bytes] = []
        held = 0
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), ids_of.encode(batch.column(1))):
                keys.append(key)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= batch_ids:
                    sequence, rows = packed(keys, texts, sequence)
                    yield from rows
                    keys, texts, held = [], [], 0
        if keys:
            yield from packed(keys, texts, sequence)[1]

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)
