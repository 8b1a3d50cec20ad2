"""Removing lines that repeat an earlier line, exactly or but for a few edits.

A line within ``EDITS`` edits of another shares at least one of that line's
``EDITS + 1`` segments with it, near the same place. Lines therefore meet under
the hashes of segments and of the substrings that could equal them, and only
lines that met are compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.edit_distance import within_edits
from signalyard.llm.grouped import whole_groups
from signalyard.sources.workspace import ensure_checkpoint_dir

EDITS = 2
BYTES_PER_EDIT = 20
SEED = 42
TEXT_SCHEMA = "line long, first struct<doc_id:long,row:long,pos:int>, text string"
TEXT_ARROW = pa.schema([
    ("line", pa.int64()),
    ("first", pa.struct([("doc_id", pa.int64()), ("row", pa.int64()), ("pos", pa.int32())])),
    ("text", pa.string()),
])


def allowed_edits(length: int | np.ndarray) -> int | np.ndarray:
    """Edits of a byte by which lines of this many bytes (of the shorter one) may differ."""
    return np.minimum(length // BYTES_PER_EDIT, EDITS)


def segments(length: int) -> list[tuple[int, int]]:
    """Start and end of the segments of a line, as even as possible."""
    cuts = [length * i // (EDITS + 1) for i in range(EDITS + 2)]
    return list(zip(cuts, cuts[1:]))


@functools.lru_cache(maxsize=1 << 16)
def probes(length: int) -> list[tuple[int, int, int, bool]]:
    """``(start, end, seed, own)``: the substrings of a line to hash, and whether one is its own segment.

    For each length of another line, shorter by up to ``EDITS`` or equal, a
    segment can only have moved by the edits that its neighbours leave.
    """
    found = []
    for other in range(max(length - EDITS, 1), length + 1):
        gap = length - other
        for i, (start, end) in enumerate(segments(other)):
            left, right = i, EDITS - i
            low = max(start - left, start + gap - right, 0)
            high = min(start + left, start + gap + right, length - (end - start))
            for at in range(low, high + 1):
                found.append((at, at + end - start, other * (EDITS + 1) + i, not gap and at == start))
    return found


def _text_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _segment_keys(docs: DataFrame) -> DataFrame:
    """``key, line, own`` for every line long enough to differ by an edit."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for piece in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                found = {line.strip(b" ") for text in piece.column(0) for line in text.as_py().encode().split(b"\n")}
                lines = [line for line in found if len(line) >= BYTES_PER_EDIT]
                tried = [probes(len(line)) for line in lines]
                keys = [digest(line[a:b], seed) for line, t in zip(lines, tried) for a, b, seed, _ in t]
                sizes = [len(t) for t in tried]
                hashes = np.array([digest(line, SEED) for line in lines], np.uint64)
                yield pa.record_batch(
                    [
                        pa.array(np.array(keys, np.uint64).view(np.int64)),
                        pa.array(np.repeat(hashes.view(np.int64), sizes)),
                        pa.array([own for t in tried for *_, own in t], pa.bool_()),
                    ],
                    names=["key", "line", "own"],
                )

    return docs.where("text is not null").select("text").mapInArrow(keyed, "key long, line long, own boolean")


def _meetings(keys: DataFrame) -> DataFrame:
    """``key, line`` where different lines share a key and one has it as a segment."""

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            key, line, own = (c.to_numpy() for c in table.columns)
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            several = np.minimum.reduceat(line, starts) != np.maximum.reduceat(line, starts)
            several &= np.logical_or.reduceat(own.astype(bool), starts)
            kept = np.repeat(several, np.diff([*starts, len(key)]))
            yield pa.record_batch([pa.array(key[kept]), pa.array(line[kept])], names=["key", "line"])

    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(met, "key long, line long").distinct()


def _near_earlier(meetings: DataFrame) -> DataFrame:
    """``line``: those within the allowed edits of an earlier line of the same key."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1 << 14):
            key, line = table.column("key").to_numpy(), table.column("line").to_numpy()
            texts = [t.strip(b" ") for t in table.column("text").cast(pa.binary()).to_pylist()]
            size = np.fromiter(map(len, texts), np.int64, len(texts))
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            first = np.repeat(starts, np.diff([*starts, len(key)]))
            near = np.zeros(len(key), bool)
            waiting, turn = np.arange(len(key)), 0
            while len(waiting):  # each turn compares with the next line of the group
                waiting = waiting[(first[waiting] + turn < waiting) & ~near[waiting]]
                earlier = first[waiting] + turn
                edits = allowed_edits(np.minimum(size[waiting], size[earlier]))
                fit = (np.abs(size[waiting] - size[earlier]) <= edits) & (line[waiting] != line[earlier])
                a, b = waiting[fit], earlier[fit]
                for at in range(0, len(a), 1 << 14):
                    some, others = a[at : at + (1 << 14)], b[at : at + (1 << 14)]
                    near[some] = within_edits(
                        [texts[i] for i in some], [texts[i] for i in others], edits[fit][at : at + (1 << 14)], EDITS
                    )
                turn += 1
            yield pa.record_batch([pa.array(line[near])], names=["line"])

    ordered = meetings.repartition("key").sortWithinPartitions("key", "first")
    return ordered.select("key", "line", "text").mapInArrow(compared, "line long").distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each line that repeats an earlier one taken out of ``text``.

    Earlier means a smaller ``doc_id`` (nulls first), then a place further up.
    Spaces around a line do not count. Lines may differ by one edit of a byte
    for each ``BYTES_PER_EDIT`` bytes, ``EDITS`` at most, and shorter lines must
    be equal. Blank lines stay unless nothing else does; a text of which
    nothing remains becomes empty, a null text stays null. All rows and other
    columns stay as they are, and equal rows of one document count as one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    numbered = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.posexplode(_text_lines(F.col("text"))))
    firsts = (
        numbered.where(F.trim("col") != "")
        .select(_line_hash(F.col("col")).alias("line"), F.struct("doc_id", "row", "pos").alias("first"))
        .groupBy("line")
        .agg(F.min("first").alias("first"))
        .checkpoint()
    )
    meetings = _meetings(_segment_keys(docs)).checkpoint()
    wanted = (
        meetings.select("line").distinct().join(firsts, "line")
        .groupBy(F.col("first.row").alias("row"))
        .agg(F.collect_list(F.struct("line", "first")).alias("wanted"))
    )
    at = docs.columns.index("text")

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, wanted in zip(batch.column(0).flatten()[at], batch.column(1).to_pylist()):
                lines = text.as_py().split("\n")
                found += [w | {"text": lines[w["first"]["pos"]]} for w in wanted]
            yield pa.RecordBatch.from_pylist(found, schema=TEXT_ARROW)

    # This join and the last one deal out the same rows, so Spark moves the texts once.
    texts = keyed.join(wanted, "row").select("doc", "wanted").mapInArrow(looked_up, TEXT_SCHEMA)
    near = _near_earlier(meetings.join(texts, "line"))
    kept = (
        firsts.join(near, "line", "left_anti").groupBy(F.col("first.row").alias("row")).agg(F.collect_list("first.pos").alias("kept"))
    )
    schema = docs.schema

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            columns = batch.column(0).flatten()
            for text, kept in zip(columns[at].to_pylist(), batch.column(1)):
                keep = set(kept.as_py() or ())
                if text and keep:
                    text = "\n".join([x for i, x in enumerate(text.split("\n")) if i in keep or not x.strip(" ")])
                texts.append(text and (text if keep else ""))
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return keyed.join(kept, "row", "left").select("doc", "kept").mapInArrow(rebuilt, schema)
