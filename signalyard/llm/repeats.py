"""Removing text that an earlier document has already, found in suffix order.

A byte goes if a string of ``length`` bytes around it also starts in a document
with a smaller id. The strings are dealt out by sampled anchors, which equal
strings share. Digests first settle where the whole text around an anchor is
the same; where it differs, the texts are sorted by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.grouped import whole_groups
from signalyard.llm.suffixes import MIX, anchored_strings, has_earlier_factor

SLICE = 1 << 18
SPANS = "array<struct<start:bigint,end:bigint>>"


class Around(NamedTuple):
    """Text around anchors: number of the text, the anchor's hash, start and end in the text, digest."""

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray


def around_anchors(texts: list[bytes], length: int) -> Iterator[Around]:
    """The anchors of the texts and what their strings cover, about ``SLICE`` bytes at a time."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and size < SLICE:
            size += len(texts[end]) + 1
            end += 1
        sizes = np.fromiter((len(t) + 1 for t in texts[at:end]), np.int64, end - at)
        raw, starts = b"\xff".join(texts[at:end]), np.cumsum(sizes) - sizes
        anchor, first, last, digest = anchored_strings(np.frombuffer(raw, np.uint8), starts[1:] - 1, length)
        text = np.searchsorted(starts, first, side="right") - 1
        yield Around(at + text, anchor, first - starts[text], last - starts[text], digest)
        at = end


def _shared_strings(docs: DataFrame, length: int) -> DataFrame:
    """``key, same, alike``: for each document, digests of text around its anchors, as bytes.

    ``same`` is text that an earlier document has as it is; ``alike`` shares an
    anchor with different text in another document and needs comparing.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).cast(pa.binary()).to_pylist()
            for found in around_anchors(texts, length):
                bucket = (found.anchor % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                full = np.flatnonzero(np.diff(cuts)).tolist()
                # Half of each hash will do: the bucket adds to it, and a chance match only costs a comparison.
                values = [ids[found.text], (found.anchor >> np.uint64(32)).astype(np.uint32), found.digest]
                lists = [[v[order[cuts[b] : cuts[b + 1]]].tobytes() for b in full] for v in values]
                yield pa.record_batch(
                    [pa.array(full, pa.int32()), *[pa.array(x, pa.binary()) for x in lists]],
                    names=["bucket", "owners", "anchors", "digests"],
                )

    def shared(table: pa.Table) -> pa.Table:
        owner, anchor, digest = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
            for c, kind in (("owners", np.int64), ("anchors", np.uint32), ("digests", np.uint64))
        )
        order = np.lexsort([owner, digest, anchor])
        owner, anchor, digest = owner[order], anchor[order], digest[order]
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new_text = new_anchor | np.concatenate([[True], digest[1:] != digest[:-1]])
        heads, of = np.flatnonzero(new_text), np.cumsum(new_text) - 1
        same = owner > owner[heads][of]
        group, firsts = np.cumsum(new_anchor) - 1, np.flatnonzero(new_anchor)
        texts = np.bincount(group[heads])
        owners = np.minimum.reduceat(owner, firsts) != np.maximum.reduceat(owner, firsts)
        alike = new_text & ((texts > 1) & owners)[group]
        wanted = np.flatnonzero(same | alike)
        wanted = wanted[np.argsort(owner[wanted], kind="stable")]
        names, firsts = np.unique(owner[wanted], return_index=True)
        parts = np.split(wanted, firsts[1:]) if len(names) else []
        lists = [[digest[p[mask[p]]].tobytes() for p in parts] for mask in (same, alike)]
        return pa.table(
            [pa.array(names, pa.int64()), *[pa.array(x, pa.binary()) for x in lists]], names=["doc_id", "same", "alike"]
        )

    return (
        docs.select("doc_id", "text").mapInArrow(dealt, "bucket int, owners binary, anchors binary, digests binary")
        .groupBy("bucket").applyInArrow(shared, "doc_id long, same binary, alike binary")
        .groupBy(F.xxhash64("doc_id").alias("key"))
        .agg(F.collect_list("same").alias("same"), F.collect_list("alike").alias("alike"))
    )


def _digests(lists: pa.ListScalar) -> np.ndarray:
    return np.frombuffer(b"".join(lists.as_py() or []), np.uint64)


def _of_text(digests: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Digests that also tell apart the texts of one batch."""
    return digests ^ (text.astype(np.uint64) * np.uint64(MIX))


def _known(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All digests in the lists of a batch, each told apart by its row, and where those of each row begin."""
    parts = [_digests(x) for x in lists]
    sizes = np.array([len(p) for p in parts], np.int64)
    rows = np.repeat(np.arange(len(parts)), sizes)
    return _of_text(np.concatenate([np.zeros(0, np.uint64), *parts]), rows), np.concatenate([[0], np.cumsum(sizes)])


def _among(around: Around, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which stretches of some consecutive texts are known. Only the digests of these texts are searched."""
    if not len(around.text):
        return np.zeros(0, bool)
    digests, begins = known
    return np.isin(_of_text(around.digest, around.text), digests[begins[around.text[0]] : begins[around.text[-1] + 1]])


def _strings_to_compare(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, string, doc_id, row, start`` for the text around anchors that is not the same everywhere."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = _known(batch.column(3))
            doc_id, row = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            raw = [t.as_py().encode() if any(a.as_py()) else b"" for t, a in zip(batch.column(2), batch.column(3))]
            for found in around_anchors(raw, length):
                mine = _among(found, wanted)
                text, start, end = found.text[mine], found.start[mine], found.end[mine]
                strings = [raw[t][a:b] for t, a, b in zip(text.tolist(), start.tolist(), end.tolist())]
                yield pa.record_batch(
                    [
                        pa.array(found.anchor[mine].view(np.int64)), pa.array(strings, pa.binary()),
                        pa.array(doc_id[text]), pa.array(row[text]), pa.array(start),
                    ],
                    names=["anchor", "string", "doc_id", "row", "start"],
                )

    return texts.mapInArrow(cut, "anchor long, string binary, doc_id long, row long, start long")


def _repeated(strings: DataFrame, length: int) -> DataFrame:
    """``doc_id, row, start, end``: stretches covered by strings that an earlier document has."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1 << 14):
            anchor, doc_id, row, start = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "row", "start"))
            texts = pa.concat_arrays(table.column("string").chunks)
            size = pc.binary_length(texts).to_numpy().astype(np.int64)
            # Sorted by anchor, string and document: equal strings follow their earliest one.
            other = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False) | (anchor[1:] != anchor[:-1])
            new = np.concatenate([[True], other])
            heads = np.flatnonzero(new)
            whole = doc_id > doc_id[heads][np.cumsum(new) - 1]
            spans = [(row[whole], doc_id[whole], start[whole], (start + size)[whole])]
            # What is left to compare: different strings of the same anchor. The first row of each speaks for its document.
            groups = np.cumsum(np.concatenate([[True], anchor[1:] != anchor[:-1]])) - 1
            several = np.bincount(groups[heads])[groups] > 1
            left = np.flatnonzero(several & ~whole)
            if len(left):
                text = np.frombuffer(b"".join(texts.take(pa.array(left)).to_pylist()), np.uint8)
                counts = size[left] - length + 1
                of = np.repeat(np.arange(len(left)), counts)
                inner = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = (np.cumsum(size[left]) - size[left])[of] + inner
                found = has_earlier_factor(text, at, doc_id[left][of], length)
                of, inner = of[found], inner[found]
                opens = np.concatenate([[True], (np.diff(of) != 0) | (np.diff(inner) != 1)])[: len(of)]
                first = np.flatnonzero(opens)
                last = np.concatenate([first[1:], [len(of)]])[: len(first)] - 1
                rows = left[of[first]]
                spans.append((row[rows], doc_id[rows], start[rows] + inner[first], start[rows] + inner[last] + length))
            columns = [np.concatenate(c) for c in zip(*spans)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["row", "doc_id", "start", "end"])

    ordered = strings.repartition("anchor").sortWithinPartitions("anchor", "string", "doc_id")
    return ordered.mapInArrow(judged, "row long, doc_id long, start long, end long")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def find_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, text, spans, kept`` for every row of ``doc_id, text``.

    ``spans`` are the stretches of UTF-8 bytes covered by strings of ``length``
    bytes that also start in a document with a smaller id, judged on the input
    as it is; ``kept`` is the text's other bytes. Null texts have none, and
    rows without a ``doc_id`` keep all and take nothing from others.
    """
    keyed = docs.select(
        F.xxhash64("doc_id").alias("key"), F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    shared = _shared_strings(docs.where("doc_id is not null and text is not null"), length)
    # All joins deal the same columns by the same key, so Spark moves the texts once.
    texts = keyed.join(shared, "key").select("doc_id", "row", "text", "alike")
    spans = (
        _repeated(_strings_to_compare(texts, length), length)
        .groupBy(F.xxhash64("doc_id").alias("key"))
        .agg(F.collect_list(F.struct("row", "start", "end")).alias("found"))
    )

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_spans, all_kept = [], []
            texts = [t.as_py().encode() for t in batch.column(2)]
            same = batch.column(4)
            known = _known(same)
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            for around in around_anchors([t if s.is_valid and any(s.as_py()) else b"" for t, s in zip(texts, same)], length):
                hits = _among(around, known)
                for text, start, end in zip(*(x[hits].tolist() for x in (around.text, around.start, around.end))):
                    spans[text].append((start, end))
            for row, raw, found, mine in zip(batch.column(1).to_pylist(), texts, batch.column(3), spans):
                if found.is_valid:
                    rows, starts, ends = (c.to_numpy() for c in found.values.flatten())
                    mine += zip(starts[rows == row].tolist(), ends[rows == row].tolist())
                mine = merged(mine)
                edges = [0, *[edge for span in mine for edge in span], len(raw)]
                all_spans.append([{"start": a, "end": b} for a, b in mine])
                all_kept.append(b"".join([raw[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(all_spans, span), pa.array(all_kept, pa.binary())],
                names=["doc_id", "text", "spans", "kept"],
            )

    joined = keyed.join(shared, "key", "left").join(spans, "key", "left").select("doc_id", "row", "text", "found", "same")
    return joined.mapInArrow(removed, f"doc_id long, text string, spans {SPANS}, kept binary")
