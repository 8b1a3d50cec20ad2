"""Phrases whose words occur together more often than apart, mined per language.

Counts of word runs are kept as two sorted streams. In prefix order the counts
of a phrase's first words have just gone by, in suffix order those of its last
words, and the phrases that are one word longer follow. One pass over each
stream and a merge join of the two give every phrase all counts that its score
needs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.word_runs import Words, slices, words_in
from signalyard.sources.workspace import ensure_checkpoint_dir

UNKNOWN = "und"
FILTER_BITS = 27  # 16 MB for any number of documents
HELD_RUNS = 1 << 19
HELD_HASHES = 1 << 23
BYTES_PER_SHARE = 1 << 28
SCALE = 2_000_000


def _batches_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts.setdefault(lang, []).append(text.as_py())
        yield from texts.items()


def _places(hashes: np.ndarray, lang: str) -> np.ndarray:
    """The upper 32 bits of each hash, told apart by language."""
    salt = np.frombuffer(lang.encode().ljust(8, b"\0")[:8], np.uint64)[0] | np.uint64(1)
    return ((hashes * salt) >> np.uint64(32)).astype(np.uint32)


def _set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the filter has a bit for each place."""
    places = places >> np.uint32(32 - FILTER_BITS)
    return ((bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).astype(bool)


def _within(words: Words, length: int, lang: str, filters: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of a length, and which are in one piece and made of runs that the filters have.

    A frequent run has frequent parts only, so no frequent one is missed.
    """
    hashes, whole = words.runs(length)
    inner = max((known for known in filters if known <= length), default=0)
    if inner:
        parts, _ = words.runs(inner)
        found = _set(filters[inner], _places(parts, lang))
        for k in range(length - inner + 1):
            whole = whole & found[k : k + len(whole)]
    return hashes, whole


def frequent_runs(texts: DataFrame, least: int, lengths: tuple[int, ...], filters: dict[int, np.ndarray]) -> np.ndarray:
    """A bit for each hash of some words, set where all documents together may have it ``least`` times.

    A frequent run always has its bit; a few others share one. Runs without
    frequent parts by earlier ``filters`` are passed over. Tasks send 32 bits
    for each different run of theirs, and each share of the hashes is summed on
    its own; only finished bits reach the driver.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 << min(20, int(size // BYTES_PER_SHARE).bit_length() + 5)
    shift = np.uint32(32 - shares.bit_length() + 1)
    known = texts.sparkSession.sparkContext.broadcast(filters)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def drained() -> pa.RecordBatch:
            runs, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *held]), return_counts=True)
            held.clear()
            counts = np.minimum(counts, least).astype(np.uint16)
            cuts = np.searchsorted(runs >> shift, np.arange(shares + 1))
            full = np.flatnonzero(np.diff(cuts)).tolist()
            lists = [[v[cuts[i] : cuts[i + 1]].tobytes() for i in full] for v in (runs, counts)]
            return pa.record_batch([pa.array(full, pa.int32()), *[pa.array(x, pa.binary()) for x in lists]], names=["share", "runs", "counts"])

        for lang, some in _batches_by_language(batches):
            for raw in slices(some):
                words = words_in(raw)
                for length in lengths:
                    hashes, mine = _within(words, length, lang, known.value)
                    held.append(_places(hashes[mine], lang))
            if sum(map(len, held)) > HELD_HASHES:
                yield drained()
        yield drained()

    def summed(table: pa.Table) -> pa.Table:
        runs = np.frombuffer(b"".join(table.column("runs").to_pylist()), np.uint32)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint16)
        order = np.argsort(runs, kind="stable")
        runs, counts = runs[order], counts[order].astype(np.int64)
        firsts = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
        found = runs[firsts][np.add.reduceat(counts, firsts) >= least] >> np.uint32(32 - FILTER_BITS)
        share = table.column("share")[0].as_py()
        width = (1 << FILTER_BITS) // shares
        bits = np.zeros(width, bool)
        bits[found - np.uint32(share * width)] = True
        return pa.table([pa.array([share], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["share", "bits"])

    parts = texts.mapInArrow(dealt, "share int, runs binary, counts binary").groupBy("share").applyInArrow(summed, "share int, bits binary")
    bits = np.zeros((shares, (1 << FILTER_BITS) // shares // 8), np.uint8)
    for share, part in parts.collect():
        bits[share] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def count_runs(docs: DataFrame, most_words: int, least: int) -> DataFrame:
    """``lang, words, n``: runs of up to ``most_words`` words that occur ``least`` times or more, with their counts.

    The run without words has the number of all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short = frequent_runs(texts, least, (1, 2), {})  # one filter serves both lengths
    filters = {1: short, 2: short}
    if most_words > 2:
        filters[3] = frequent_runs(texts, least, (3,), filters)
    known = docs.sparkSession.sparkContext.broadcast(filters)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter[str]] = {}

        def drained() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
                yield pa.record_batch(columns, names=["lang", "phrase", "n"])
            found.clear()

        for lang, some in _batches_by_language(batches):
            counts = found.setdefault(lang, Counter())
            for raw in slices(some):
                words = words_in(raw)
                counts[""] += len(words.start)
                for length in range(1, most_words + 1):
                    hashes, mine = _within(words, length, lang, known.value)
                    mine = np.flatnonzero(mine)
                    _, firsts, sizes = np.unique(hashes[mine], return_index=True, return_counts=True)
                    for first, size in zip(mine[firsts].tolist(), sizes.tolist()):
                        counts[words.text(first, length)] += size
            if sum(map(len, found.values())) > HELD_RUNS:
                yield from drained()
        yield from drained()

    return (
        texts.mapInArrow(counted, "lang string, phrase string, n long")
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= least) | (F.col("phrase") == ""))
        .select("lang", F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " ")).alias("words"), "n")
    )


def scan_stream(rows: Iterator[tuple[str, list[str], int]]) -> Iterator[tuple[str, list[str], list[int], int]]:
    """``lang, words, counts, longer`` for sorted ``lang, words, n``.

    ``counts`` are those of the first word, the first two and so on up to all;
    ``longer`` is the largest count of a run with one more word, 0 if none.
    """
    opened: list[list] = []
    for lang, words, n in rows:
        while opened and (opened[-1][0] != lang or opened[-1][1] != words[: len(opened[-1][1])]):
            yield tuple(opened.pop())
        if opened:
            opened[-1][3] = max(opened[-1][3], n)
        opened.append([lang, words, [*opened[-1][2], n] if opened else [n], 0])
    while opened:
        yield tuple(opened.pop())


def _stream(runs: DataFrame, order: Column, name: str) -> DataFrame:
    """``lang, words`` with ``{name}`` counts and ``{name}_longer``, from one pass over runs sorted by ``order``."""
    types = (pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64())
    names = ["lang", "ordered", name, f"{name}_longer"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        found: list[tuple] = []
        for row in scan_stream(rows):
            found.append(row)
            if len(found) == 1 << 15:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)
                found.clear()
        if found:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    ordered = runs.select("lang", order.alias("ordered"), "n")
    return (
        ordered.repartition("lang", F.col("ordered")[0]).sortWithinPartitions("lang", "ordered")
        .mapInArrow(scanned, f"lang string, ordered array<string>, {name} array<long>, {name}_longer long")
    )


def mine_collocations(docs: DataFrame, top: int, most_words: int = 4, least: int = 30, contained_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; null languages count as ``und``, null
    texts as empty, and every row counts, repeated ones too. A phrase has two to
    ``most_words`` words within one piece and occurs ``a`` times, at least
    ``least``. Cut in two, its parts occur ``l`` and ``r`` times on their own,
    and the score is ``SCALE * a / (l + r)``, rounded down, at the cut where it is
    lowest (ties: the earliest). ``n`` counts all words of the language.

    A phrase is left out if a longer one around it has ``contained_percent`` or
    more of its occurrences. Then a phrase with just one more word has as many,
    so only those are looked at. Ties in score go to the larger ``a``, then the
    smaller text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = count_runs(docs, most_words, least).checkpoint()
    runs = counted.where(F.size("words") > 0)
    totals = counted.where(F.size("words") == 0).select(F.col("lang").alias("of_lang"), F.col("n"))
    by_prefix = _stream(runs, F.col("words"), "left").withColumnRenamed("ordered", "words")
    by_suffix = _stream(runs, F.reverse("words"), "right").withColumn("words", F.reverse("ordered")).drop("ordered")
    a, n_words = F.element_at("left", -1), F.size("words")

    def cut(k: Column) -> Column:
        l, r = F.element_at("left", k), F.element_at("right", n_words - k)
        exact = F.call_function("div", a.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(7,0)"), l.cast("decimal(20,0)") + r.cast("decimal(20,0)"))
        return F.struct(exact.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    longer = F.greatest("left_longer", "right_longer").cast("decimal(20,0)") * 100
    best = F.array_min(F.transform(F.sequence(F.lit(1), n_words - 1), cut))
    scored = (
        by_prefix.where(n_words > 1).join(by_suffix.hint("merge"), ["lang", "words"])
        .where(longer < a.cast("decimal(20,0)") * contained_percent)
        .select("lang", F.array_join("words", " ").alias("phrase"), a.alias("a"), best.alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, F.col("lang") == F.col("of_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
