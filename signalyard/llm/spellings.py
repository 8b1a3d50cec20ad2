"""Spelling variants of words: neighbours by one edit, found among sorted rotations.

A word is marked at its end and written in all its rotations. Take a character
of it away, and the rotation that would end in it becomes a prefix. Words that
differ only in that character share the prefix, and a word that lacks the
character is the prefix itself. So in sorted order all neighbours by one edit
stand in the range of one prefix, whichever place the edit has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.sources.workspace import ensure_checkpoint_dir

RUN = re.compile(r"[A-Za-z\u00C0-\u00FF]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
END = "$"
HELD_WORDS = 1 << 18
ROTATED = 200  # longer words would need too much room in all rotations
NEAR_SCHEMA = "word string, near long, best_n long, best string"


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: how often the runs of letters in ``text`` occur, over all rows.

    Letters are A to Z, in lower case, and U+00C0 to U+00FF as they are. Words
    of fewer than ``least_letters`` letters or ``least_count`` occurrences are
    left out; null and empty texts have none.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def drained() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for word, n in found.items():
                if len(word) >= least_letters:
                    words[word.translate(CAPITALS)] += n
            found.clear()
            return pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(RUN.findall(text.as_py()))
                if len(found) > HELD_WORDS:
                    yield drained()
        yield drained()

    words = docs.where("text is not null").select("text").mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def neighbours_in_group(whole: tuple[int, str] | None, skipped: list[tuple[int, str, bool]]) -> Iterator[tuple[str, int, int, str]]:
    """``word, neighbours, count and text of the best`` for the words that share one prefix.

    ``whole`` is the word that is the prefix itself, ``skipped`` are those with
    one more character, as ``(-n, word, first)``. ``first`` tells whether the
    character starts a run of equal ones: taking away any of a run gives the
    same shorter word, which is met under the first of them only. The best
    has the largest count, then the smallest text. The two best serve all.
    """
    ranked = sorted(skipped)
    longer = [s for s in ranked if s[2]] if whole else []
    if longer:
        yield whole[1], len(longer), -longer[0][0], longer[0][1]
    for place, (_, word, first) in enumerate(ranked):
        others = [ranked[place == 0][:2]] if len(ranked) > 1 else []
        if whole and first:
            others.append(whole)
        if others:
            n, best = min(others)
            yield word, len(ranked) - 1 + (whole is not None and first), -n, best


def scan_rotations(rows: Iterator[tuple[str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """Neighbours among words given as sorted rotations with their counts.

    Open are only the prefixes of the current rotation, so little is held
    however many rows go by.
    """
    opened: list[tuple[str, tuple[int, str] | None, list[tuple[int, str, bool]]]] = []
    for rotation, n in rows:
        while opened and not rotation.startswith(opened[-1][0]):
            _, whole, skipped = opened.pop()
            if len(skipped) > (whole is None):
                yield from neighbours_in_group(whole, skipped)
        tail, _, head = rotation.partition(END)
        word = head + tail
        if head:
            if not opened or len(opened[-1][0]) != len(rotation) - 1:
                opened.append((rotation[:-1], None, []))
            opened[-1][2].append((-n, word, rotation[-1] != rotation[-2]))
        opened.append((rotation, (-n, word), []))
    for _, whole, skipped in reversed(opened):
        if len(skipped) > (whole is None):
            yield from neighbours_in_group(whole, skipped)


def _near_by_rotation(words: DataFrame, least_letters: int) -> DataFrame:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        found: list[tuple] = []
        for row in scan_rotations(rows):
            found.append(row)
            if len(found) == 1 << 15:
                yield near_batch(found)
                found.clear()
        yield near_batch(found)

    def near_batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "near", "best_n", "best"])

    place = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place")
    rotation = F.concat(F.expr("substr(word, place + 1)"), F.lit(END), F.expr("substr(word, 1, place)"))
    return (
        words.select("word", "n", place).select(rotation.alias("rotation"), "n")
        # All rotations with a common prefix agree on as many characters as the shortest word has.
        .repartition(F.substr("rotation", F.lit(1), F.lit(least_letters)))
        .sortWithinPartitions("rotation")
        .mapInArrow(scanned, NEAR_SCHEMA)
    )


def _near_by_halves(words: DataFrame) -> DataFrame:
    """The same for very long words: two that are one edit apart share the first or the last half."""
    sizes = F.array_distinct(F.array(F.floor(F.length("word") / 2), F.floor((F.length("word") - 1) / 2)))
    halves = words.select("word", "n", F.explode(sizes).alias("size")).select(
        "word", "n", "size", F.inline(F.array(
            F.struct(F.lit(0).alias("side"), F.xxhash64(F.expr("left(word, int(size))")).alias("half")),
            F.struct(F.lit(1).alias("side"), F.xxhash64(F.expr("right(word, int(size))")).alias("half")),
        )).alias("side", "half")
    )
    halves = halves.withColumn("rotated", F.length("word") <= ROTATED)
    other = halves.select(*[F.col(c).alias(f"other_{c}") for c in halves.columns])
    same = [F.col(c) == F.col(f"other_{c}") for c in ("size", "side", "half")]
    met = halves.join(other, same).where(~(F.col("rotated") & F.col("other_rotated")))
    pairs = met.where(F.levenshtein("word", "other_word", 1) == 1).select("word", "other_word", "other_n").distinct()
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other_word").alias("word")))
    return pairs.groupBy("word").agg(F.count("*").alias("near"), best.alias("b")).select(
        "word", "near", (-F.col("b.n")).alias("best_n"), F.col("b.word").alias("best")
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each ``word, form`` ends.

    Each round doubles how far every word looks ahead. Counts at least double
    with every form, so a few rounds do.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        if moved.where("further is not null").isEmpty():
            return roots
        roots = moved.drop("further")


def group_spellings(words: DataFrame, least_letters: int = 5, dominance: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of different words with their counts ``word, n``.

    Two words are near if one inserted, deleted or replaced character turns one
    into the other; ``n_near`` counts such words. ``form`` is the near word
    with the largest ``n`` (then the smallest text), if that is at least
    ``dominance`` times the word's own, else null; ``dominance`` must be above
    1. ``root`` follows the forms to the last, and is the word itself if it has
    none. Words have ``least_letters`` letters or more and no ``$``.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    short = F.length("word") <= ROTATED
    # Words of just ROTATED letters meet shorter and equal ones among rotations, longer ones by halves.
    near = _near_by_rotation(words.where(short), least_letters).union(_near_by_halves(words.where(F.length("word") >= ROTATED)))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    summed = near.groupBy("word").agg(F.sum("near").alias("near"), best.alias("b"))
    chosen = -F.col("b.n") >= dominance * F.col("n")
    judged = words.join(summed, "word", "left").select(
        "word", F.when(chosen, F.col("b.word")).alias("form"), "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("b.n")).alias("form_n"),
    ).checkpoint()
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
