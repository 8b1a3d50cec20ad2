"""The languages of a text, as a mixture that explains its letter trigrams.

Expectation-maximisation estimates how much of a document each learned
language wrote. Languages that raise the likelihood by less than a penalty do
not count, so one foreign quotation or shared words do not make a second one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1 << 16
UNKNOWN = "und"
CHUNK = 1 << 22


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the lower-cased text's UTF-8 byte trigrams, hashed into ``BINS`` bins."""
    data = np.frombuffer(f"  {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(BINS, np.int64)
    for at in range(0, len(data) - 2, CHUNK):
        some = data[at : at + CHUNK + 2].astype(np.uint32)
        code = some[:-2] | some[1:-1] << 8 | some[2:] << 16
        counts += np.bincount(code * np.uint32(2654435761) >> np.uint32(16), minlength=BINS)
    return counts


def learn_trigrams(docs: DataFrame) -> DataFrame:
    """``lang, bin, n``: trigram counts per language over all rows of ``text, lang`` that have both."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*batch.columns):
                lang = lang.as_py()
                if lang not in totals:
                    totals[lang] = np.zeros(BINS, np.int64)
                totals[lang] += trigram_counts(text.as_py())
        for lang, counts in totals.items():
            bins = np.flatnonzero(counts)
            yield pa.record_batch(
                [pa.array([lang] * len(bins), pa.string()), pa.array(bins, pa.int32()), pa.array(counts[bins])],
                names=["lang", "bin", "n"],
            )

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    return known.mapInArrow(counted, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Smoothed trigram probabilities of each learned language."""

    def __init__(self, counts: list[tuple[str, int, int]], penalty: float = 3.0, rounds: int = 12):
        self.langs = sorted({lang for lang, _, _ in counts})
        table = np.full((BINS, len(self.langs)), 0.5)
        place = {lang: i for i, lang in enumerate(self.langs)}
        for lang, trigram, n in counts:
            table[trigram, place[lang]] += n
        self.chances = table / table.sum(axis=0)
        self.penalty, self.rounds = penalty, rounds

    def _mixture(self, chances: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Each language's share of the text, and the log-likelihood of the mixture."""
        shares, total = np.full(chances.shape[1], 1 / chances.shape[1]), weights.sum()
        for _ in range(self.rounds if len(shares) > 1 else 0):
            shares = shares * ((weights / (chances @ shares)) @ chances) / total
        return shares, float(weights @ np.log(chances @ shares))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share of the text, and that share."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = trigram_counts(text)
        seen = np.flatnonzero(counts)
        chances, weights = self.chances[seen], counts[seen].astype(float)
        cost = self.penalty * np.log(weights.sum() + 1)
        alone = weights @ np.log(chances)
        chosen = [int(alone.argmax())]
        best = float(alone.max())
        shares, most = self._mixture(chances, weights)
        shares_chosen = np.ones(1)
        # No selection can explain more than all languages together do.
        while most - best > cost and len(chosen) < len(self.langs):
            others = [i for i in range(len(self.langs)) if i not in chosen]
            tried = {i: self._mixture(chances[:, [*chosen, i]], weights) for i in others}
            added = max(others, key=lambda i: tried[i][1])
            if tried[added][1] - best <= cost:
                break
            chosen.append(added)
            shares_chosen, best = tried[added]
        top = max(range(len(chosen)), key=lambda k: (shares_chosen[k], -chosen[k]))
        return self.langs[chosen[top]], float(min(1.0, shares_chosen[top]))


def predict_languages(docs: DataFrame, trigrams: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``doc_id, text``.

    ``trigrams`` is what ``learn_trigrams`` returned; it has at most ``BINS``
    rows per language and is sent to all tasks. Texts that are null or have no
    letter, and all texts if no language was learned, get ``und`` and score 0.
    """
    model = LanguageModel([tuple(r) for r in trigrams.select("lang", "bin", "n").collect()])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")
