"""Document quality from the text and from the site it comes from.

A classifier learned from labelled rows turns each text into evidence. Sites
and the sections below them then get a rate of bad documents by empirical
Bayes, a section shrunk toward its site and a site toward all documents, and
that rate replaces the overall one that the classifier assumes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.word_runs import Stretches
from signalyard.sources.workspace import ensure_checkpoint_dir

TARGETS = ("low_quality", "toxic")
TERM_BITS = 18
BEGINNINGS = (4, 6, 9)  # bytes of a word that are terms of their own
N_TERMS = (1 << TERM_BITS) + 128
GROUP_BYTES = 1 << 20
TEXTS_AT_ONCE = 1000
CERTAIN = -20.0

# What a byte belongs to: 1 a word, 2 a run of symbols, 0 neither (spaces and digits).
KIND = np.zeros(256, np.uint8)
KIND[33:127] = 2
KIND[48:58] = 0
KIND[65:91] = KIND[97:123] = KIND[128:] = 1


def terms_of(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of texts and of the terms that each has, for some texts at a time, in order.

    Terms are words with A to Z in lower case, how they begin, and runs of
    symbols, all hashed; one more says how often they repeat in a text of this length.
    """
    first, size, held = 0, 0, []
    for place, text in enumerate(texts, 1):
        held.append((text or "").encode().lower())
        size += len(held[-1])
        if size >= GROUP_BYTES or place == len(texts):
            rows, terms = _terms(held)
            yield rows + first, terms
            first, size, held = place, 0, []


def _different(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting is several times faster here than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def _terms(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(raws) + b"\n", np.uint8)
    kind, stretches = KIND[data], Stretches(data)
    edges = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    start, end = edges[:-1], edges[1:]
    start, end = start[kind[start] > 0], end[kind[start] > 0]
    row = np.searchsorted(np.cumsum([len(r) + 1 for r in raws]), start, side="right")

    def hashed(rows: np.ndarray, start: np.ndarray, end: np.ndarray, salt: int) -> np.ndarray:
        hashes = stretches.hashes(start, end) * np.uint64(2 * salt + 1)
        return _different(rows << TERM_BITS | (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64))

    whole, word = hashed(row, start, end, 0), kind[start] == 1
    begun = [hashed(row[word], start[word], np.minimum(end[word], start[word] + n), n) for n in BEGINNINGS]
    found, every = _different(np.concatenate([whole, *begun])), np.arange(len(raws))
    n, different = np.bincount(row, minlength=len(raws)), np.bincount(whole >> TERM_BITS, minlength=len(raws))
    repeats = (1 << TERM_BITS) + different * 10 // np.maximum(n, 1) * 8 + np.minimum(np.log10(n + 1).astype(np.int64), 7)
    return np.concatenate([found >> TERM_BITS, every]), np.concatenate([found & ((1 << TERM_BITS) - 1), repeats])


def _some_texts(lists: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of the first text, then numbers from there and terms, for some texts at a time."""
    for first in range(0, len(lists), TEXTS_AT_ONCE):
        some = [np.frombuffer(t, np.int32) for t in lists.slice(first, TEXTS_AT_ONCE).to_pylist()]
        yield first, np.repeat(np.arange(len(some)), [len(x) for x in some]), np.concatenate(some)


def term_strengths(lists: pa.ChunkedArray, bad: np.ndarray) -> np.ndarray:
    """How much bad and good texts differ in each term: its log-likelihood ratio, 0 for terms that no text has."""
    n, n_bad, having, bad_having = len(bad), bad.sum(), np.zeros(N_TERMS, np.int64), np.zeros(N_TERMS)
    for first, rows, terms in _some_texts(lists):
        having += np.bincount(terms, minlength=N_TERMS)
        bad_having += np.bincount(terms, bad[first + rows], minlength=N_TERMS)
    ratio = np.zeros(N_TERMS)
    for seen, of, share in (
        (bad_having, having, n_bad / n), (having - bad_having, having, 1 - n_bad / n),
        (n_bad - bad_having, n - having, n_bad / n), (n - n_bad - having + bad_having, n - having, 1 - n_bad / n),
    ):
        some = seen > 0
        ratio[some] += 2 * seen[some] * np.log(seen[some] / (of[some] * share))
    return np.where(having > 0, ratio, 0.0)


def fit_weights(lists: pa.ChunkedArray, bad: np.ndarray, least: float, penalty: float, most: int = 800) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression on the telling terms, the last one being the constant.

    ``lists`` has the terms of each text as bytes. Terms tell if their strength
    is above ``least``, which rises until no more than ``most`` are left. Only
    some texts at a time are spread out as numbers, to save memory.
    """
    weights = np.zeros(N_TERMS + 1)
    if not 0 < bad.sum() < len(bad):
        weights[-1] = CERTAIN if not bad.any() else -CERTAIN
        return weights
    strengths = term_strengths(lists, bad)
    chosen = np.flatnonzero(strengths > least)
    while len(chosen) > most:
        least *= 1.5
        chosen = np.flatnonzero(strengths > least)
    place = np.full(N_TERMS, -1)
    place[chosen] = np.arange(len(chosen))
    table = np.zeros((len(bad), len(chosen) + 1), bool)
    for first, rows, terms in _some_texts(lists):
        places = place[terms]
        table[first + rows[places >= 0], places[places >= 0]] = True
    table[:, -1] = True
    ridge, found = np.append(np.full(len(chosen), penalty), 1e-6), np.zeros(len(chosen) + 1)
    for _ in range(50):  # Newton steps
        curve, slope = np.diag(ridge), -ridge * found
        for first in range(0, len(bad), TEXTS_AT_ONCE):
            some, mine = table[first : first + TEXTS_AT_ONCE].astype(np.float32), bad[first : first + TEXTS_AT_ONCE]
            chance = 1 / (1 + np.exp(-np.clip(some @ found, -30, 30)))
            curve += (some * (chance * (1 - chance) + 1e-9).astype(np.float32)[:, None]).T @ some
            slope += some.T @ (mine - chance)
        step = np.linalg.solve(curve, slope)
        found += step
        if np.abs(step).max() < 1e-4:
            break
    weights[chosen], weights[-1] = found[:-1], found[-1]
    return weights


def learn_evidence(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, least: float = 16.0, penalty: float = 1.0) -> np.ndarray:
    """For each target the weight of every term, and a constant, to sum into the log odds of a text.

    Fits, in one task, on at most ``labelled_rows`` of ``doc_id, quality, toxic``,
    chosen by a hash of their id; a null label counts as good.
    """
    marks = [F.coalesce(F.col(c) == value, F.lit(False)).alias(t) for (c, value), t in zip((("quality", 0), ("toxic", 1)), TARGETS)]
    sample = labels.where("doc_id is not null").select("doc_id", *marks).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, terms in terms_of(batch.column(0).to_pylist()):
                order = np.argsort(rows, kind="stable")
                firsts, sizes = np.unique(rows[order], return_counts=True)
                lists = [x.astype(np.int32).tobytes() for x in np.split(terms[order], np.cumsum(sizes)[:-1])]
                marks = [batch.column(1 + i).take(pa.array(firsts)) for i in range(len(TARGETS))]
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.binary()), *marks], names=["terms", *TARGETS])

    def fitted(table: pa.Table) -> pa.Table:
        marks = [table.column(t).to_numpy().astype(float) for t in TARGETS]
        weights = [fit_weights(table.column("terms"), bad, least, penalty).tobytes() for bad in marks]
        return pa.table([pa.array(TARGETS), pa.array(weights, pa.binary())], names=["target", "weights"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", *TARGETS)
    found = rows.mapInArrow(reduced, "terms binary, low_quality boolean, toxic boolean").groupBy().applyInArrow(fitted, "target string, weights binary")
    weights = {target: np.frombuffer(raw, np.float64) for target, raw in found.collect()}
    nothing = np.append(np.zeros(N_TERMS), CERTAIN)
    return np.stack([weights.get(t, nothing) for t in TARGETS])


def text_evidence(docs: DataFrame, weights: np.ndarray, host: str, path: str) -> DataFrame:
    """``doc_id, host, path`` and the log odds of each target from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.repeat(shared.value[:, -1:], batch.num_rows, axis=1)
            for rows, terms in terms_of(batch.column(3).to_pylist()):
                for i, mine in enumerate(shared.value):
                    odds[i] += np.bincount(rows, mine[terms], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, odds)], names=["doc_id", "host", "path", *TARGETS])

    columns = ["doc_id", *[F.col(c).cast("string").alias(name) for c, name in ((host, "host"), (path, "path"))], "text"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*columns).mapInArrow(scored, f"doc_id {kind}, host string, path string, low_quality double, toxic double")


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(chance: Column) -> Column:
    safe = F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(safe / (1 - safe))


def _site_strength(sites: DataFrame, target: str) -> float:
    """How many documents of its own outweigh the prior of a site, from how far sites differ."""
    rate, n = F.col(f"{target}_sum") / F.col("n"), F.col("n")
    mean, spread, noise, n_sites = sites.agg(
        F.sum(f"{target}_sum") / F.sum("n"), F.var_samp(rate), F.avg(1 / n), F.count("*")
    ).first()
    if not mean or n_sites < 3 or mean >= 1:
        return 100.0
    between = max((spread or 0.0) - mean * (1 - mean) * noise, mean * (1 - mean) / 1000)
    return max(1.0, mean * (1 - mean) / between - 1)


def score_documents(
    docs: DataFrame, labels: DataFrame, host: str, path: str, threshold: float = 0.5, labelled_rows: int = 20_000
) -> DataFrame:
    """``doc_id, low_quality, toxic, keep`` for every row of ``docs``.

    The two scores are probabilities; ``keep`` is false where either reaches
    ``threshold``. ``host`` and ``path`` name the columns of a document's site
    and section; nulls form a site of their own. An empty or null text carries
    little evidence and scores much as its site does. Without labels everything is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    weights = learn_evidence(docs, labels, labelled_rows)
    weighed = text_evidence(docs, weights, host, path).checkpoint()
    chances = weighed.select("*", *[_chance(F.col(t)).alias(f"{t}_own") for t in TARGETS])
    keys = [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(c) for c in ("host", "path")]  # null is a value
    chances = chances.withColumns({k: e for k, e in zip(("host", "path"), keys)})
    sums = [F.sum(f"{t}_own").alias(f"{t}_sum") for t in TARGETS]
    sections = chances.groupBy("host", "path").agg(F.count("*").alias("n"), *sums).checkpoint()
    sites = sections.groupBy("host").agg(F.sum("n").alias("n"), *[F.sum(f"{t}_sum").alias(f"{t}_sum") for t in TARGETS])
    strength = {t: _site_strength(sites, t) for t in TARGETS}
    overall = sites.agg(*[(F.sum(f"{t}_sum") / F.sum("n")).alias(t) for t in TARGETS]).first()
    rates = sections.join(
        sites.select("host", F.col("n").alias("host_n"), *[F.col(f"{t}_sum").alias(f"{t}_host") for t in TARGETS]), "host"
    )
    joined = chances.join(rates, ["host", "path"])
    scores = []
    for t in TARGETS:
        # Without the document itself, so that its text counts once.
        own, m, rate = F.col(f"{t}_own"), strength[t], F.lit(overall[t])
        site = (F.col(f"{t}_host") - own + m * rate) / (F.col("host_n") - 1 + m)
        section = (F.col(f"{t}_sum") - own + m * site) / (F.col("n") - 1 + m)
        scores.append(_chance(F.col(t) + _log_odds(section) - _log_odds(rate)).alias(t))
    return joined.select("doc_id", *scores).withColumn("keep", F.greatest(*TARGETS) < threshold)
