"""Digests of texts: entropy against its definition, and likeness of copies, edits and strangers."""

import math
import random
from collections import Counter

import numpy as np

from signalyard.llm import digests as dg


def prose(seed, words):
    draw = random.Random(seed)
    stock = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzé", k=draw.randint(2, 9))) for _ in range(400)]
    return " ".join(draw.choice(stock) for _ in range(words))


RARITY = np.abs(np.arange(dg.LEVELS) - 205)[::-1].argsort().argsort()


def test_entropy_levels(monkeypatch):
    monkeypatch.setattr(dg, "SLICE", 50)
    raw = (prose(1, 60) + "a" * 90 + "éé").encode()
    levels = dg.entropy_levels(raw)
    assert len(levels) == len(raw) - dg.WINDOW + 1 and len(dg.entropy_levels(b"short")) == 0
    for at, level in enumerate(levels):
        counts = Counter(raw[at : at + dg.WINDOW]).values()
        entropy = -sum(n / dg.WINDOW * math.log2(n / dg.WINDOW) for n in counts)
        assert abs(level - entropy / math.log2(dg.WINDOW) * (dg.LEVELS - 1)) <= 1.01


def plain_features(raw):
    ranks = [RARITY[x] for x in dg.entropy_levels(raw)]
    rarest = Counter(min(range(i, i + dg.NEIGHBOURS), key=lambda p: (ranks[p], p)) for i in range(len(ranks) - dg.NEIGHBOURS + 1))
    places = sorted(p for p, wins in rarest.items() if wins >= dg.LEAST_WINS)
    return list(dict.fromkeys(dg.xxhash.xxh64_intdigest(raw[p : p + dg.WINDOW]) for p in places))


def test_features_are_the_rarest_of_their_neighbourhoods():
    raws = [prose(i, 80).encode() for i in range(20)] + [b"", b"short", prose(3, 80).encode()]
    found = dg.features(raws, RARITY)
    assert found[:20] == [plain_features(r) for r in raws[:20]]
    assert found[3] == found[-1] and [len(f) for f in found[20:22]] == [1, 1]


def test_likeness_of_copies_edits_and_strangers():
    for words in (30, 300, 6000):
        one, other = prose(1, words), prose(2, words)
        half = one[: len(one) // 2] + other[len(other) // 2 :]
        a, b, mixed, copy = dg.digests([one, other, half, one], RARITY)
        assert a == copy and dg.likeness(a, copy) == 1.0
        assert dg.likeness(a, b) < 0.2 and 0.3 < dg.likeness(a, mixed) < 0.75
        assert dg.likeness(a, mixed) == dg.likeness(mixed, a)


def test_columns_of_a_table(spark):
    rows = [(1, "x", None, "", "kept"), (2, "y", prose(1, 100), prose(1, 100) + "!", "kept"), (3, None, "a" * 9999, "b" * 9999, None)]
    texts = spark.createDataFrame(rows, "doc_id long, fingerprint_of string, text string, second string, level string")
    rarity = dg.window_rarity(texts)
    assert sorted(rarity) == list(range(dg.LEVELS))
    got = {r.doc_id: r for r in dg.add_digests(texts, rarity, {"text": "one", "second": "two"}, {"likeness": ("one", "two")}).collect()}
    assert got[1].one == got[1].two and got[1].likeness == 1.0 and got[1].level == "kept"
    assert 0.9 < got[2].likeness < 1.01 and got[3].likeness < 0.1


def test_rarity_of_an_empty_table(spark):
    assert sorted(dg.window_rarity(spark.createDataFrame([], "text string"))) == list(range(dg.LEVELS))
