"""Spelling variants against every pair of words compared."""

import random

from signalyard.llm import spellings
from signalyard.llm.spellings import count_words, group_spellings


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit_apart(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = len(near)

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, rows[w], counts.get(forms[w])) for w, n in counts.items()}


def grouped(spark, counts):
    rows = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {tuple(r) for r in rows}


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("aabé", k=draw.randint(5, 7))) for _ in range(500)}
    counts = {w: draw.choice([3, 3, 4, 7, 15, 40, 100]) for w in sorted(words)}
    assert grouped(spark, counts) == expected(counts)


def test_chains_of_forms_lead_to_the_last(spark):
    counts = {"b" * i + "a" * (20 - i): 3 * 2**i for i in range(20)}
    rows = grouped(spark, counts)
    assert rows == expected(counts) and {r[2] for r in rows} == {"b" * 19 + "a"}


def test_very_long_words(spark, monkeypatch):
    monkeypatch.setattr(spellings, "ROTATED", 12)
    draw = random.Random(7)
    base = "".join(draw.choices("abcd", k=12))
    words = {base, base + "a", "a" + base, base[:6] + "x" + base[6:], base[1:], base[:-1], base + "ab", "x" + base[1:], base[:6] + "xy" + base[6:]}
    counts = {w: 3 + i * i for i, w in enumerate(sorted(words))} | {"z" * 5000: 9, "z" * 5001: 3, "z" * 4999 + "y": 20}
    assert grouped(spark, counts) == expected(counts)


def test_no_words(spark):
    assert grouped(spark, {}) == set() and grouped(spark, {"alone": 5}) == {("alone", None, "alone", 5, 0, None)}


def test_counting_words(spark):
    # Only A to Z change case: the two first letters of the French word stay different.
    texts = ["Hello, hello-HELLO", None, "", "four 12345 hello", "\u00c9COLES \u00c9coles \u00e9coles " * 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    assert {tuple(r) for r in count_words(docs).collect()} == {("hello", 4), ("\u00c9coles", 6), ("\u00e9coles", 3)}
