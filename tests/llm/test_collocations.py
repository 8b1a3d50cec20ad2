"""Collocations against counting every run of words in plain Python."""

import random
import re
from collections import Counter

import pytest

from signalyard.llm import word_runs
from signalyard.llm.collocations import mine_collocations

CAPITALS = {c: c + 32 for c in range(65, 91)}


def expected(rows, top, least):
    counts, totals, found = Counter(), Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            counts.update((lang, words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if n >= least}
    for (lang, words), a in frequent.items():
        inside = any(100 * n >= 80 * a for (other, longer), n in frequent.items() if other == lang and len(longer) > len(words)
                     and any(longer[i : i + len(words)] == words for i in range(len(longer))))
        if len(words) > 1 and not inside:
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            l, r = min(parts, key=lambda p: 2_000_000 * a // sum(p))
            found.setdefault(lang, []).append((-(2_000_000 * a // (l + r)), -a, " ".join(words).encode(), l, r))
    return [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang, some in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(some)[:top], 1)]


def documents(n, seed):
    draw, words = random.Random(seed), ["the", "The", "new", "york", "times", "é", "a\x1fb", "x" * 40, "É"]
    marks = [" ", "  ", "\t ", ". ", "\n", "; ", " ", " ", " ", "\r\n"]
    phrases = ["new york times", "the the the", "on  the other\thand", "é É"]
    for _ in range(n):
        text = "".join(draw.choice(words + phrases) + draw.choice(marks) for _ in range(draw.randint(0, 60)))
        yield draw.choice(["en", "fr", None]), text


@pytest.mark.parametrize("slice_bytes", [60, 1 << 20])
def test_equals_plain_counting(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(word_runs, "SLICE", slice_bytes)
    rows = [*documents(300, 3), ("en", None), ("en", ""), ("de", "too few words " * 5), ("long", "again and " * 3000)]
    docs = spark.createDataFrame([(i, t, lang, 0) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, n long")
    for top, least in ((1000, 30), (5, 8)):
        got = [tuple(r) for r in mine_collocations(docs, top, least=least).collect()]
        assert sorted(got) == sorted(expected(rows, top, least))


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string"), 10).count() == 0


def test_slices_end_where_pieces_do(monkeypatch):
    monkeypatch.setattr(word_runs, "SLICE", 40)
    texts = [text for _, text in documents(50, 9)] + ["one piece that is longer than a slice " * 5, "", "a" * 100]

    def runs(slices):
        found = Counter()
        for raw in slices:
            words = word_runs.words_in(raw)
            hashes, whole = words.runs(3)
            found.update(words.text(i, 3) for i in range(len(hashes)) if whole[i])
        return found

    assert runs(word_runs.slices(texts)) == runs([t.encode().translate(word_runs.PLAIN) for t in texts])
    assert len(word_runs.slices(texts)) > 20
