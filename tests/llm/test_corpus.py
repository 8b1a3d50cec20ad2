"""Corpus operators on small made-up documents, checked by brute force or round trips.

All texts, labels and URLs here are invented for the tests.
"""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import simple8b
from signalyard.llm.components import connected_components
from signalyard.llm.contamination import find_contamination, greedy_tiles
from signalyard.llm.edit_distance import within_edits
from signalyard.llm.language import learn_trigrams, predict_languages
from signalyard.llm.lines import remove_repeated_lines
from signalyard.llm.neighbours import nearest_vectors
from signalyard.llm.packing import best_fit_decreasing, pack_documents
from signalyard.llm.quality import fit_weights, score_documents
from signalyard.llm.repeats import find_repeats
from signalyard.llm.simhash import near_duplicates, simhash
from signalyard.llm.suffixes import anchored_strings
from signalyard.llm.token_files import read_token_files, write_token_files
from signalyard.llm.tokens import Encoder
from signalyard.llm.url_rules import UrlRule, judge_urls

# A null text, empty and blank ones, a null id, a repeated row and columns whose names operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row int, line string, key long"
WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ironwood juniper katsura larch maple nutmeg oak pine".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def documents() -> list[tuple]:
    long, copied = prose(1, 3000), prose(2, 60)
    texts = [long, copied, copied, copied + " yew", None, "", " \n ", "Ünï çödé\tone two", f"{prose(3, 20)}\n{copied}\n{prose(4, 20)}"]
    rows = [(i, t, "en", "site", 1, "x", 2) for i, t in enumerate(texts)]
    return [*rows, (None, copied, None, None, None, None, None), rows[1]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids + [1]


def test_simple8b_round_trip_with_escapes():
    pick = np.random.default_rng(0)
    for n in (0, 1, 59, 500):
        values = pick.integers(0, 1 << 63, n, dtype=np.uint64) >> pick.integers(0, 64, n, dtype=np.uint64)
        assert np.array_equal(simple8b.decode(simple8b.encode(values), n), values)


def test_token_files_give_back_every_id_in_order(spark, docs, none, tmp_path):
    write_token_files(docs, f"{tmp_path}/some", tokenizer("word_bpe_49k.json"), end_id=1, block_ids=100)
    rows = sorted(read_token_files(spark, f"{tmp_path}/some").collect(), key=lambda r: r.start)
    want = sorted(documents(), key=lambda r: -1 if r[0] is None else r[0])
    assert [r.doc_id for r in rows] == [r[0] for r in want]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in rows]
    assert ids == [expected_ids("word_bpe_49k.json", r[1]) for r in want]
    assert [r.start for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    write_token_files(none, f"{tmp_path}/none", tokenizer("word_bpe_49k.json"), end_id=1)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packing_places_every_id_once(docs, none):
    pieces = pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=1, window=64).collect()
    found: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        found.setdefault(p.sequence_id, []).append(p)
    for row in found.values():
        assert [p.offset for p in row] == np.cumsum([0, *[p.length for p in row]])[:-1].tolist()
        assert sum(p.length for p in row) <= 64
    mine = sorted((p for p in pieces if p.doc_id == 0), key=lambda p: p.start)
    ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine]).tolist()
    assert ids == expected_ids("byte_bpe_50k.json", documents()[0][1]) and mine[0].doc_tokens == len(ids)
    assert pack_documents(none, tokenizer("byte_bpe_50k.json"), end_id=1).count() == 0


def test_a_word_before_different_marks_is_encoded_once():
    encoder = Encoder(tokenizer("byte_bpe_50k.json"))
    texts = ["one word, two", None, "a word. A word;\xa0b", " word!?", ""]
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == want
    assert [piece for piece in encoder.cache if "word" in piece] == [" word"]


def test_a_word_with_a_capital_is_encoded_once_if_the_tokenizer_lowers_letters():
    encoder = Encoder(tokenizer("word_bpe_49k.json"))
    # A small h joins with the line below it (U+0331) into one character, a capital one does not.
    texts = ["a Word, a word\nWord# word\tword", " H\u0331 h\u0331 <|ENDOFTEXT|> <|endoftext|>", None, "WORD"]
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == want
    assert sorted(piece for piece in encoder.cache if "word" in piece.lower()) == [" word", "WORD"]


def test_best_fit_takes_the_tightest_window():
    windows, offsets = best_fit_decreasing([6, 7, 3, 4, 10], 10)
    assert windows[2] == windows[1] and windows[3] == windows[0] and len(set(windows)) == 3
    assert offsets == [0, 0, 7, 6, 0]


def test_near_duplicates_match_brute_force(docs, none):
    rows = near_duplicates(docs, shingle_words=4, radius=4).collect()
    prints = {(r[0], r[1]): simhash(r[1], 4) for r in documents()}
    parent = {p: {p} for p in prints.values()}
    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 4 and parent[a] is not parent[b]:
                parent[a] |= parent[b]
                for x in parent[a]:
                    parent[x] = parent[a]
    smallest = {p: min(i for (i, _), q in prints.items() if q in parent[p] and i is not None) for p in parent}
    want = sorted((r[0] or 0, f"{prints[r[0], r[1]]:016x}", smallest[prints[r[0], r[1]]]) for r in documents())
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in rows) == want
    assert near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    nodes = random.Random(1).sample(range(10_000), 300)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    roots = connected_components(edges).collect()
    assert {r.root for r in roots} == {min(nodes)} and len(roots) == 299


def test_repeats_match_brute_force(docs, none):
    got = sorted((r.doc_id, bytes(r.kept)) for r in find_repeats(docs, 50).collect() if r.doc_id is not None)
    seen: set = set()
    want = []
    for doc_id, text, *_ in documents()[:9]:
        raw = (text or "").encode()
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        want.append((doc_id, bytes(b for i, b in enumerate(raw) if i not in gone)))
    assert got == sorted([*want, want[1]])
    assert find_repeats(none).count() == 0


def test_text_that_repeats_itself_makes_few_stretches():
    text = np.frombuffer(b"=" * 100_000, np.uint8)
    anchor, first, end, digest = anchored_strings(text, np.zeros(0, np.int64), 50)
    assert len(first) < 200 and len(set(digest[:-1].tolist())) == len(set(anchor.tolist())) == 1
    assert first[0] == 0 and end[-1] == len(text) and (first[1:] == end[:-1] - 49).all()


def test_edit_distance_against_the_plain_recurrence():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    pick = random.Random(2)
    pairs = [tuple(bytes(pick.choice(b"ab") for _ in range(pick.randint(0, 9))) for _ in "lr") for _ in range(3000)]
    got = within_edits([a for a, _ in pairs], [b for _, b in pairs], np.full(len(pairs), 2))
    assert got.tolist() == [distance(a, b) <= 2 for a, b in pairs]


def test_repeated_lines_go_and_the_first_stays(spark, none):
    line, near = "the quick brown fox jumps over the lazy dog again", "the quick brown fox jumped over the lazy dog again"
    rows = [(1, f"{line}\n\nshort"), (2, f" {line} \nnew words"), (3, f"{near}\nshorn"), (4, line), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x", 2) for i, t in rows], SCHEMA)
    kept = remove_repeated_lines(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: f"{line}\n\nshort", 2: "new words", 3: "shorn", 4: "", 5: None, 6: ""
    }
    assert remove_repeated_lines(none).count() == 0


def test_reordered_benchmark_passages_are_found(spark, docs, none):
    first, second = prose(7, 12), prose(8, 12)
    benchmark = spark.createDataFrame([(1, f"{first}. {second}."), (2, prose(9, 25)), (3, None), (4, "Too short, really"), (5, "?")], "item_id long, text string")
    brief = spark.createDataFrame([(60, "far too short; really too SHORT really"), (61, "too short"), (62, "really too short")], "doc_id long, text string")
    assert [tuple(r)[:3] for r in find_contamination(brief, benchmark).collect()] == [(60, 4, 1.0)]
    leaky = spark.createDataFrame([(50, f"{prose(5, 30)} {second.upper()} and {first} {prose(6, 30)}"), (51, prose(5, 30))], "doc_id long, text string")
    found = find_contamination(leaky, benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(50, 1)] and found[0].coverage == 1.0
    assert find_contamination(docs, benchmark).count() == find_contamination(none, benchmark).count() == 0


def test_tiles_never_overlap():
    assert greedy_tiles([(0, 0, 8), (5, 20, 10), (40, 0, 5)], 5) == [(0, 0, 5), (5, 20, 10)]


def test_languages_are_told_apart(spark, none):
    forest, sea = "the wood and the tree of the forest ", "der wald und die baum von das meer "
    rows = [(i, (forest if i % 2 else sea) * (1 + i % 5), "en" if i % 2 else "de") for i in range(20)]
    learned = learn_trigrams(spark.createDataFrame([*rows, (98, None, "en"), (99, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the tree and the wood"), (2, "die baum und der wald"), (3, None), (4, "123 ! \u00bd \u00b2")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(asked, learned).collect()}
    assert got[1][0] == "en" and got[2][0] == "de" and got[3] == got[4] == ("und", 0.0)
    assert predict_languages(none, learned).count() == 0
    assert {r.lang_pred for r in predict_languages(asked, learn_trigrams(none)).collect()} == {"und"}


def test_quality_rejects_unseen_bad_documents(spark, docs, none):
    rows = [(i, prose(i, 40) + (" $$$ vile" if i % 4 == 0 else ""), f"site{i % 3}", "en") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.keep for r in score_documents(table, labels, "source", "lang").collect()}
    assert scores == {i: i % 4 != 0 for i in range(400)}
    assert score_documents(docs, labels.limit(0), "source", "lang").where("keep").count() == len(documents())
    assert score_documents(none, labels, "source", "lang").count() == 0


def test_fitting_many_terms_takes_less_memory_than_the_terms():
    pick = np.random.default_rng(5)
    bad = np.arange(12_000) % 4 == 0
    terms = pick.integers(10, 1 << 18, (len(bad), 1500), np.int32)
    terms[:, 0] = np.where(bad, 3, 4)
    lists = pa.chunked_array([pa.array([row.tobytes() for row in terms], pa.binary())])
    tracemalloc.start()
    weights = fit_weights(lists, bad.astype(float), least=50.0, penalty=1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights[3] > 1 and weights[4] < -1 and np.count_nonzero(weights) == 3
    assert peak < terms.nbytes


@pytest.mark.parametrize("sizes", [[1.0], [1.0] * 299 + [1e5], [1e-3, 1.0, 40.0], [1e-200, 1e100]])
def test_nearest_vectors_match_brute_force(spark, sizes):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(300, 8)).round(2) * np.resize(sizes, (300, 1))
    vectors[50:90] = vectors[10]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 8), (302, [1.0, None] * 4), (303, [float("nan")] * 8), (None, [1.0] * 8), rows[0]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got: dict = {}
    for r in sorted(nearest_vectors(table, every=10, k=5).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 300, 10):
        scores = (vectors * vectors[q]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
        hits += len(set(want) & set(got[q]))
    assert hits >= 0.9 * 150 and len(got) == 30
    assert nearest_vectors(table.limit(0), every=10).count() == 0


def test_url_rules_fit_hosts_and_paths(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "shop.*", "/cart")]
    cases = {
        "http://a.NET/x": ("net/", "block"), "https://www.example.net/en/1?q#f": ("example.net/en/", "allow"),
        "http://notnet/x": (None, "allow"), "http://net": (None, "allow"), "http://a.org/b.net/": (None, "allow"),
        "http://shop.org/cart/2": ("shop.*/cart", "block"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
        "http://long.net/" + "x" * 5000: ("net/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert judge_urls(pages.limit(0), rules).count() == 0
