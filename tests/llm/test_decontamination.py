import random
import re

import numpy as np

from starmart.llm import decontamination
from starmart.llm.decontamination import benchmark_spans, without_benchmark
from starmart.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, items, window=10):
    phrases = {}
    for name, text in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            phrases.setdefault(tuple(w[k:k + window]), set()).add(name)
    sizes, out = {len(p) for p in phrases}, {}
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if (names := phrases.get(tuple(w[k:k + n]))) is not None:
                    hit |= {*range(k, k + n)}
                    found |= names
        out[key] = (len(w), hit, sorted(str(f) for f in found if f is not None))
    return out


def made_up_rows():
    rng = random.Random(12)
    some = lambda n: rng.choices([f"é{i}" for i in range(300)] + ["A1", "Zz"], k=n)
    items = [(i, some(rng.choice([0, 3, 9, 10, 11, 40, 90]))) for i in range(60)]
    items += [(100, items[5][1]), (101, items[7][1][:12] + some(5)), (None, some(15)), (5, some(12)), (102, ["a"] * 12)]
    docs = [(0, None), (1, ""), (2, " .,"), (3, "a " * 5000), (4, " ".join(some(9)))]
    for i in range(5, 150):
        parts = some(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            own = rng.choice(items)[1]
            at = rng.randrange(len(own) + 1)
            parts += [*own[at:at + rng.choice([5, 9, 10, 30])], *some(rng.choice([0, 1, 20]))]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w.upper() if rng.random() < 0.1 else w for w in parts)))
    docs.append((900, " ".join(some(30_000) + items[-2][1])))
    return docs, [(i, "; ".join(w)) for i, w in items] + [(103, None), (104, "")]


def tables(spark, docs, items):
    return spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string").repartition(5), \
        spark.createDataFrame(items, "item_id long, text string")


def check(got, docs, items):
    expected = brute_force(docs, items)
    assert len(got) == len(docs)
    for r in got:
        hit = {k for s in r.spans for k in range(s["first"], s["last"] + 1)}
        assert (r.n_words, hit, r["items"]) == expected[r.doc_id], r.doc_id
        assert all(b["first"] > a["last"] + 1 for a, b in zip(r.spans, r.spans[1:]))


def test_equals_search_of_every_phrase(spark):
    docs, items = made_up_rows()
    check(benchmark_spans(*tables(spark, docs, items)).collect(), docs, items)


def test_small_shards_and_parts_give_the_same(spark, monkeypatch):
    docs, items = made_up_rows()
    monkeypatch.setattr(decontamination, "PART_BYTES", 6000)
    check(benchmark_spans(*tables(spark, docs[:60], items)).collect(), docs[:60], items)
    phrases = decontamination.Phrases(tables(spark, docs, items)[1].selectExpr("string(item_id) item", "text").toArrow(), 10)
    texts = [(t or "").lower().encode() for _, t in docs]
    found = decontamination.words_of(texts, decontamination.NOT_ALPHANUMERIC)
    whole = decontamination._found(*found, phrases)
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 777)
    assert all(np.array_equal(a, b) for a, b in zip(whole, decontamination._found(*found, phrases)))


def test_spans_are_cut_out(spark):
    """A made-up item of ten words inside a sentence."""
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Ähm: {item.upper()}, end. {item}!", "k"), (1, "left alone", "k"), (None, None, None)],
                                 "doc_id long, text string, items string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = without_benchmark(docs, items)
    assert got.columns == docs.columns
    assert sorted(map(str, (r.text for r in got.collect()))) == ["None", "left alone", "Ähm: , end. !"]


def test_no_rows_on_either_side(spark):
    docs, items = tables(spark, [(1, "a b")], [(1, "a b")])
    assert benchmark_spans(docs.limit(0), items).collect() == []
    assert [(r.n_words, r.spans, r["items"]) for r in benchmark_spans(docs, items.limit(0)).collect()] == [(2, [], [])]


def test_index_finds_every_place():
    rng = np.random.default_rng(3)
    for n, kinds in ((1, 1), (7, 2), (300, 2), (2000, 30)):
        text = rng.integers(0, kinds, n).astype(np.uint64)
        starts = rng.integers(0, n, 100)
        lengths = np.minimum(rng.integers(1, 8, 100), n - starts)
        got = [set() for _ in starts]
        for phrase, place in PhraseIndex(text).places(text, starts, lengths):
            for p, at in zip(phrase.tolist(), place.tolist()):
                got[p].add(at)
        plain = text.tolist()
        assert got == [{k for k in range(n - m + 1) if plain[k:k + m] == plain[s:s + m]}
                       for s, m in zip(starts.tolist(), lengths.tolist())]
