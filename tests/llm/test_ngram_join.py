import random

import pytest

from starmart.llm import ngram_join
from starmart.llm.components import connected_components
from starmart.llm.ngram_join import near_duplicates


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows):
    """Components over all pairs, by repeated merging."""
    sets = {i: shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and part[a] != part[b] \
                    and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in ids}


def made_up_rows():
    """Made-up texts: random ones, edited copies, a chain of edits, shared passages and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " \t\n", "one", "One", "a b c", "a  b\nc", "a b c d", "É b c d e", "é b c d e"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([5, 6, 30, 80, 200]))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 4])):
            words = list(words)
            for _ in range(rng.choice([0, 1, 2, 3])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=k)) for k in (2, 5, 8, 11, 14, 17, 20, 60)]
    texts += [passage] * 5 + ["x" * 50_000, " ".join(rng.choices(vocabulary, k=30_000))]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, -i, "x") for i, t in rows],
                                 "doc_id long, text string, `class` long, component_id string").repartition(3)
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_template_pages_and_chains_link_as_all_pairs_do(spark):
    """Made-up pages from two templates with one or two own words, some of them alike, in several lengths."""
    rng = random.Random(7)
    rows = []
    for words in (20, 30, 44, 45, 46, 60):
        template = [f"t{words % 2}x{k}" for k in range(words)]
        for i in range(40):
            page = list(template)
            for at in rng.sample(range(words), rng.choice([1, 1, 2])):
                page[at] = f"own{rng.randrange(60)}"
            rows.append((len(rows), " ".join(page[rng.choice([0, 0, 1]):])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r[0]: (r[1], r[2]) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_loose_group_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Made-up copies of one text with two own words each: only few of them link with each other."""
    rng = random.Random(3)
    template = [f"t{k}" for k in range(90)]
    rows = []
    for i in range(300):
        page = list(template)
        for at in rng.sample(range(90), 2):
            page[at] = f"own{i}x{at}"
        rows.append((i, " ".join(page)))
    compared, verified = [], ngram_join.verified

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verified(pairs, *others)

    monkeypatch.setattr(ngram_join, "verified", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r[0]: (r[1], r[2]) for r in near_duplicates(docs).collect()} == brute_force(rows)
    assert compared[-1] < 16 * len(rows), compared


def test_rows_without_key_repeated_rows_and_empty_table(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "alone"), (None, None)],
                                 "doc_id long, text string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 3, 4), (4, 3, 4), (4, 3, 4), (None, 1, None), (None, 0, None)], key=str)
    assert near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_random_graph(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(i, i + 1) for i in range(200, 230)]
    part = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in part:
        for a, b in edges:
            if a != b:
                part[a] = part[b] = min(part[a], part[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == part
